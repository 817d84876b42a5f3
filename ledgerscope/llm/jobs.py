"""Named jobs: each applies one operator to whole tables of a data folder, ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources.storage import fresh_path

from . import extraction, fertility, filter_audit, mixing, neighbours, pieces, quality, secrets, simhash, toxicity, transducer


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document: 3-word shingles, fingerprints at most 2 bits apart."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a model that never sees the labels of one fold in five."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality.fit(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the labels of one fold in three."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(_fold(F.col("doc_id"), 3) != 1))
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, through a new ledger: counts of the base kinds, a digest of their places, and
    all places as ``kind:start:end``."""
    docs, ledger = _table(spark, root, "documents"), fresh_path(spark, "secret-ledger")
    secrets.update_ledger(docs, ledger)
    found = secrets.findings(docs, ledger)
    base = [r.kind for r in secrets.BASE_RULES]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(places(of(*base)), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def _piece_model(tokenizer_dir: str | None) -> str:
    """The path of the public piece vocabulary; its folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokeniser_fertility(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word and repetition counts, token measures and verdict of every document."""
    with open(_piece_model(tokenizer_dir), "rb") as file:
        return fertility.judge(_table(spark, root, "documents"), file.read())


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as vocabulary pieces, with a check that decoding them gives its text back."""
    tokenizer = pieces.Tokenizer(pieces.Vocabulary.load(_piece_model(tokenizer_dir)))
    ids = _table(spark, root, "documents").select("doc_id", "text", pieces.encode(F.col("text"), tokenizer).alias("ids"))
    same = pieces.decode(F.col("ids"), tokenizer).eqNullSafe(F.col("text"))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_pieces"), same.alias("lossless"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes, repeats counted."""
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return mixing.mix(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", taken, "source")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors found for every vector whose id is divisible by 50."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    text = extraction.main_text(F.col("html"), extraction.learn())
    return (_table(spark, root, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order: short texts (A), few different words (B), many capitals
    (C), any symbol (D) and copies of another text (E)."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    seen = F.col("seen")
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), filter_audit.text_key(F.col("text")).alias("text_key"),
                       transducer.counts(F.col("text")).alias("seen")).select(
        "doc_id", "part", "text_key", filter_audit.flags(
            seen.n_words < 200, 100 * seen.n_distinct < 50 * seen.n_words, 100 * seen.n_capitals > 2 * seen.n_chars,
            seen.n_symbols > 0).alias("fails"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(mark) == 1), F.lit(False)).alias(name)
                                           for mark, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    counted = filter_audit.count_failures(marked, ["part", "good", "toxic"], copy_bit=4)
    return filter_audit.interactions(counted, "ABCDE", watched=["good", "toxic"])
