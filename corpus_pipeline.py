"""From raw documents to training tokens.

Each stage takes the session, the documents that the one before kept, and the data folder, and returns documents;
the last one returns them as vocabulary pieces. Between stages, documents are written and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import mixing, pieces, quality, secrets, simhash
from ledgerscope.sources.storage import fresh_path, materialize, remove_written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below its cut."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= quality.CUT)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind."""
    ledger = fresh_path(spark, "secret-ledger")
    secrets.update_ledger(docs, ledger)
    return secrets.redact(docs, ledger).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources have their target share of words."""
    return mixing.take(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts with the public piece vocabulary in the folder ``TOKENIZER_DIR`` names."""
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = pieces.encode(F.col("text"), pieces.Tokenizer(vocabulary))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_pieces", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_copies),
    ("secret removal", remove_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; only the last stage's table stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, sf_dir), "corpus")
        remove_written(before)
    return docs
