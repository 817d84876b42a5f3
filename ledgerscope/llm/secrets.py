"""Secret scans through an incremental ledger of content-addressed texts.

Every version of every file or document is addressed by the SHA-256 of its text, its *blob*. A ledger remembers
which rule versions each blob has been scanned with and what they found, so a scan reads only the pairs of blob
and rule version that no earlier scan has seen. Findings join back to all rows that hold the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import settled, small_side


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and lower-case ASCII strings one of which every match contains.

    ``group`` must have ``least`` characters, or the match is dropped. Patterns are matched leftmost first,
    without overlap.
    """

    kind: str
    pattern: str
    anchors: tuple[str, ...] = ()
    group: int = 0
    least: int = 0

    @property
    def version(self) -> str:
        """The kind with a digest of all that decides its findings."""
        what = repr((self.pattern, self.group, self.least))
        return f"{self.kind}@{hashlib.sha256(what.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule("assign", r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         ("password", "passwd", "secret", "token", "apikey", "api_key"), group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Formats that services document for their own credentials.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----",
         ("private key",)),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", ("eyj",)),
    Rule("code_host", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})",
         ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "glpat-")),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule("payment", r"\b[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    Rule("url_password", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]+:[^\s:/@]{3,}@[A-Za-z0-9.-]+", ("://",)),
)

RULES = BASE_RULES + SERVICE_RULES

_HEX_RUN = b"h" * 32
_HEX_DIGITS = bytes(ord("h") if chr(i) in "0123456789abcdef" else 0 for i in range(256))

SPAN = T.StructType([T.StructField("rule", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])
LEDGER = T.StructType([T.StructField("blob", T.StringType()),
                       T.StructField("rules", T.ArrayType(T.StringType())),
                       T.StructField("spans", T.ArrayType(SPAN))])


def find_spans(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every match, by start and then by the order of the rules; end is exclusive."""
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    lower = raw.lower()
    found = []
    for order, rule in enumerate(rules):
        if rule.anchors and not any(a.encode() in lower for a in rule.anchors):
            continue
        if rule.kind == "hex" and _HEX_RUN not in raw.translate(_HEX_DIGITS):
            continue
        for m in re.finditer(rule.pattern, text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _scan(text: Column, pending: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans of the rules whose versions ``pending`` lists."""

    def compute(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, versions in batches:
            spans = []
            for text_, wanted in zip(texts, versions, strict=True):
                wanted = set(wanted)
                own = {r.kind: r for r in rules if r.version in wanted}
                spans.append([{"rule": own[k].version, "start": a, "end": b}
                              for k, a, b in find_spans(text_, tuple(own.values()))])
            yield pd.Series(spans, dtype=object)

    return F.pandas_udf(compute, T.ArrayType(SPAN))(text, pending)


def blob_id(text: Column) -> Column:
    """The address of a text: the SHA-256 of its UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``: one row for each scan of a blob, with the rule versions it used. A path that
    holds no ledger yet gives an empty one."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there)
    return spark.read.schema(LEDGER).parquet(path) if exists else spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, path: str, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger at ``path`` lacks for the texts of ``docs``, and append it there.

    The rows to scan are chosen from keys and blobs alone: one row for each blob with pending rules, the one with
    the smallest ``key``. Only these rows' texts are then read by the scan.
    """
    spark = docs.sparkSession
    versions = F.array(*[F.lit(r.version) for r in rules])
    keyed = docs.select(F.col(key).alias("key"), F.col("text"), blob_id(F.col("text")).alias("blob"))
    seen = read_ledger(spark, path).select("blob", F.explode("rules").alias("rule"))
    seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    first = keyed.groupBy("blob").agg(F.min("key").alias("first"))
    pending = (
        first.join(seen, "blob", "left")
        .withColumn("pending", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("pending") > 0).select(F.col("blob").alias("b"), "first", "pending")
    )
    texts = keyed.join(pending, (keyed["blob"] == pending["b"]) & keyed["key"].eqNullSafe(pending["first"]))
    (
        texts.select("blob", F.col("pending").alias("rules"), _scan(F.col("text"), F.col("pending"), rules).alias("spans"))
        .dropDuplicates(["blob"])  # repeated rows share key and blob
        .write.mode("append").parquet(path)
    )


def _hits(docs: DataFrame, path: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``b`` and ``spans`` of every blob with findings of the current rules, sorted by start and order of rules."""
    kinds = docs.sparkSession.createDataFrame(
        [(r.version, i, r.kind) for i, r in enumerate(rules)], "rule string, order int, kind string")
    found = (
        read_ledger(docs.sparkSession, path).where(F.size("spans") > 0)
        .select(F.col("blob").alias("b"), F.explode("spans").alias("s")).select("b", "s.*").distinct()
        .join(F.broadcast(kinds), "rule")
        .groupBy("b").agg(F.array_sort(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("found"))
    )
    span = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return small_side(settled(found.select("b", span.alias("spans"))), 2 + F.size("spans"))


def findings(docs: DataFrame, path: str, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key``, ``blob`` and ``spans`` (sorted by start, then by the order of ``rules``) of every row of ``docs``,
    from the ledger at ``path``. Rows without findings have an empty array; repeated rows stay repeated."""
    own = docs.select(F.col(key), blob_id(F.col("text")).alias("blob"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return own.join(_hits(docs, path, rules), F.col("blob") == F.col("b"), "left").select(
        key, "blob", F.coalesce("spans", none).alias("spans"))


def cut_spans(text: str, spans: Iterable[dict]) -> str:
    """``text`` with ``[kind]`` in place of each span; ``spans`` are in order of their starts and may overlap."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += text[at : span["start"]], f"[{span['kind']}]"
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def _cut(text: Column, spans: Column) -> Column:
    def compute(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([None if t is None else cut_spans(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    return F.pandas_udf(compute, "string")(text, spans)


def redact(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``[kind]`` in place of each secret that the ledger at ``path`` holds for its text.

    Overlapping secrets become one, named after the first. All columns stay, and so do texts without findings.
    """
    hits = _hits(docs, path, rules).withColumnsRenamed({"b": "_blob", "spans": "_spans"})
    joined = docs.join(hits, blob_id(docs["text"]) == hits["_blob"], "left")
    cut = _cut(F.when(F.col("_spans").isNotNull(), F.col("text")), F.col("_spans"))  # other texts stay where they are
    return joined.withColumn("text", F.coalesce(cut, "text")).select(*docs.columns)
