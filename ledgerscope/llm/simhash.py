"""SimHash near-duplicates through covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority of the hashes of its word shingles. Two fingerprints link when
they differ in at most ``max_bits`` bits. Candidates come from ``2 ** (max_bits + 1) - 1`` tables whose bit
masks have a structure that makes misses impossible: bit ``i`` gets the non-zero vector ``m(i)`` over GF(2) with
``max_bits + 1`` coordinates, and table ``v`` keeps the bits with ``<m(i), v> = 1``. Any ``max_bits`` differing
bits span too small a space to block every ``v``, so some table keeps none of them and both fingerprints share
its bucket.

No bucket is expanded into all of its pairs. A bucket with two fingerprints is one pair. The members of fuller
buckets meet at *centres*, the fingerprints at most half the distance away: two fingerprints within the distance
always share one, a centre has a bounded number of members, and all of them are within the distance of each
other, so a star around the smallest keeps every connection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import row_name, settled
from .text import words

BITS = 64
HASH_SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)
_ROWS_PER_LANE = 255  # the most ones that a byte can count


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes`` (unsigned 64-bit, not empty)."""
    padding = -len(hashes) % _ROWS_PER_LANE
    rows = np.concatenate([hashes, np.zeros(padding, np.uint64)]) if padding else hashes
    counts = np.empty((8, 8), np.int64)  # [bit within byte, byte]
    for k in range(8):
        lanes = ((rows >> np.uint64(k)) & _LOW_BITS).reshape(-1, _ROWS_PER_LANE).sum(axis=1, dtype=np.uint64)
        counts[k] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    ones = (2 * counts.T.reshape(-1) > len(hashes)).astype(np.uint8)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned SimHash of a text: ASCII letters in lower case, word shingles with repeats; 0 without words.

    A text with fewer words than a shingle has its whole word sequence as its only shingle.
    """
    tokens = [w.lower() for w in words(text)]
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(tokens))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(tokens) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(tokens) - n + 1)
    return majority_bits(hashes)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """:func:`text_fingerprint` as a long column (the same 64 bits, signed)."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(prints.view(np.int64))

    return F.pandas_udf(compute, "long")(text)


def covering_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks such that any ``max_bits`` positions are all left out by at least one mask."""
    vectors = 2 ** (max_bits + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if (1 + i % vectors & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _flip(print_: Column, i: int) -> Column:
    return print_.bitwiseXOR(F.lit((1 << i) - (1 << BITS) if i == BITS - 1 else 1 << i))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly the fingerprints within ``max_bits`` bits, directly or in steps.

    ``prints`` has distinct ``print`` values; ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the distance to a shared centre")
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("kept"))
                       for t, m in enumerate(covering_masks(max_bits))])
    placed = prints.select("print", F.explode(tables).alias("at")).select("print", "at.*")
    shared = settled(
        placed.groupBy("t", "kept")
        .agg(F.count("*").alias("n"), F.min("print").alias("src"), F.max("print").alias("dst"))
        .where("n > 1")
    )
    pairs = shared.where((F.col("n") == 2) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
    crowded = placed.join(shared.where("n > 2").select("t", "kept"), ["t", "kept"], "left_semi")
    centres = crowded.select("print").distinct().withColumn("centre", F.col("print"))
    for _ in range(max_bits // 2):
        around = F.array(F.col("centre"), *[_flip(F.col("centre"), i) for i in range(BITS)])
        centres = centres.select("print", F.explode(around).alias("centre"))
    stars = (
        centres.groupBy("centre").agg(F.collect_set("print").alias("members")).where(F.size("members") > 1)
        .select(F.array_min("members").alias("src"), F.explode("members").alias("dst"))
        .where("src <> dst")
    )
    return pairs.select("src", "dst").union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's fingerprint and near-duplicate component.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``text_key`` (a hash of the text that tells apart rows
    with the same id), ``print`` (long), ``root`` (the component's smallest fingerprint) and ``component_id``,
    the smallest id of the rows reachable over links. Null and empty texts share the fingerprint 0; rows without
    an id take part, and a component of only such rows has a null id. Repeated rows stay repeated. An empty table
    gives an empty result.
    """
    rows = settled(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                               fingerprint(F.col("text"), shingle_words).alias("print")))
    groups = settled(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(groups.select("print"), max_bits))
    members = linked.select(F.col("node").alias("print"), F.col("component").alias("root")).join(groups, "print")
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = settled(members.join(firsts, "root").select("print", "root", "component_id"))
    component = settled(
        groups.join(merged, "print", "left")
        .select("print", F.coalesce("root", "print").alias("root"),
                F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return rows.join(component, "print").select("doc_id", "text_key", "print", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the smallest id, and among rows with
    that id the one with the smallest text hash. All columns stay; columns of other names don't matter."""
    found = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    keep = settled(found.groupBy("root").agg(F.min(order).alias("first"))
                   .select(row_name(F.col("first.doc_id")).alias("_row"), F.col("first.text_key").alias("_text_key")))
    keyed = docs.withColumns({"_row": row_name(F.col("doc_id")), "_text_key": F.xxhash64("text")})
    kept = keyed.join(keep, ["_row", "_text_key"], "left_semi").dropDuplicates(["_row", "_text_key"])
    return kept.select(*docs.columns)
