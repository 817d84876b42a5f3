"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target number of words. A document is taken as often as its source's target goes into the
source's size; what remains of that ratio is the chance of taking it once more. The cube method settles these
chances: it moves them along directions that keep the totals of documents and words, until all but a few are 0 or
1. This *flight* runs in blocks of documents side by side, and the unsettled few of all blocks fly again together. The
last handful of each source lands by choosing the outcome nearest to its remaining words, in the company of one block
of settled documents, which can make up for a long one.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import row_name, settled

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK = 4096
_SETTLED = 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row for each source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share the total size by them. No target is
    over ``most`` times its source's size; the excess goes to the others by weight. So all targets are
    ``min(most * size, level * weight)`` with one common level, which a running sum over the sources in the order in
    which they reach their limit finds.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("reach", "rank")
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, weights))[(F.col("rank") % len(weights)).cast("int")])
        .withColumn("limit", F.col("source_size") * float(most)).withColumn("reach", F.col("limit") / F.col("weight"))
    )
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    levels = ranked.withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    # The level holds from the first source on that stays under its limit; with an empty corpus none does.
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "rank", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), "limit")).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Settle inclusion chances to 0 or 1, all but two at most, keeping their sum and the sum of ``size * chance``.

    Three unsettled documents always have a direction that changes neither sum. Moving along it until a chance
    reaches 0 or 1 settles one of them; which way is drawn so that every chance keeps its expected value.
    """
    draws = np.random.default_rng(seed).random(len(chance) + 1).tolist()
    chance, size, held = chance.tolist(), size.tolist(), []
    for k in range(len(chance)):
        if not _SETTLED < chance[k] < 1 - _SETTLED:
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / m if m > 0 else chance[i] / -m for i, m in zip(held, move, strict=True) if m)
        down = min(chance[i] / m if m > 0 else (1 - chance[i]) / -m for i, m in zip(held, move, strict=True) if m)
        step = up if draws[k] * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            chance[i] += step * m
        held = [i for i in held if _SETTLED < chance[i] < 1 - _SETTLED]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle what a flight left, staying near the expected words.

    The last few documents take the outcome with the nearest words. While turning one more document in or out
    brings the words nearer, the one that helps most is turned: a long document may be the last, and short ones can
    make up for it.
    """
    left = np.flatnonzero((chance > _SETTLED) & (chance < 1 - _SETTLED))
    out, expected = np.round(chance), float(size @ chance)
    if len(left):
        rest = expected - float(np.delete(size, left) @ np.delete(out, left))
        out[left] = min(itertools.product((0.0, 1.0), repeat=len(left)), key=lambda o: abs(float(size[left] @ o) - rest))
        error = float(size @ out) - expected
        while True:
            after = np.abs(error + size * (1 - 2 * out))
            best = int(np.argmin(after))
            if after[best] >= abs(error) - 1e-6:
                break
            error += size[best] * (1 - 2 * out[best])
            out[best] = 1 - out[best]
    return out


def _block(block: int) -> Column:
    """The block that a document is dealt to, of as many as its source's ``n`` rows need."""
    return F.pmod(F.xxhash64("key"), F.greatest(F.lit(1), F.ceil(F.col("n") / block)))


def _flight(rows: DataFrame, block: int, last: bool) -> DataFrame:
    """One flight of all rows, each source in blocks dealt by ``key``; the last one lands."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("size", "ascending")])
        size, chance = table["size"].to_numpy().astype(float), table["chance"].to_numpy()
        chance = fly(chance, size, seed=table["key"][0].as_py() & 0x7FFFFFFF)
        chance = land(chance, size) if last else chance
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    dealt = rows.withColumn("block", _block(block))
    return dealt.groupBy("source", "block").applyInArrow(settle, dealt.schema).drop("block")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``text_key``, ``source``, ``size``, ``source_size``, ``target`` and ``repeats`` of every row.

    ``repeats`` says how often the mix takes the document, at most ``most`` times; ``text_key``, a hash of the text,
    tells apart rows with the same id. Null and empty texts have size 0. Repeated rows stay repeated, each with its
    own outcome. The same rows give the same mix in any order and partitioning.
    """
    rows = settled(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", word_count(F.col("text")).alias("size")))
    sources = settled(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    targets = source_targets(sources.select("source", "source_size"), weights, most).alias("t")
    targets = settled(targets.join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "n"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    flying = (
        rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.*", "source_size", "target", "n", F.xxhash64("doc_id", "text_key").alias("key"),
                F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"))
        .withColumn("company", _block(block) == 0)
    )
    most_rows = sources.agg(F.max("n")).first()[0] or 0
    unsettled, landed = (F.col("chance") > _SETTLED) & (F.col("chance") < 1 - _SETTLED), []
    waiting, flying = flying.where(F.col("n") <= block), flying.where(F.col("n") > block)
    while most_rows > block:  # a block leaves two documents at most
        flown = settled(_flight(flying, block, last=False))
        landed.append(flown.where(~unsettled & ~F.col("company")))
        waiting = waiting.union(flown.where(~unsettled & F.col("company")))
        flying = flown.where(unsettled).withColumn("n", 2 * F.ceil(F.col("n") / block))
        most_rows = 2 * -(-most_rows // block)
    landed.append(settled(_flight(waiting.union(flying).withColumn("n", F.lit(1).cast("long")), block, last=True)))
    result = landed[0]
    for part in landed[1:]:
        result = result.union(part)
    return result.select("doc_id", "text_key", "source", "size", "source_size", "target",
                         (F.col("whole") + F.round("chance")).cast("int").alias("repeats"))


def take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix` takes it, with all of its columns."""
    chosen = mix(docs, weights, most).select(row_name(F.col("doc_id"), F.col("source")).alias("_row"),
                                             F.col("text_key").alias("_text_key"), "repeats")
    chosen = settled(chosen.groupBy("_row", "_text_key").agg(F.sum("repeats").cast("int").alias("_repeats")).where("_repeats > 0"))
    keyed = docs.withColumns({"_row": row_name(F.col("doc_id"), F.col("source")), "_text_key": F.xxhash64("text")})
    once = keyed.join(chosen, ["_row", "_text_key"]).dropDuplicates(["_row", "_text_key"])
    return once.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_repeats")))).select(*docs.columns)
