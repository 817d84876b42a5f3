"""How document filters interact: what each one removes, alone and in every order.

Documents are reduced to the set of filters that they fail. However many documents there are, a part of the corpus has
at most ``2 ** filters`` such sets, and every figure of every order follows from their counts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import settled


def flags(*failures: Column) -> Column:
    """One number for the filters that a row fails: bit ``i`` for the ``i``-th condition; null doesn't fail."""
    bits = [F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(failures)]
    return sum(bits[1:], bits[0]).cast("int")


def text_key(text: Column) -> Column:
    """128 bits that tell texts apart; null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def count_failures(rows: DataFrame, keys: Sequence[str], copy_bit: int) -> DataFrame:
    """Rows per ``keys`` and ``fails``, where a copy of a text with a smaller id also fails the filter ``copy_bit``.

    ``rows`` has ``doc_id``, ``text_key``, ``keys`` and ``fails``. A row without an id is no copy, nor are rows that
    share the smallest id. Copies are never gathered: a text's first rows are counted once as what they are, and once
    taken off those counted as copies.
    """
    rows = settled(rows)
    firsts = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    kept = rows.join(firsts, ["text_key", "doc_id"], "left_semi").select(*rows.columns).union(rows.where("doc_id IS NULL"))
    as_copy = F.col("fails").bitwiseOR(F.lit(1 << copy_bit)).alias("fails")

    def tally(some: DataFrame, sign: int, fails: Column | str) -> DataFrame:
        return some.groupBy(*keys, fails).agg((F.count("*") * sign).alias("n"))

    counted = tally(rows, 1, as_copy).union(tally(kept, -1, as_copy)).union(tally(kept, 1, "fails"))
    return counted.groupBy(*keys, "fails").agg(F.sum("n").alias("n")).where("n > 0")


def interactions(counted: DataFrame, filters: str, watched: Sequence[str] = ()) -> DataFrame:
    """Figures of every step of every order of the filters, for each ``part``.

    ``counted`` has ``part``, ``fails`` (bits in the order of ``filters``, one letter for each), ``n`` rows, and for each
    name in ``watched`` a boolean. Returns ``part``, ``filter_order``, ``step`` and, of the step's filter: ``kept`` after
    it, ``removed`` by it, ``redundant`` (fails, but an earlier filter removed it), ``unique_fails`` (fails no other),
    ``<name>_lost`` (removed rows for which the name holds) and ``shapley`` (removed, summed over all orders). Every part
    has every step, zeros included; no rows give no result.
    """
    indices = range(len(filters))
    orders: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for order in itertools.permutations(indices):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            orders.setdefault((i, before), []).append((name, step))
            before |= 1 << i
    # Steps with the same filter and the same earlier ones, whatever their order, share their figures.
    turns = F.explode(F.array(*[F.struct(F.lit(1 << i).alias("own"), F.lit(before).alias("before")) for i, before in orders]))
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    hit, late = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0

    def total(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n") * weight).otherwise(0)).cast("long")

    share = F.lit(math.factorial(len(filters))) / F.greatest(F.bit_count("fails"), F.lit(1))
    figures = counted.select("*", turns.alias("turn")).select(*counted.columns, "turn.*").groupBy("part", "own", "before").agg(
        total(~hit & ~late).alias("kept"), total(hit & ~late).alias("removed"), total(hit & late).alias("redundant"),
        total(fails == own).alias("unique_fails"), *[total(hit & ~late & F.col(w)).alias(f"{w}_lost") for w in watched],
        total(hit, share.cast("long")).alias("shapley"))
    steps = counted.sparkSession.createDataFrame(
        [(1 << i, before, *step) for (i, before), several in orders.items() for step in several],
        "own int, before int, filter_order string, step int")
    return figures.join(F.broadcast(steps), ["own", "before"]).select(
        "part", "filter_order", "step", *[c for c in figures.columns if c not in ("part", "own", "before")])
