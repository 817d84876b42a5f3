"""How much of a weekly graph stays connected when its busiest accounts are taken away."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.graph.build import undirected_pairs
from ledgerscope.operators.graph.iterate import DEFAULT_MAX_ROUNDS, check_round, materialize, materialize_counting
from ledgerscope.operators.graph.structure import undirected_degrees
from ledgerscope.sources.storage import remove_written


def busiest_first(degrees: DataFrame) -> DataFrame:
    """``period, id, place``: vertices numbered from 1 by falling ``degree``, ties by id.

    Rows are dealt to tasks by range, so a vertex's place is its place in its task's range plus the sizes of the
    week's ranges before; no task orders a whole week.
    """
    dealt = materialize(
        degrees.select("period", (-F.col("degree")).alias("falling"), "id").repartitionByRange("period", "falling", "id")
        .withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("period").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("period", "part").count().select(
        "period", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("period", "part").orderBy("falling", "id")
    return dealt.withColumn("n", F.row_number().over(inside)).join(sizes, ["period", "part"]).select(
        "period", "id", (F.col("before") + F.col("n")).alias("place"))


def largest_parts(pairs: DataFrame, by: Sequence[str], max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Per graph, named by the columns ``by``: how many vertices its ``largest`` connected part has.

    ``pairs`` holds each undirected edge once (``a``, ``b``). In every round each vertex merges into its smallest neighbour,
    if that is smaller, and the merged vertices with the edges left between them are the next round's graph, until no edge is
    left. Only sizes are kept. Vertices are renamed by a hash, which gives a long of its own to each long: in random order a
    long chain shrinks by a share in each round instead of by one vertex.
    """
    by = list(by)
    live, size = materialize_counting(pairs.select(*by, F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")), F.lit(True))
    sizes: list[DataFrame] = []
    while size > 0:
        check_round(len(sizes) + 1, max_rounds, "the largest parts")
        both = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("near")), F.struct(F.col("b").alias("id"), F.col("a").alias("near"))))
        heads = live.select(*by, both.alias("e")).groupBy(*by, F.col("e.id").alias("id")).agg(F.min("e.near").alias("near")).select(
            *by, "id", F.least("id", "near").alias("head"))
        heads = materialize(heads.join(sizes[-1], [*by, "id"]) if sizes else heads.withColumn("size", F.lit(1).cast("bigint")))
        sizes.append(materialize(heads.groupBy(*by, F.col("head").alias("id")).agg(F.sum("size").alias("size"))))
        merged = live
        for end in ("a", "b"):
            merged = merged.join(heads.select(*by, F.col("id").alias(end), F.col("head").alias(f"head_{end}")), [*by, end])
        merged = merged.where("head_a <> head_b").select(*by, F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")).distinct()
        previous = live
        live, size = materialize_counting(merged, F.lit(True))
        remove_written(previous)
        remove_written(heads)
    remove_written(live)
    # A part is whole in the round in which it runs out of edges, and no vertex outgrows its part before.
    found = [s.select(*by, F.col("size").alias("largest")) for s in sizes] or [pairs.select(*by, F.lit(0).cast("bigint").alias("largest"))]
    return reduce(DataFrame.unionByName, found).groupBy(*by).agg(F.max("largest").alias("largest"))


def hub_removal(edges: DataFrame, percents: Sequence[int] = (0, 1, 5)) -> DataFrame:
    """Per week and ``removed_pct``: vertices ``removed``, the ``largest_part`` left, and its ``share`` of all vertices.

    That many percent of the vertices, rounded up, go with their edges, those with most neighbours first. Direction
    doesn't matter. ``edges`` must be collapsed.
    """
    places = materialize(busiest_first(undirected_degrees(edges)))
    cuts = places.groupBy("period").agg(F.count(F.lit(1)).alias("n")).select(
        "period", "n", F.explode(F.array(*map(F.lit, percents))).alias("removed_pct")
    ).withColumn("removed", F.ceil(F.col("n") * F.col("removed_pct") / 100))
    pairs = undirected_pairs(edges)
    for end in ("a", "b"):
        pairs = pairs.join(places.select("period", F.col("id").alias(end), F.col("place").alias(f"place_{end}")), ["period", end])
    # Each cut of each week is a graph of its own.
    left = pairs.join(F.broadcast(cuts), "period").where(F.least("place_a", "place_b") > F.col("removed"))  # a few rows a week
    largest = largest_parts(left.select("period", "removed_pct", "a", "b"), ["period", "removed_pct"])
    alone = F.when(F.col("n") > F.col("removed"), 1).otherwise(0)
    return cuts.join(largest, ["period", "removed_pct"], "left").withColumn(
        "largest_part", F.coalesce("largest", alone).cast("bigint")
    ).select("period", "removed_pct", "removed", "largest_part", (F.col("largest_part") / F.col("n")).alias("share"))
