"""Edge and vertex tables of weekly graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_edges(edges: DataFrame) -> DataFrame:
    """One edge per week and ordered pair, with the number of rows behind it (``n_tx``). Self-loops stay."""
    return edges.groupBy("period", "src", "dst").agg(F.count(F.lit(1)).alias("n_tx"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints per week."""
    return edges.select("period", F.explode(F.array("src", "dst")).alias("id")).distinct()


def undirected_pairs(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Undirected simple graph: ``period, a, b, w`` with ``a < b``, self-loops dropped, ``w`` = 2 when both
    directions exist, else 1. Input must be collapsed (one row per ordered pair). ``directed`` adds ``ways``, the sum of
    1 when ``a`` to ``b`` exists and 2 when ``b`` to ``a`` does."""
    pairs = (
        edges.where(F.col("src") != F.col("dst"))
        .select("period", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), way("src", "dst").alias("way"))
        .groupBy("period", "a", "b")
        .agg(F.count(F.lit(1)).cast("int").alias("w"), F.bit_or("way").alias("ways"))
    )
    return pairs if directed else pairs.drop("ways")


def way(src: str, dst: str) -> Column:
    """What an edge adds to the ``ways`` of its pair."""
    return F.when(F.col(src) < F.col(dst), 1).otherwise(2)


def sample_edges(edges: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of edges decided by a hash of seed, week and pair.

    Unlike ``DataFrame.sample`` the choice of an edge does not depend on partitioning or task order, so reruns
    and resized clusters keep exactly the same edges.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), "period", "src", "dst"), F.lit(scale))
    return edges.where(h < F.lit(int(round(fraction * scale))))


def drop_isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices (rows keyed ``period, id``) that touch an edge of their week."""
    return vertices.join(graph_vertices(edges), ["period", "id"], "left_semi")
