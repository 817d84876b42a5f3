"""Connected components of an undirected graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``src``, ``dst`` longs); the component is its smallest node.

    Each round, a node takes the smallest label among its neighbours and then the label of its own label, so
    labels travel in doubling steps. Rounds are written to the shared folder and end when no label changes.
    Null ends, self-links and repeats are ignored; no links give no rows.
    """
    clean = links.where("src <> dst").select("src", "dst")
    both = settled(clean.union(clean.select("dst", "src")).distinct())
    labels = settled(both.groupBy(F.col("src").alias("node"))
                     .agg(F.least(F.min("dst"), F.col("src")).alias("component"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        near = labels.select(F.col("node").alias("dst"), F.col("component").alias("offer"))
        offers = both.join(near, "dst").groupBy(F.col("src").alias("node")).agg(F.min("offer").alias("offer"))
        hooked = settled(labels.join(offers, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component")))
        parents = hooked.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = settled(hooked.join(parents, "component").select(
            "node", F.col("above").alias("component"), (F.col("above") != F.col("before")).alias("moved")))
    return labels.select("node", "component")
