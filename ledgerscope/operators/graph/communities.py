"""Label propagation communities ("entities") of weekly graphs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.graph.iterate import materialize
from ledgerscope.operators.graph.structure import Neighbours, neighbours
from ledgerscope.sources.storage import remove_written


def most_voted(votes: DataFrame, *more: Column) -> DataFrame:
    """``period, id, label`` from ``period, id, label, n``: each vertex's label with the most votes, ties to the smallest.
    ``more`` are further aggregates of a vertex's votes to add.

    Votes and label are put into one number, greatest for the most votes and then for the smallest label. Spark finds its
    maximum by hashing, where that of a pair would have all votes sorted twice.
    """
    span, last = F.lit(Decimal(2**64)), F.lit(Decimal(2**63 - 1))
    preference = (F.col("n") * span + (last - F.col("label"))).cast("decimal(38,0)")
    best = votes.groupBy("period", "id").agg(F.max(preference).alias("best"), *more)
    return best.withColumn("best", (last - F.col("best") % span).cast("bigint")).withColumnRenamed("best", "label")


def _links(edges: DataFrame, near: Neighbours) -> tuple[DataFrame, DataFrame]:
    """Edges as votes ``period, voter, id, n``, and apart from them ``period, hub, id, n`` of leaves: vertices with one
    neighbour and no self-loop. Of two leaves linked with each other the smaller one is the hub."""
    loops = edges.where("src = dst").select("period", F.col("src").alias("id"))
    single = near.ends.where("k = 1").select("period", "id").join(loops, ["period", "id"], "left_anti")
    single = materialize(single.withColumn("single", F.lit(True)))
    linked = near.pairs
    for end in ("a", "b"):
        linked = linked.join(single.select("period", F.col("id").alias(end), F.col("single").alias(f"{end}_single")), ["period", end], "left")
    leaf = F.when(F.col("b_single"), F.col("b")).when(F.col("a_single"), F.col("a"))
    linked = materialize(linked.select("period", "a", "b", F.col("w").cast("bigint").alias("n"), leaf.alias("leaf")))
    remove_written(single)
    hub = F.when(F.col("leaf") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    leaves = linked.where("leaf IS NOT NULL").select("period", hub.alias("hub"), F.col("leaf").alias("id"), "n")
    inner = linked.where("leaf IS NULL")
    votes = (
        inner.select("period", F.col("a").alias("voter"), F.col("b").alias("id"), "n")
        .unionByName(inner.select("period", F.col("b").alias("voter"), F.col("a").alias("id"), "n"))
        .unionByName(loops.select("period", F.col("id").alias("voter"), "id", F.lit(2).cast("bigint").alias("n")))
    )
    return materialize(votes), leaves


def label_propagation(edges: DataFrame, rounds: int = 5, near: Neighbours | None = None) -> DataFrame:
    """Synchronous label propagation for exactly ``rounds`` rounds (at least one); ``period, id, label``.

    Labels start as vertex ids. Each collapsed edge ``u -> v`` gives ``v`` a vote for ``u``'s label and ``u``
    a vote for ``v``'s label, so a reciprocal pair votes twice and a self-loop gives two votes for the own
    label. A vertex takes its most voted label, ties to the smallest. Vote counts and the choice are
    aggregates with map-side partials, so a hub's votes never gather in one task before they are combined.

    A leaf takes the label that its only neighbour had a round before, and so gives it back the one of two rounds before.
    Most accounts of a week are leaves, so rounds run without them: a vertex keeps its last two labels and the number of
    its leaves' votes. ``near`` has the :func:`neighbours` of ``edges``, if these are a table of collapsed edges.
    """
    if near is None:
        edges = materialize(edges.select("period", "src", "dst").distinct())
        near = neighbours(edges)
    inner, leaves = _links(edges, near)
    of_leaves = F.coalesce(F.sum(F.when(F.col("leaf"), F.col("n"))), F.lit(0)).alias("leaf_votes")
    heard = inner.select("period", "id", F.col("voter").alias("label"), "n", F.lit(False).alias("leaf")).unionByName(
        leaves.select("period", F.col("hub").alias("id"), F.col("id").alias("label"), "n", F.lit(True).alias("leaf")))
    labels = materialize(most_voted(heard, of_leaves).withColumn("before", F.col("id")))
    for _ in range(rounds - 1):
        none = F.lit(None).cast("bigint")
        own = labels.select("period", "id", F.col("before").alias("label"), F.col("leaf_votes").alias("n"), "leaf_votes", F.col("label").alias("before"))
        heard = inner.join(labels.select("period", F.col("id").alias("voter"), "label"), ["period", "voter"]).select(
            "period", "id", "label", "n", none.alias("leaf_votes"), none.alias("before"))
        kept = [F.max(c).alias(c) for c in ("leaf_votes", "before")]
        votes = heard.unionByName(own).groupBy("period", "id", "label").agg(F.sum("n").alias("n"), *kept)
        previous, labels = labels, materialize(most_voted(votes, *kept))
        remove_written(previous)
    everyone = materialize(labels.select("period", "id", "label").unionByName(
        leaves.join(labels.select("period", F.col("id").alias("hub"), F.col("before").alias("label")), ["period", "hub"])
        .select("period", "id", "label")))
    for used in (labels, inner):
        remove_written(used)
    return everyone


def entity_summary(labels: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Per week: largest entity, mean addresses per entity, entities and vertices counted.

    ``vertices`` (``period, id``) narrows the count to those vertices, for example accounts of a known type.
    """
    if vertices is not None:
        labels = labels.join(vertices, ["period", "id"], "left_semi")
    sizes = labels.groupBy("period", "label").agg(F.count(F.lit(1)).alias("size"))
    per = sizes.groupBy("period").agg(
        F.max("size").cast("bigint").alias("max_count_entity"),
        F.count(F.lit(1)).cast("bigint").alias("total_labels"),
        F.sum("size").cast("bigint").alias("total_vertices"),
    )
    return per.select(
        "period",
        "max_count_entity",
        (F.col("total_vertices") / F.col("total_labels")).alias("avg_address_per_entity"),
        "total_labels",
        "total_vertices",
    )


def entity_size_distribution(labels: DataFrame) -> DataFrame:
    """Per week and entity size: ``entities`` with that many addresses. Both counts are aggregates with
    map-side partials, so a giant entity costs one row per task, not one task."""
    sizes = labels.groupBy("period", "label").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return sizes.groupBy("period", "size").agg(F.count(F.lit(1)).cast("bigint").alias("entities"))


def track_entities(labels: DataFrame) -> DataFrame:
    """Per week and entity: its ``members``, the entity of the week before that it continues, and their overlap.

    That is the one with the greatest share of common members among all members of the two, ties to the smaller label;
    ``prev_label`` is null if there is none. The week before is the last one with a graph. Labels are only names.
    """
    weeks = labels.select("period").distinct()
    following = weeks.select("period", F.lead("period").over(Window.orderBy("period")).alias("next"))  # a row for each week
    sizes = labels.groupBy("period", "label").agg(F.count(F.lit(1)).alias("members"))
    earlier = labels.withColumnRenamed("label", "prev_label").join(F.broadcast(following), "period").where("next IS NOT NULL")
    shared = (
        labels.join(earlier.select(F.col("next").alias("period"), "id", "prev_label"), ["period", "id"])
        .groupBy("period", "label", "prev_label").agg(F.count(F.lit(1)).alias("shared"))
    )
    before = sizes.join(F.broadcast(following), "period").select(
        F.col("next").alias("period"), F.col("label").alias("prev_label"), F.col("members").alias("prev_members"))
    overlap = F.col("shared") / (F.col("members") + F.col("prev_members") - F.col("shared"))
    best = (
        shared.join(sizes, ["period", "label"]).join(before, ["period", "prev_label"])
        .select("period", "label", F.struct(overlap.alias("overlap"), (-F.col("prev_label")).alias("low"), "prev_label", "shared").alias("p"))
        .groupBy("period", "label").agg(F.max("p").alias("p"))
    )
    return sizes.join(best, ["period", "label"], "left").select(
        "period", "label", "members", "p.prev_label", F.coalesce("p.shared", F.lit(0)).alias("shared"),
        F.coalesce("p.overlap", F.lit(0.0)).alias("overlap"))
