"""PageRank of every week's directed graph, to a stated error.

The rank that dead ends give back to all vertices adds the same amount to each one, as the base rank does. So the
search leaves both out: it solves ``y = 1 + d * (shares of y along edges)``, whose solution is PageRank but for a
factor, and scales each week to a sum of 1. Rounds need only the edges between vertices that both receive and send,
which are few; what the others receive follows from one pass over all edges. Self-loops are solved in closed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerscope.operators.graph.build import graph_vertices
from ledgerscope.operators.graph.iterate import DEFAULT_MAX_ROUNDS, check_round, few_or_all, materialize
from ledgerscope.sources.storage import fresh_path, remove_written, written

#: After so many rounds each, weeks that are exact enough come to rest.
CHECK_EVERY = 5


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Per week and vertex, ``pagerank``, within the relative error ``tolerance``; each week sums to 1.

    ``edges`` is collapsed (one row for each week and ordered pair); a self-loop is an edge. The rank still under way in
    a week shrinks by ``damping`` a round at least, and no vertex can receive more than ``damping / (1 - damping)``
    times as much. A week rests once that is below half the tolerance, since every ``y`` is 1 or more.
    """
    own = F.when(F.col("src") == F.col("dst"), 1).otherwise(0)
    senders = edges.groupBy("period", "src").agg(F.count(F.lit(1)).alias("n"), F.max(own).alias("loop"))
    # A vertex with a self-loop gets ``gain`` times what reaches it from others.
    gained = senders.select("period", "src", "n", (1 / (1 - damping * F.col("loop") / F.col("n"))).alias("gain"))
    gained = materialize(gained)
    shares = materialize(
        edges.where(F.col("src") != F.col("dst")).join(gained, ["period", "src"])
        .select("period", "src", "dst", (damping * F.col("gain") / F.col("n")).alias("share"))
    )
    enough = tolerance / 2 * (1 - damping) / damping
    spark = edges.sparkSession
    waves = fresh_path(spark, "page_rank")
    into_senders = materialize(shares.join(shares.select("period", F.col("src").alias("dst")).distinct(), ["period", "dst"], "left_semi"))
    inner = materialize(into_senders.join(into_senders.select("period", F.col("dst").alias("src")).distinct(), ["period", "src"], "left_semi"))
    # The first wave is what 1 for every vertex sends on; later ones hold only vertices that rank still reaches.
    wave = into_senders.groupBy("period", F.col("dst").alias("id")).agg(F.sum("share").alias("z"))
    rounds = 0
    while True:
        rounds += 1
        check_round(rounds, max_rounds, "PageRank")
        path, observed = f"{waves}/wave={rounds}", Observation()
        wave.observe(observed, F.count(F.lit(1)).alias("n")).write.parquet(path)
        size = observed.get["n"]
        if not size:
            break
        moving = spark.read.schema(wave.schema).parquet(path)
        if rounds % CHECK_EVERY == 0:
            totals = moving.groupBy("period").agg(F.sum("z").alias("total"))  # one number for each week
            weeks = [row["period"] for row in totals.where(F.col("total") > enough).collect()]
            moving = moving.where(F.col("period").isin(weeks))
        wave = inner.join(few_or_all(moving.withColumnRenamed("id", "src"), size), ["period", "src"]).groupBy(
            "period", F.col("dst").alias("id")
        ).agg(F.sum(F.col("share") * F.col("z")).alias("z"))
    remove_written(into_senders)
    remove_written(inner)
    sent_on = written(spark, waves).groupBy("period", F.col("id").alias("src")).agg(F.sum("z").alias("z"))
    received = shares.join(sent_on, ["period", "src"], "left").groupBy("period", F.col("dst").alias("id")).agg(
        F.sum(F.col("share") * (1 + F.coalesce("z", F.lit(0.0)))).alias("z"))
    gain = gained.select("period", F.col("src").alias("id"), "gain")
    unscaled = materialize(
        graph_vertices(edges).join(received, ["period", "id"], "left").join(gain, ["period", "id"], "left").select(
            "period", "id", ((1 + F.coalesce("z", F.lit(0.0))) * F.coalesce("gain", F.lit(1.0))).alias("y"))
    )
    remove_written(shares)
    totals = unscaled.groupBy("period").agg(F.sum("y").alias("total"))  # one row for each week
    return unscaled.join(F.broadcast(totals), "period").select("period", "id", (F.col("y") / F.col("total")).alias("pagerank"))
