"""Block production: cleaned baker cycles, per-cycle statistics and the head-count Nakamoto index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.time import period_of
from ledgerscope.operators.inequality import value_bucket
from ledgerscope.sources.schemas import BAKER_CYCLE_COLUMNS


def clean_baker_cycles(baker_cycles: DataFrame) -> DataFrame:
    """The 18 stake and reward columns, every row, values unchanged."""
    return baker_cycles.select(*BAKER_CYCLE_COLUMNS)


def cycle_baking_stats(baker_cycles: DataFrame) -> DataFrame:
    """Per cycle: rows that baked, their block sum (null if none), distinct bakers, rows with block rewards."""
    baked = F.col("blocks") != 0
    return baker_cycles.groupBy("cycle").agg(
        F.count(F.when(baked, 1)).cast("bigint").alias("blocks_count"),
        F.sum(F.when(baked, F.col("blocks"))).cast("bigint").alias("blocks_sum"),
        F.count_distinct("baker_id").cast("bigint").alias("bakers"),
        F.count(F.when(F.col("block_rewards") != 0, 1)).cast("bigint").alias("rewarded_rows"),
    )


def nakamoto_index(total_bakers) -> "F.Column":
    """Head-count proxy of the Nakamoto coefficient: a third of the bakers, rounded down (stake ignored)."""
    col = F.col(total_bakers) if isinstance(total_bakers, str) else total_bakers
    return F.floor(col / 3).cast("bigint")


def stake_nakamoto(rows: DataFrame, value: str = "staking_balance", by: Sequence[str] = ("cycle",), parts: int = 3) -> DataFrame:
    """Per group: the fewest holders whose combined ``value`` exceeds ``1/parts`` of the group's total.

    The stake-weighted Nakamoto coefficient (with ``parts = 3``, the bakers that together could stall
    consensus). Returns ``*by, bakers, total_stake, stake_nakamoto`` over positive values only.

    Exact and without ordering a whole group in one task. Holders sorted by value, largest first, are counted
    while the stake strictly ahead of them is at most ``total / parts``. For a run of ``c`` equal values ``x``
    with ``G`` ahead of the run, that is ``min(c, (total - parts*G) div (parts*x) + 1)`` holders (none when
    ``parts*G > total``). ``G`` is the sum of larger log-scale buckets (a small per-group table) plus the sum
    of larger values inside the own bucket (a window over one bucket). Sums are exact integers.
    """
    by = list(by)
    x = F.col(value).cast("decimal(38,0)")
    hist = (
        rows.where(F.col(value) > 0)
        .groupBy(*by, x.alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("w", F.col("x") * F.col("c"))
        .withColumn("bucket", value_bucket(F.col("x").cast("double")))
    )
    larger_inside = Window.partitionBy(*by, "bucket").orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("ahead_inside", F.coalesce(F.sum("w").over(larger_inside), F.lit(0)))
    per_bucket = hist.groupBy(*by, "bucket").agg(F.sum("w").alias("bw"))
    larger_buckets = Window.partitionBy(*by).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *by,
        "bucket",
        F.coalesce(F.sum("bw").over(larger_buckets), F.lit(0)).alias("ahead_buckets"),
        F.sum("bw").over(Window.partitionBy(*by)).alias("total"),
    )
    slack = F.col("total") - F.lit(parts) * (F.col("ahead_buckets") + F.col("ahead_inside"))
    step = F.lit(parts) * F.col("x")
    ranked = hist.join(per_bucket, [*by, "bucket"]).select(*by, "c", "total", slack.alias("slack"), step.alias("step"))
    counted = F.when(F.col("slack") >= 0, F.least(F.col("c"), F.expr("slack div step") + 1)).otherwise(F.lit(0))
    return ranked.groupBy(*by).agg(
        F.sum("c").cast("bigint").alias("bakers"),
        F.first("total").cast("decimal(38,0)").alias("total_stake"),
        F.sum(counted).cast("bigint").alias("stake_nakamoto"),
    )


def with_nakamoto_index(cycles: DataFrame) -> DataFrame:
    return cycles.withColumn("nakamoto_index", nakamoto_index("total_bakers"))


def boundary_levels(cycles: DataFrame) -> DataFrame:
    """The first and last level of every cycle (two per cycle; the cycle table is small and fixed)."""
    return cycles.select(F.explode(F.array("first_level", "last_level")).alias("level")).distinct()


def cycle_boundaries(cycles: DataFrame, times: DataFrame) -> DataFrame:
    """Cycles with the times of their first and last level; a cycle with either time unknown is dropped."""
    first = times.select(F.col("level").alias("first_level"), F.col("ts").alias("first_ts"))
    last = times.select(F.col("level").alias("last_level"), F.col("ts").alias("last_ts"))
    return cycles.join(first, "first_level").join(last, "last_level")


def weekly_nakamoto(timed_cycles: DataFrame) -> DataFrame:
    """Mean Nakamoto index of the cycles starting in each ISO week, rounded half up to 3 decimals."""
    return (
        timed_cycles.select(period_of("first_ts").alias("period"), "nakamoto_index")
        .groupBy("period")
        .agg(F.round(F.avg("nakamoto_index"), 3).alias("avg_nakamoto_index"))
    )


def baker_performance(baker_cycles: DataFrame) -> DataFrame:
    """Per baker: counted ``cycles``, ``blocks`` made, blocks ``expected``, their ratio, and the ``longest_idle`` run.

    A cycle counts once some baker made a block in it. A run is a series of counted cycles in which the baker is listed
    without any block. Rows without a finite expectation take no part in ``expected`` and ``performance``.
    """
    known = F.col("expected_blocks").isNotNull() & ~F.isnan("expected_blocks") & (F.abs("expected_blocks") != float("inf"))
    per = baker_cycles.groupBy("cycle", "baker_id").agg(
        F.coalesce(F.sum("blocks"), F.lit(0)).alias("blocks"),
        F.sum(F.when(known, F.col("expected_blocks"))).cast("double").alias("expected"),
        F.sum(F.when(known, F.col("blocks"))).alias("judged"),
    )
    counted = baker_cycles.where("blocks > 0").select("cycle").distinct().select(
        "cycle", F.row_number().over(Window.orderBy("cycle")).alias("place"))
    listed = per.join(F.broadcast(counted), "cycle")  # one row for each cycle
    # Within an unbroken run, places grow as fast as the baker's idle cycles do.
    idle = F.col("blocks") == 0
    order = Window.partitionBy("baker_id", "idle").orderBy("place")
    runs = listed.withColumn("idle", idle).withColumn("run", F.col("place") - F.row_number().over(order))
    sums = runs.groupBy("baker_id", "idle", "run").agg(
        F.count(F.lit(1)).alias("cycles"), *[F.sum(c).alias(c) for c in ("blocks", "expected", "judged")]
    ).groupBy("baker_id").agg(
        F.sum("cycles").alias("cycles"), F.sum("blocks").cast("bigint").alias("blocks"), F.sum("expected").alias("expected"),
        F.sum("judged").alias("judged"), F.coalesce(F.max(F.when(F.col("idle"), F.col("cycles"))), F.lit(0)).alias("longest_idle"),
    )
    return sums.select("baker_id", "cycles", "blocks", "expected",
                       F.when(F.col("expected") != 0, F.col("judged") / F.col("expected")).alias("performance"), "longest_idle")
