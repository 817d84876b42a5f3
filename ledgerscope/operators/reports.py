"""Report tables: dated, trimmed and ordered weekly series, shares, stacked chains and distance bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.time import legacy_key_week, legacy_key_year, period_report_date, period_week, period_year
from ledgerscope.operators.inequality import value_bucket
from ledgerscope.sources.storage import materialize

# Default study window of the reports, inclusive: 2018 week 26 to 2022 week 34.
STUDY_START, STUDY_END = 201826, 202234


def split_legacy_key(df: DataFrame, key: str = "legacy_key") -> DataFrame:
    """Add ``legacy_year`` (first four characters) and ``legacy_week`` (the rest) of a legacy week key."""
    return df.withColumn("legacy_year", legacy_key_year(key)).withColumn("legacy_week", legacy_key_week(key))


def with_period_date(df: DataFrame) -> DataFrame:
    """Add ``year``, ``week`` and the report date (1 January + 7 x week days) of ``period``."""
    return (
        df.withColumn("year", period_year("period"))
        .withColumn("week", period_week("period"))
        .withColumn("report_date", period_report_date("period"))
    )


def trim_periods(df: DataFrame, lo: int = STUDY_START, hi: int = STUDY_END) -> DataFrame:
    """Keep weeks ``lo <= period <= hi`` (inclusive)."""
    return df.where(F.col("period").between(F.lit(lo), F.lit(hi)))


def chronological(df: DataFrame) -> DataFrame:
    """Order by period as a number."""
    return df.orderBy("period")


def share(part: Column | str, whole: Column | str, scale: float = 1.0) -> Column:
    """``scale * part / whole``; null when ``whole`` is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.when(w != 0, p.cast("double") * F.lit(scale) / w.cast("double"))


def align_metrics(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Two weekly series side by side."""
    return left.join(right, "period", how)


def compare_chains(series: Mapping[str, DataFrame]) -> DataFrame:
    """Stack one weekly metric of several chains with a ``chain`` column."""
    stacked = None
    for name, df in series.items():
        tagged = df.select(F.lit(name).alias("chain"), *df.columns)
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked


def ordered_bucket(x: Column) -> Column:
    """Log-scale bucket id of a double that is monotone over all values: negatives below zero below positives."""
    return (
        F.when(x > 0, value_bucket(x))
        .when(x == 0, F.lit(-(1 << 20)))
        .otherwise(F.lit(-(1 << 21)) - value_bucket(-x))
    )


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group, exact percentiles of ``value`` (nulls ignored), interpolated like Spark's ``percentile``.

    For ``n`` values sorted ascending, percentile ``p`` sits at position ``pos = p * (n - 1)`` and is
    ``v[floor(pos)] + (pos - floor(pos)) * (v[ceil(pos)] - v[floor(pos)])``. Columns ``q0, q1, ...`` follow
    ``probs``.

    No group is sorted or held in one task. Equal values are counted together, distinct values fall in
    ordered log-scale buckets, and bucket counts (a small per-group table) locate the buckets holding the
    needed ranks. Only those buckets, at most two per percentile, have their distinct values ordered.
    """
    by = list(by)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("bucket", ordered_bucket(F.col("x")))
    )
    lower = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        hist.groupBy(*by, "bucket")
        .agg(F.sum("c").alias("bc"))
        .withColumn("start", F.coalesce(F.sum("bc").over(lower), F.lit(0)))
        .withColumn("n", F.sum("bc").over(Window.partitionBy(*by)))
    )
    wanted = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), F.lit(float(p)).alias("p"))
                for i, p in enumerate(probs)
                for side in ("lo", "hi")
            ]
        )
    )
    groups = buckets.select(*by, "n").distinct()
    pos = F.col("p") * (F.col("n") - 1)
    rank = F.when(F.col("side") == "lo", F.floor(pos)).otherwise(F.ceil(pos)).cast("bigint")
    targets = groups.select(*by, "n", wanted.alias("w")).select(*by, "w.*", pos.alias("pos"), rank.alias("rank"))
    located = targets.alias("t").join(
        buckets.alias("b"),
        [F.col(f"t.{k}") == F.col(f"b.{k}") for k in by]
        + [F.col("t.rank") >= F.col("b.start"), F.col("t.rank") < F.col("b.start") + F.col("b.bc")],
    ).select(*[F.col(f"t.{k}") for k in by], "t.i", "t.side", "t.pos", "t.rank", "b.bucket", "b.start")
    needed = located.select(*by, "bucket", "start").distinct()
    below = Window.partitionBy(*by, "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        hist.join(needed, [*by, "bucket"])
        .withColumn("first", F.col("start") + F.coalesce(F.sum("c").over(below), F.lit(0)))
        .select(*by, "bucket", "x", "first", (F.col("first") + F.col("c")).alias("past"))
    )
    picked = located.join(ranked, [*by, "bucket"]).where(
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    )
    per_prob = picked.groupBy(*by, "i").agg(
        F.first("pos").alias("pos"),
        F.max(F.when(F.col("side") == "lo", F.col("x"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("x"))).alias("hi"),
    )
    frac = F.col("pos") - F.floor("pos")
    per_prob = per_prob.withColumn("q", F.col("lo") + frac * (F.col("hi") - F.col("lo")))
    return per_prob.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])


def distance_bands(df: DataFrame, k: int = 8, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Summaries of ``norm_balance`` per distance for the ``k`` smallest distances present.

    ``exact=True`` uses :func:`exact_percentiles`, which orders only the few value buckets holding the needed
    ranks; ``exact=False`` uses ``percentile_approx`` sketches (rank error about 1/accuracy) that merge
    map-side. Neither holds a whole distance group in one task.
    """
    rows = df.where(F.col("norm_balance").isNotNull())
    nearest = rows.select("distance").distinct().orderBy("distance").limit(k)
    rows = rows.join(F.broadcast(nearest), "distance", "left_semi")
    moments = [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("norm_balance").alias("mean"),
        F.stddev_samp("norm_balance").alias("std"),
    ]
    if exact:
        # The percentile plan reads its input in several branches; write the rows once so the distance
        # search behind them runs once.
        rows = materialize(rows.select("distance", "norm_balance"), "distance_band_rows")
        q = exact_percentiles(rows, ["distance"], "norm_balance", [0.025, 0.975])
        stats = rows.groupBy("distance").agg(*moments).join(q, "distance")
    else:
        approx = F.percentile_approx(F.col("norm_balance"), F.array(F.lit(0.025), F.lit(0.975)), accuracy)
        stats = rows.groupBy("distance").agg(*moments, approx.alias("q")).select(
            "distance", "n", "mean", "std", F.col("q")[0].alias("q0"), F.col("q")[1].alias("q1")
        )
    return stats.select(
        "distance",
        "n",
        "mean",
        "std",
        F.col("q0").cast("double").alias("p2_5"),
        F.col("q1").cast("double").alias("p97_5"),
        (F.col("mean") - 2 * F.col("std")).alias("lower"),
        (F.col("mean") + 2 * F.col("std")).alias("upper"),
    )
