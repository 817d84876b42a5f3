"""Degree-distribution jobs: weekly power-law fits of the fee graph and their model comparisons.

The per-week degree histogram (one row per distinct degree) is written once as a table and every fit and
comparison of a job reads it, so the fee graph is built once per job however many models are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import distributions as dist
from ledgerscope.operators.graph import structure
from ledgerscope.plans.inputs import Ledger
from ledgerscope.sources.storage import materialize


def degree_histogram_table(edges: DataFrame) -> DataFrame:
    """Per week and distinct total degree, the number of vertices, written once."""
    return materialize(dist.degree_counts(structure.degrees(edges)), "degree_histogram")


def _fit(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    hist = degree_histogram_table(Ledger(spark, root).fee_graph())
    return hist, dist.power_law_fit_counts(hist)


def weekly_power_law_alpha(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root)[1]


def weekly_exponential_comparison(spark: SparkSession, root: str) -> DataFrame:
    hist, fit = _fit(spark, root)
    return dist.compare_exponential(hist, fit)


def weekly_truncated_power_law_comparison(spark: SparkSession, root: str) -> DataFrame:
    hist, fit = _fit(spark, root)
    return dist.compare_truncated(hist, fit)


def weekly_lognormal_comparison(spark: SparkSession, root: str) -> DataFrame:
    hist, fit = _fit(spark, root)
    return dist.compare_lognormal(hist, fit)


def weekly_power_law_fit(spark: SparkSession, root: str) -> DataFrame:
    """Power-law fit with its three comparisons, one row per week."""
    hist, fit = _fit(spark, root)
    fit = materialize(fit, "power_law_fit")
    exp = dist.compare_exponential(hist, fit).select("period", F.col("r").alias("exponential_r"), F.col("p").alias("exponential_p"))
    tr = dist.compare_truncated(hist, fit).select("period", F.col("r").alias("truncated_r"), F.col("p").alias("truncated_p"))
    ln = dist.compare_lognormal(hist, fit).select("period", F.col("r").alias("lognormal_r"), F.col("p").alias("lognormal_p"))
    return fit.join(exp, "period", "left").join(tr, "period", "left").join(ln, "period", "left")


def power_law_screen(spark: SparkSession, root: str) -> DataFrame:
    hist, fit = _fit(spark, root)
    return dist.screen_power_law(fit, dist.compare_exponential(hist, fit))


def alpha_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spread of weekly exponents for this ledger's fee graph and the peer chain's transfer graph."""
    led = Ledger(spark, root)
    ledger = dist.power_law_fit(structure.degrees(led.fee_graph())).select(F.lit("ledger").alias("chain"), "alpha")
    peer = dist.power_law_fit(structure.degrees(led.peer_graph())).select(F.lit("peer").alias("chain"), "alpha")
    return dist.alpha_summary(ledger.unionByName(peer))
