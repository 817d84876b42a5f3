"""Rows that name accounts, cycles or levels which the exports don't hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.payouts import first_boundary


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Each ``value`` of a column with its number of ``rows``; nulls are left out."""
    return table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def unlisted(counts: DataFrame, listed: DataFrame) -> DataFrame:
    """``counts`` with ``unknown``: whether the value is missing from the one column of ``listed``."""
    known = listed.toDF("value").distinct().withColumn("known", F.lit(True))
    return counts.join(known, "value", "left").select("value", "rows", F.col("known").isNull().alias("unknown"))


def outside(counts: DataFrame, ranges: DataFrame) -> DataFrame:
    """``counts`` with ``unknown``: whether the value lies in none of the ranges ``first_level`` to ``last_level``.

    Ranges are few, such as cycles. Those that touch or overlap are merged, so that a value can lie in only one.
    """
    usable = ranges.where("first_level <= last_level").select("first_level", "last_level")
    earlier = Window.orderBy("first_level", "last_level").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.orderBy("first_level", "last_level")
    starts = F.coalesce(F.col("first_level") > F.max("last_level").over(earlier) + 1, F.lit(True))
    merged = (usable.withColumn("starts", starts).withColumn("part", F.sum(F.col("starts").cast("int")).over(so_far))
              .groupBy("part").agg(F.min("first_level").alias("since"), F.max("last_level").alias("last_level")))
    inside = (first_boundary(counts, merged, "value").join(F.broadcast(merged.withColumnRenamed("last_level", "until")), "until")
              .where(F.col("value") >= F.col("since")))
    return unlisted(counts, inside.select("value"))


def quarantined(table: DataFrame, unknown: dict[str, DataFrame]) -> DataFrame:
    """Rows with an unknown value in at least one column, unchanged, with the names of those in ``faulty_columns``.

    ``unknown`` holds the unknown values of each column, each once.
    """
    marked = table
    for column, values in unknown.items():
        marked = marked.join(values.select(F.col("value").alias(f"unknown {column}")), F.col(column) == F.col(f"unknown {column}"), "left")
    names = F.array_compact(F.array(*[F.when(F.col(f"`unknown {c}`").isNotNull(), F.lit(c)) for c in unknown]))
    return marked.withColumn("faulty_columns", names).where(F.size("faulty_columns") > 0).select(*table.columns, "faulty_columns")
