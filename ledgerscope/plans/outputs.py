"""Resumable weekly outputs: compute only the weeks an output table lacks, then append or replace them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources.tables import append_table, overwrite_periods, table_exists


def done_periods(spark: SparkSession, output: str) -> DataFrame:
    """Weeks already present in ``output``: none when the table does not exist yet, or when its first write was
    interrupted and left no data files."""
    if table_exists(spark, output):
        return spark.read.schema("period int").parquet(output).distinct()
    return spark.createDataFrame([], "period int")


def resume_weekly(
    spark: SparkSession,
    output: str,
    candidates: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    partitioned: bool = False,
) -> DataFrame:
    """Run ``compute(todo)`` for the weeks of ``candidates`` missing from ``output`` and store the result.

    ``todo`` is the small table of pending weeks; ``compute`` should narrow its inputs with it before any
    expensive work. Unpartitioned outputs are appended to; partitioned ones have exactly the computed weeks
    replaced. Returns the whole output table.
    """
    todo = candidates.select("period").distinct().join(done_periods(spark, output), "period", "left_anti")
    result = compute(F.broadcast(todo))
    if partitioned:
        overwrite_periods(result, output)
    else:
        append_table(result, output)
    return read_output(spark, output, result.columns)


def read_output(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(output).select(*columns)


def for_periods(df: DataFrame, todo: DataFrame) -> DataFrame:
    """Rows of ``df`` in the pending weeks (a semi-join with the small pending-week table)."""
    return df.join(todo, "period", "left_semi")
