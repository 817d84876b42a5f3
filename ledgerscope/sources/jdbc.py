"""Read the account table from a relational database in parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources.schemas import ACCOUNT_SCHEMA
from ledgerscope.sources.tables import trim_text


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower: int,
    upper: int,
    partitions: int,
    column: str = "id",
    **options: str,
) -> DataFrame:
    """Read ``table`` over JDBC with ``partitions`` parallel range scans of ``column``.

    Each task issues one ``WHERE column >= a AND column < b`` query, so no single connection streams the whole
    table. Columns are then cast to the declared account schema and text is trimmed, as for the file export.
    """
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .options(**options)
        .load()
    )
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for f in ACCOUNT_SCHEMA.fields:
        source = lowered.get(f.name.lower()) or lowered.get(f.name.replace("_", "").lower())
        if source is None:
            raise ValueError(f"table {table} has no column {f.name}")
        cols.append(F.col(source).cast(f.dataType).alias(f.name))
    return trim_text(df.select(cols))
