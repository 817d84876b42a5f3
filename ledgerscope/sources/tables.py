"""Readers and writers of ledger tables.

Exported tables live in one folder as ``<root>/<name>.parquet``; CSV exports are read with the same declared
schemas. Weekly tables are written as one folder per ``period`` so that readers prune whole weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerscope.sources.schemas import SCHEMAS, TRANSACTION_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Path and format of an exported table: ``<name>.csv`` where there is no ``<name>.parquet`` beside it."""
    as_csv = f"{root.rstrip('/')}/{name}.csv"
    if not table_exists(spark, table_path(root, name)) and table_exists(spark, as_csv):
        return as_csv, "csv"
    return table_path(root, name), "parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read an exported Parquet or CSV table with its declared schema (no inference pass). CSV exports have a
    header, but for the transaction export."""
    schema = schema or SCHEMAS[name]
    path, fmt = find_table(spark, root, name)
    if fmt == "csv":
        return read_csv(spark, path, schema, header=name != "transaction_ops")
    return spark.read.schema(schema).parquet(path)


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing white space from every string column; other columns pass through."""
    return df.select(
        [
            F.trim(F.col(f.name), F.lit(" \t\n\r\x0b\f")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_options(header: bool, one_line_values: bool = False) -> dict[str, object]:
    """Options for lossless CSV: quotes are doubled inside quoted values, which may hold commas and line breaks.

    Files with line breaks in values can't be split, so a large export should come as a folder of files; with
    ``one_line_values`` Spark splits files of any size.
    """
    return {
        "header": header, "multiLine": not one_line_values, "quote": '"', "escape": '"', "lineSep": "\n",
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True, one_line_values: bool = False
) -> DataFrame:
    """Read a CSV file or folder, trimming white space around text; text left empty is null.

    With a schema the columns are typed as declared; without one the types are inferred (an extra pass over the
    data, so declare a schema for large exports).
    """
    reader = spark.read.options(**csv_options(header, one_line_values), ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    reader = reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    trimmed = trim_text(reader.csv(path))
    texts = {f.name for f in trimmed.schema.fields if isinstance(f.dataType, StringType)}
    return trimmed.select([F.nullif(c, F.lit("")).alias(c) if c in texts else c for c in trimmed.columns])


def read_transaction_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the transaction export and name its 17 columns by position.

    CSV exports have no header; Parquet exports are renamed positionally as well, so a producer's column names
    never decide the meaning of a column.
    """
    if fmt == "csv":
        return spark.read.schema(TRANSACTION_SCHEMA).options(**csv_options(header=False)).csv(path)
    raw = spark.read.parquet(path)
    if len(raw.columns) != len(TRANSACTION_SCHEMA.fields):
        raise ValueError(f"transaction export has {len(raw.columns)} columns, expected {len(TRANSACTION_SCHEMA)}")
    return raw.toDF(*TRANSACTION_SCHEMA.fieldNames()).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields]
    )


def read_partitions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every weekly folder below ``path`` as one table; the folder key becomes a column."""
    return spark.read.format(fmt).load(path)


def read_periods(spark: SparkSession, path: str, lo: int, hi: int, fmt: str = "parquet") -> DataFrame:
    """Read only the weeks ``lo <= period <= hi`` of a table written by :func:`write_partitioned`.

    The filter is on the numeric partition column, so Spark prunes folders before listing files and 202101 can
    never match 2021010.
    """
    df = read_partitions(spark, path, fmt)
    return df.where(F.col("period").between(F.lit(lo), F.lit(hi)))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Overwrite a whole table; ``header`` matters for CSV alone."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**csv_options(header), ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.save(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    write_table(df, path, fmt="csv", header=header)


def write_partitioned(df: DataFrame, path: str, by: str = "period", fmt: str = "parquet", clustered: bool = False) -> None:
    """Overwrite a table as one folder per value of ``by``.

    Rows are clustered by the partition column first, so each task writes few folders; the rebalance hint lets
    adaptive execution split a large week over several tasks and files. Rows that are ``clustered`` already stay where
    they are.
    """
    df = df if clustered else df.hint("rebalance", F.col(by))
    df.write.mode("overwrite").format(fmt).partitionBy(by).save(path)


def overwrite_periods(df: DataFrame, path: str, by: str = "period", fmt: str = "parquet", clustered: bool = False) -> None:
    """Replace only the weeks present in ``df``; other weeks' folders stay untouched. ``df`` may read the table itself,
    since the old weeks go once the new ones are written. ``clustered`` is that of :func:`write_partitioned`."""
    df = df if clustered else df.hint("rebalance", F.col(by))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(by)
        .save(path)
    )


def append_table(df: DataFrame, path: str, fmt: str = "parquet", measures: Sequence[str] = ()) -> None:
    """Add rows to a table. ``measures`` names wide decimals that readers don't filter by: Parquet keeps no dictionary and no
    extremes of them, which take long to work out for every row."""
    writer = df.write.mode("append").format(fmt)
    for name in measures:
        writer = writer.options(**{f"parquet.enable.dictionary#{name}": False, f"parquet.column.statistics.enabled#{name}": False})
    writer.save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing was written there yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)


def pending_periods(todo: DataFrame, done: DataFrame, by: str = "period") -> DataFrame:
    """Rows of ``todo`` whose week has no row in ``done`` yet (resume an interrupted job)."""
    return todo.join(done.select(by).distinct(), by, "left_anti")
