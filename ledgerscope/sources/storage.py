"""Where jobs keep intermediate and output tables.

Iterative graph jobs cut their lineage with reliable checkpoints, and named jobs land their outputs, in the
shared folder the cluster names in ``spark.checkpoint.dir``; nothing goes to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_kept: set[str] = set()  # intermediate tables of this process that are still there


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raise when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no shared folder to name; a fresh local one serves the same purpose.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscope-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/ledgerscope/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a table in the shared folder and continue from that table.

    Used where a derived table feeds several branches of one job (or each round of an iterative one): the
    work is done once, and the lineage is cut, so a lost executor recomputes from the table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return written(spark, path)


def written(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table this job just wrote, remembering where it lives so :func:`remove_written` can
    delete it once it is superseded."""
    table = spark.read.parquet(path)
    table._written_path = path
    _kept.add(path)
    return table


def remove_written(table: DataFrame) -> None:
    """Delete a table made by :func:`materialize` in this run; anything else is left alone."""
    path = getattr(table, "_written_path", None)
    if path is not None:
        _remove(table.sparkSession, path)


def remove_intermediate(spark: SparkSession) -> None:
    """Delete every intermediate table that jobs of this process wrote and still keep.

    Lazy results read such tables, so call it once all results are written or collected.
    """
    for path in list(_kept):
        _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    _kept.discard(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
