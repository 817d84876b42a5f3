"""Cutting lineage in the cluster's shared folder, and joining whole texts without needless shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.sources.storage import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint below ``spark.checkpoint.dir``.

    A lost executor then costs a reread, not a recomputation. Spark removes the files once nothing refers to
    the result any more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)  # names the folder to the session
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, size: Column, most: int = 500_000) -> DataFrame:
    """``df``, marked for broadcast if the ``size`` of its rows adds up to ``most`` at most; beyond that, Spark joins it
    as any other.

    For settled tables that meet a table with whole texts. ``size`` counts short values, of up to some 50 bytes each.
    """
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= most else df


def row_name(*columns: Column) -> Column:
    """Columns as one string that is never null, so that plain equality matches rows with nulls too."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("\0")) for c in columns])
