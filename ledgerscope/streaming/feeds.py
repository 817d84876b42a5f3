"""Live operation and chain-head feeds as Structured Streaming queries.

Feeds are landed as Parquet files in a folder; each job reads new files as they appear, keeps its progress and
state in a checkpoint, and writes to an output table, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_feed(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landed in ``folder``. With ``pattern``, only over the files of that
    name and those inside folders of that name, as a large feed comes as a folder of part files."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def watch_operations(
    feed: DataFrame, watched: DataFrame, types: Iterable[str], redelivery_within: str | None = None
) -> DataFrame:
    """Operations of the chosen types whose sender or target is a watched address, one row per ``op_id``.

    ``watched`` is a small static table with an ``address`` column. Each operation is split into its two
    address legs and semi-joined with it, so the match is an equi-join. A repeated ``op_id`` is dropped by
    streaming de-duplication, whose state holds the ids of matching operations only. By default that state is
    kept forever, which is exact for any redelivery delay; with ``redelivery_within`` (for example
    ``"6 hours"``) ids are forgotten once the watermark on ``received_at`` passes them, which bounds the state
    but is exact only for redeliveries that arrive within that delay.
    """
    typed = feed.where(F.col("op_type").isin(list(types)))
    legs = typed.withColumn("address", F.explode(F.array("sender_address", "target_address")))
    matched = legs.join(watched.select("address").distinct(), "address", "left_semi").drop("address")
    if redelivery_within is None:
        return matched.dropDuplicates(["op_id"])
    # Watermarks need an instant; read the arrival wall clock as UTC, independent of the session time zone.
    arrival = F.expr("timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at))")
    return (
        matched.withColumn("arrival", arrival)
        .withWatermark("arrival", redelivery_within)
        .dropDuplicatesWithinWatermark(["op_id"])
        .drop("arrival")
    )


def start_watch(
    feed: DataFrame,
    watched: DataFrame,
    types: Iterable[str],
    output: str,
    checkpoint: str,
    once: bool = True,
    redelivery_within: str | None = None,
) -> StreamingQuery:
    """Append watched operations to the Parquet table ``output``; exactly once through ``checkpoint``."""
    writer = (
        watch_operations(feed, watched, types, redelivery_within)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def chain_head(feed: DataFrame) -> DataFrame:
    """The newest announced block: greatest level; for a re-announced level the latest arrival wins, ties to
    the larger hash. One row of state whatever the length of the feed."""
    best = F.max(F.struct("level", "received_at", "block_hash", "ts")).alias("head")
    return feed.agg(best).select("head.level", "head.block_hash", "head.ts")


def start_chain_head(feed: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the head in the Parquet table ``output``, rewritten after each micro-batch."""

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = chain_head(feed).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()
