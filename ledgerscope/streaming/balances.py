"""Account balances kept current from the live operation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.sources.schemas import BALANCE_SCHEMA
from ledgerscope.sources.tables import read_if_exists

#: The output table is rewritten in this many parts; an update rewrites those that hold a changed account.
PARTS = 16


def running_balances(feed: DataFrame) -> DataFrame:
    """Per address: all it sent (``debit``) and received (``credit``) so far, and the last level of a counted operation.

    Counted are applied transactions with a target and a non-zero amount, each ``op_id`` once however late or often it
    arrives, so the ids seen are kept as state forever. One operation to oneself adds to both sums.
    """
    counted = feed.where(
        (F.col("op_type") == "transaction") & (F.col("status") == "applied") & F.col("target_address").isNotNull() & (F.col("amount") != 0)
    ).select("op_id", "level", "sender_address", "target_address", F.col("amount").cast("decimal(38,0)").alias("amount"))
    zero = F.lit(0).cast("decimal(38,0)")
    legs = F.explode(F.array(
        F.struct(F.col("sender_address").alias("address"), F.col("amount").alias("debit"), zero.alias("credit")),
        F.struct(F.col("target_address").alias("address"), zero.alias("debit"), F.col("amount").alias("credit")),
    ))
    return (
        counted.dropDuplicates(["op_id"]).select("level", legs.alias("leg")).groupBy("leg.address")
        .agg(F.sum("leg.debit").alias("debit"), F.sum("leg.credit").alias("credit"), F.max("level").alias("last_level"))
    )


def start_balances(feed: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep :func:`running_balances` in the Parquet table ``output``, one row for each address.

    After each micro-batch the parts of the table that hold a changed address are replaced. A batch carries whole sums,
    not differences, so one that is repeated after a stop leaves the same table.
    """

    def publish(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("part", F.pmod(F.xxhash64("address"), F.lit(PARTS)).cast("int")).persist()
        try:
            parts = [row["part"] for row in changed.select("part").distinct().collect()]  # ``PARTS`` at most
            kept = read_if_exists(spark, output, BALANCE_SCHEMA).where(F.col("part").isin(parts)).join(changed, "address", "left_anti")
            if parts:
                columns = BALANCE_SCHEMA.fieldNames()
                (
                    kept.select(columns).union(changed.select(columns)).repartition("part").write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(output)
                )
        finally:
            changed.unpersist()

    writer = running_balances(feed).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
