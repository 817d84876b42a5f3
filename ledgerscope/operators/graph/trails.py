"""Trails of transfers in time order: where value sent by one account could have gone, and when it first got there.

A trail may only use a transfer that happens after the value arrived at its sender, so plain reachability doesn't
apply. Every account keeps its earliest arrival so far. When that improves, only the transfers between the new and the
old arrival open up, because later ones were followed before; so each transfer is followed once in the whole search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.graph.iterate import DEFAULT_MAX_ROUNDS, check_round, few_or_all, materialize, materialize_counting
from ledgerscope.sources.storage import remove_written


def earliest_arrivals(transfers: DataFrame, source: int, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Every account that a trail from ``source`` ends at, with the earliest transfer that ends one.

    ``transfers`` has ``tx_id``, ``level``, ``src`` and ``dst``; they happen in order of level, then ``tx_id``, and
    repeated rows don't matter. Returns ``id``, ``tx_id``, ``level`` and ``sender_id``; the source itself has no row.
    A source that sent nothing gives no rows. Raises :class:`RoundCapReached` beyond ``max_rounds`` rounds.
    """
    happens = F.struct("level", "tx_id")
    from_source = F.col("src") == source
    start = transfers.where(from_source).agg(F.min(happens).alias("start"))
    # Nothing before the source's first transfer can be on a trail, and nothing needs to come back to the source.
    live = materialize(
        transfers.where(F.col("dst") != source)
        .select("src", "dst", happens.alias("at"))
        .join(F.broadcast(start), F.col("at") >= F.col("start"))
        .select("src", "dst", "at")
    )
    arrivals, changed = materialize_counting(
        live.where(from_source).groupBy(F.col("dst").alias("id")).agg(F.min(F.struct("at", F.col("src").alias("via"))).alias("first"))
        .select("id", "first", F.lit(None).cast(live.schema["at"].dataType).alias("before"), F.lit(True).alias("changed")),
        F.lit(True),
    )
    rounds = 0
    while changed:
        rounds += 1
        check_round(rounds, max_rounds, "earliest arrivals")
        moved = arrivals.where("changed").select(F.col("id").alias("src"), F.col("first.at").alias("after"), "before")
        opened = live.join(few_or_all(moved, changed), "src").where(
            (F.col("at") > F.col("after")) & (F.col("before").isNull() | (F.col("at") <= F.col("before")))
        )
        offers = opened.groupBy(F.col("dst").alias("id")).agg(F.min(F.struct("at", F.col("src").alias("via"))).alias("offer"))
        better = F.col("first").isNull() | (F.col("offer.at") < F.col("first.at"))
        updated = arrivals.select("id", "first").join(offers, "id", "full").select(
            "id",
            F.when(better & F.col("offer").isNotNull(), F.col("offer")).otherwise(F.col("first")).alias("first"),
            F.col("first.at").alias("before"),
            (better & F.col("offer").isNotNull()).alias("changed"),
        )
        previous = arrivals
        arrivals, changed = materialize_counting(updated, F.col("changed"))
        remove_written(previous)
    remove_written(live)
    return arrivals.select(
        "id", F.col("first.at.tx_id").alias("tx_id"), F.col("first.at.level").alias("level"), F.col("first.via").alias("sender_id")
    )
