"""Value that goes in circles: transfers that are part of a series that comes back to its first sender in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.graph.build import undirected_pairs, way
from ledgerscope.operators.graph.iterate import materialize
from ledgerscope.operators.graph.structure import Neighbours, triangles

DAY_LEVELS = 1440


def _in_time(legs: DataFrame, keys: list[str], length: int, within: int) -> DataFrame:
    """``tx_id`` of the transfers on a circle of ``length`` legs, each after the one before, within so many levels.

    ``legs`` are transfers that serve as leg ``leg`` (from 0) of the possible circle named by ``keys``. A transfer can
    be at any place of a series. The latest series before it and the earliest one after it make the shortest circle, so
    running maxima and minima of levels decide, and no two transfers are paired.
    """
    leg = F.col("leg")
    before = Window.partitionBy(*keys).orderBy("level", "tx_id").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc("level"), F.desc("tx_id")).rowsBetween(Window.unboundedPreceding, -1)

    def of_leg(values: list[Column], wanted: Column) -> Column:
        return F.get(F.array(*values), F.pmod(wanted, F.lit(length)))

    out = legs.withColumn("since_0", F.col("level")).withColumn("until_0", F.col("level"))
    for n in range(1, length):
        out = out.withColumn(f"since_{n}", of_leg(
            [F.max(F.when(leg == i, F.col(f"since_{n - 1}"))).over(before) for i in range(length)], leg - 1))
    for n in range(1, length):
        out = out.withColumn(f"until_{n}", of_leg(
            [F.min(F.when(leg == i, F.col(f"until_{n - 1}"))).over(after) for i in range(length)], leg + 1))
    spans = [F.col(f"until_{length - 1 - n}") - F.col(f"since_{n}") <= within for n in range(length)]
    return out.where(F.coalesce(*[F.when(s, True) for s in spans], F.lit(False))).select("tx_id")


def _passed_on(spans: DataFrame) -> DataFrame:
    """Transfers whose sender also receives in their ``period`` and whose target also sends. No other can be on a circle."""
    receivers = spans.select("period", F.col("dst").alias("src")).distinct()
    senders = spans.select("period", F.col("src").alias("dst")).distinct()
    return spans.join(receivers, ["period", "src"], "left_semi").join(senders, ["period", "dst"], "left_semi")


def _sides(found: DataFrame) -> DataFrame:
    """The three sides ``leg, src, dst`` of each way round a triangle ``u, v, z`` that has edges in all its directions."""
    def turn(v: str, z: str, uv: str, vz: str, zu: str) -> Column:
        return F.struct(*[F.col(c).alias(name) for name, c in {"v": v, "z": z, "uv": uv, "vz": vz, "zu": zu}.items()])

    turns = found.select("period", "u", F.inline(F.array(turn("v1", "v2", "x1", "x3", "x2"), turn("v2", "v1", "x2", "x3", "x1"))))
    steps = [("u", "v"), ("v", "z"), ("z", "u")]
    for src, dst in steps:
        turns = turns.where(F.col(src + dst).bitwiseAND(way(src, dst)) != 0)
    sides = [F.struct(F.lit(i).alias("leg"), F.col(src).alias("src"), F.col(dst).alias("dst")) for i, (src, dst) in enumerate(steps)]
    return turns.select("period", "u", "v", "z", F.inline(F.array(*sides)))


def circular_transfers(transfers: DataFrame, within: int = DAY_LEVELS) -> DataFrame:
    """Distinct ``tx_id`` of transfers on a circle of two or three different accounts, closed within so many levels.

    ``transfers`` is a table of ``tx_id, level, src, dst``, one row each, and is read several times. Time is cut into overlapping spans of twice the length,
    so that each circle lies whole in one of them, and a busy pair of accounts never gathers more than a span's transfers.
    Only transfers between accounts that both send and receive in a span are kept. Circles of three are sought only on
    triangles of the span's graph, found from their least connected account, whose edges lead round.
    """
    part = F.floor(F.col("level") / (within + 1))
    spans = transfers.where("src <> dst").select("tx_id", "level", "src", "dst", F.explode(F.array(part - 1, part)).alias("period"))
    # Files are much smaller than their rows in memory, so Spark would broadcast more than it means to.
    spans = materialize(_passed_on(spans)).hint("merge")
    pairs = spans.select(
        "period", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "tx_id", "level",
        F.when(F.col("src") < F.col("dst"), 0).otherwise(1).alias("leg"))
    linked = undirected_pairs(spans.select("period", "src", "dst").distinct(), directed=True)
    ends = linked.select("period", F.explode(F.array("a", "b")).alias("id")).groupBy("period", "id").agg(F.count(F.lit(1)).alias("k"))
    legs = _sides(triangles(Neighbours(linked, materialize(ends)), "ways")).join(spans, ["period", "src", "dst"])
    return (_in_time(pairs, ["period", "a", "b"], 2, within)
            .unionByName(_in_time(legs, ["period", "u", "v", "z"], 3, within)).distinct())


def weekly_circular_flows(transfers: DataFrame, within: int = DAY_LEVELS) -> DataFrame:
    """Per week: number and total of the transfers, the same of circular ones, and their share of the total.
    ``transfers`` has ``period, tx_id, level, src, dst, amount``."""
    money = "decimal(38,0)"
    circular = circular_transfers(transfers, within).withColumn("circular", F.lit(True))
    amount = F.col("amount").cast(money)
    sums = transfers.join(circular, "tx_id", "left").groupBy("period").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(amount).cast(money).alias("amount"),
        F.count("circular").alias("circular_transfers"),
        F.coalesce(F.sum(F.when(F.col("circular"), amount)), F.lit(0)).cast(money).alias("circular_amount"),
    )
    share = F.when(F.col("amount") != 0, F.col("circular_amount").cast("double") / F.col("amount").cast("double"))
    return sums.withColumn("circular_share", share)
