"""What bakers earned beside what they paid their own delegators, up to the end of every cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,0)"
REWARDS = (
    "block_rewards", "endorsement_rewards", "block_fees", "double_baking_rewards", "double_endorsing_rewards",
    "double_preendorsing_rewards", "revelation_rewards",
)


def first_boundary(rows: DataFrame, boundaries: DataFrame, level: str = "level") -> DataFrame:
    """``rows`` with ``until``, the lowest of the ``boundaries`` (column ``last_level``) at or above their level; rows
    above all of them go.

    Boundaries are few, such as the ends of cycles. The range between two of them is cut into cells of one width, and
    rows meet the ranges of their cell by equality, so no row is compared with every boundary.
    """
    ends = boundaries.where("last_level IS NOT NULL").select(F.col("last_level").alias("until")).distinct()
    n, low, high = ends.agg(F.count(F.lit(1)), F.min("until"), F.max("until")).first()
    if not n:
        return rows.where(F.lit(False)).withColumn("until", F.lit(None).cast("bigint"))
    width = max(1, (high - low) // n)
    after = F.coalesce(F.lag("until").over(Window.orderBy("until")) + 1, F.lit(low))

    def cell(at):
        return F.floor((at - low) / width)

    ranges = ends.select("until", after.alias("since")).select("until", "since", F.explode(F.sequence(cell(F.col("since")), cell(F.col("until")))).alias("cell"))
    own = F.greatest(F.col(level), F.lit(low))  # levels below the first boundary belong to it
    placed = rows.withColumn("cell", cell(own)).join(F.broadcast(ranges), "cell")
    return placed.where(own.between(F.col("since"), F.col("until"))).drop("cell", "since")


def delegator_payouts(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers ``baker_id, id, level, amount`` from bakers to accounts that delegate to them, themselves excepted.
    ``transfers`` has ``src``, ``dst``, ``level`` and ``amount``."""
    delegators = accounts.where(F.col("delegate_id") != F.col("id")).select(F.col("id").alias("dst"), F.col("delegate_id").alias("src"))
    return transfers.join(delegators, ["src", "dst"]).select(F.col("src").alias("baker_id"), F.col("dst").alias("id"), "level", "amount")


def baker_payouts(baker_cycles: DataFrame, cycles: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per baker and cycle: ``earned`` and ``paid`` so far, the delegators paid so far, and ``payout_share``.

    Payouts count up to the last level of the cycle; without one they are null. Sums are taken per baker and cycle end
    first, so the running totals see a few hundred rows for each baker, however many payouts it makes.
    """
    earned = baker_cycles.groupBy("cycle", "baker_id").agg(
        F.sum(sum((F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in REWARDS[1:]), F.coalesce(REWARDS[0], F.lit(0)).cast(MONEY))).cast(MONEY).alias("own")
    )
    so_far = Window.partitionBy("baker_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    ends = cycles.select("cycle", "last_level")
    rows = earned.join(F.broadcast(ends), "cycle", "left").select(  # one row for each cycle
        "cycle", "baker_id", F.sum("own").over(so_far).cast(MONEY).alias("earned"), F.col("last_level").alias("until")
    )
    per_delegator = first_boundary(payouts, ends).groupBy("baker_id", "until", "id").agg(F.sum(F.col("amount").cast(MONEY)).alias("amount"))
    first_paid = per_delegator.withColumn("first", F.min("until").over(Window.partitionBy("baker_id", "id")))
    sums = first_paid.groupBy("baker_id", "until").agg(
        F.sum("amount").cast(MONEY).alias("paid"), F.count_if(F.col("first") == F.col("until")).alias("delegators")
    )
    up_to = Window.partitionBy("baker_id").orderBy("until").rangeBetween(Window.unboundedPreceding, 0)
    both = rows.unionByName(sums, allowMissingColumns=True)
    known = F.col("until").isNotNull()
    paid = F.when(known, F.coalesce(F.sum("paid").over(up_to), F.lit(0))).cast(MONEY)
    delegators = F.when(known, F.coalesce(F.sum("delegators").over(up_to), F.lit(0)))
    share = F.when(F.col("earned") != 0, F.col("paid_so_far").cast("double") / F.col("earned").cast("double"))
    return (
        both.withColumn("paid_so_far", paid).withColumn("paid_delegators", delegators).where("cycle IS NOT NULL")
        .select("cycle", "baker_id", "earned", F.col("paid_so_far").alias("paid"), "paid_delegators", share.alias("payout_share"))
    )
