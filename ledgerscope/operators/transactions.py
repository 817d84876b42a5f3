"""Transaction cleaning, week stamping and the derived transaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.time import iso_week, iso_year, parse_timestamp, period_of, week_number
from ledgerscope.operators.accounts import CONTRACT, baker_ids, user_accounts

STAMPED_COLUMNS = [
    "tx_id", "sender_id", "target_id", "amount", "baker_fee", "level", "ts", "year_no", "week_no", "period",
]
# Those that value transfers are made from.
TRANSFER_COLUMNS = ["period", "tx_id", "sender_id", "target_id", "amount"]


def land_transactions(raw: DataFrame) -> DataFrame:
    """Raw layer: input rows as they are (copies included), entrypoint trimmed and ts parsed."""
    return raw.withColumn("entrypoint", F.trim("entrypoint")).withColumn("ts", parse_timestamp("ts"))


def stamp_rows(raw: DataFrame) -> DataFrame:
    """Rows with a readable time, copies included, stamped with ISO year, ISO week and period."""
    ts = parse_timestamp("ts")
    return (
        raw.select("tx_id", "sender_id", "target_id", "amount", "baker_fee", "level", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .withColumn("year_no", iso_year("ts"))
        .withColumn("week_no", iso_week("ts"))
        .withColumn("period", (F.col("year_no") * 100 + F.col("week_no")).cast("int"))
        .select(*STAMPED_COLUMNS)
    )


def stamp_weeks(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct ``tx_id`` with a readable time, stamped with ISO year, ISO week and period.

    Only the stamped columns are projected before the de-duplicating shuffle, and rows without a period are
    dropped before it (copies share their timestamp, so this cannot split a copy pair). With ``columns``, of which
    ``tx_id`` must be one, only those are shuffled and returned.
    """
    # Copies are identical, so whole rows are compared: filters on any column then move below the shuffle.
    return stamp_rows(raw).select(*(columns or STAMPED_COLUMNS)).distinct()


def user_transactions(stamped: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions *sent* by user accounts (type 0), any target. A semi-join, so a sender is never repeated."""
    users = user_accounts(accounts).withColumnRenamed("id", "sender_id")
    return stamped.join(users, "sender_id", "left_semi").select(*stamped.columns)


def value_transfers(stamped: DataFrame, *more: str) -> DataFrame:
    """Transfers that move value: non-null target and non-null, non-zero amount; any sender and fee. ``more`` names
    further columns to keep."""
    return stamped.where(
        F.col("target_id").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") != 0)
    ).select("period", "tx_id", F.col("sender_id").alias("src"), F.col("target_id").alias("dst"), "amount", *more)


def fee_edges(user_txs: DataFrame) -> DataFrame:
    """Weekly fee-graph edges: user transactions with a non-zero fee and a target; one row per transaction."""
    return user_txs.where((F.col("baker_fee") != 0) & F.col("target_id").isNotNull()).select(
        "period", F.col("sender_id").alias("src"), F.col("target_id").alias("dst")
    )


def level_times(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Latest readable time per level among transactions sent by users. Copies cannot change a maximum, so the
    raw rows are used without de-duplication."""
    users = user_accounts(accounts).withColumnRenamed("id", "sender_id")
    return (
        raw.select("level", "sender_id", parse_timestamp("ts").alias("ts"))
        .where(F.col("ts").isNotNull())
        .join(users, "sender_id", "left_semi")
        .groupBy("level")
        .agg(F.max("ts").alias("ts"))
    )


def time_extent(raw: DataFrame) -> DataFrame:
    """Earliest and latest readable time over all rows."""
    ts = parse_timestamp("ts")
    return raw.agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))


def weekly_sender_degree(user_txs: DataFrame) -> DataFrame:
    """Per week and user sender: distinct non-null targets and total amount (no fee or amount filter)."""
    return user_txs.groupBy("period", "sender_id").agg(
        F.count_distinct("target_id").alias("target_count"),
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("sum_amount"),
    )


def participants(transfers: DataFrame) -> DataFrame:
    """Per week, the distinct accounts on either side of a transfer."""
    return (
        transfers.select("period", F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )


def active_bakers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per week, bakers that *sent* at least one transfer; receiving alone does not count."""
    senders = transfers.select("period", F.col("src").alias("id")).distinct()
    return senders.join(baker_ids(accounts), "id", "left_semi").select("period", "id")


def user_retention(user_txs: DataFrame) -> DataFrame:
    """Per cohort (users by their first active week) and weeks since then: how many are active, and their share.

    A user is active in every week in which it sent a transaction. Weeks without an active user of the cohort have no
    row. Users are counted once per week with map-side partials, so a busy user costs one row per task.
    """
    active = user_txs.groupBy("period", "sender_id").agg(F.lit(1).alias("one"))
    since_first = active.select(
        "sender_id", "period", F.min("period").over(Window.partitionBy("sender_id")).alias("cohort")  # a row for each week
    )
    counts = since_first.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where(F.col("period") == F.col("cohort")).select("cohort", F.col("active_users").alias("cohort_size"))
    return counts.join(F.broadcast(sizes), "cohort").select(  # one row for each week of the calendar
        "cohort",
        (week_number("period") - week_number("cohort")).alias("weeks_since"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def contract_usage(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per week and contract: ``calls``, distinct ``callers``, ``new_callers`` that never called it before, and ``amount``.

    The account that started a call made through other contracts is its caller. Calls are counted per caller first, so a
    popular contract is a matter of its callers per week, and each pair of caller and contract looks back on its own.
    """
    contracts = accounts.where(F.col("account_type") == CONTRACT).select(F.col("id").alias("contract_id")).distinct()
    calls = (
        raw.select("tx_id", F.col("target_id").alias("contract_id"), F.coalesce("initiator_id", "sender_id").alias("caller"),
                   "amount", period_of(parse_timestamp("ts")).alias("period"))
        .where("period IS NOT NULL AND contract_id IS NOT NULL").join(contracts, "contract_id", "left_semi").distinct()
    )
    money = "decimal(38,0)"
    by_caller = calls.groupBy("period", "contract_id", "caller").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.col("amount").cast(money)).alias("amount"))
    first = F.min("period").over(Window.partitionBy("contract_id", "caller"))  # a row for each week
    return by_caller.withColumn("new", F.col("period") == first).groupBy("period", "contract_id").agg(
        F.sum("calls").alias("calls"),
        F.count("caller").alias("callers"),
        F.count_if("new").alias("new_callers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(money).alias("amount"),
    )
