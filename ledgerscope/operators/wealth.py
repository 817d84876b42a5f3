"""Cumulative balances and flows carried through idle weeks, and measures built on them.

Sums run once per key over its active weeks (a running window), then each key's state is stretched over the
observed weeks until its next change. Observed weeks are few (bounded by the calendar, about 52 a year), so
their index table is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.inequality import gini
from ledgerscope.sources.storage import materialize

MONEY = "decimal(38,0)"

# Tables of all accounts are written from slices of about so many rows a week, and built from blocks of so many weeks.
SLICE_ROWS = 250_000
BLOCK_WEEKS = 8


def period_index(periods: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Distinct observed periods in numeric order, with ``idx``, the number of wanted periods before each, and
    ``n_periods``, the number of all wanted ones. Periods in ``done`` aren't ``wanted``; without it all are, and
    ``idx`` numbers them from 0."""
    distinct = periods.select("period").where(F.col("period").isNotNull()).distinct()
    if done is None:
        marked = distinct.withColumn("wanted", F.lit(1))
    else:
        finished = F.broadcast(done.select("period").distinct().withColumn("finished", F.lit(1)))
        marked = distinct.join(finished, "period", "left").select(
            "period", F.when(F.col("finished").isNull(), 1).otherwise(0).alias("wanted")
        )
    up_to = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("idx", (F.sum("wanted").over(up_to) - F.col("wanted")).cast("int")).withColumn(
        "n_periods", F.sum("wanted").over(Window.partitionBy()).cast("int")
    )


def carry_forward(
    active: DataFrame,
    keys: Sequence[str],
    periods: DataFrame,
    keep: Column | None = None,
    done: DataFrame | None = None,
    slices: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Stretch per-key state over every observed period from the key's first active period on.

    ``active`` holds one row per key and period in which the key changed, with its state as of that period.
    The result holds one row per key and observed period ``P`` at or after its first change, with the state of
    the latest change at or before ``P``. ``periods`` supplies the observed weeks; pass a table that has them
    without a large shuffle, such as the transfers that ``active`` was built from or a written one. ``keep``
    drops states before they are stretched (for example non-positive balances), which saves the expansion.
    Weeks in ``done`` get no rows, and states are stretched over the other weeks alone; their changes still count.
    With ``slices`` the rows come clustered by week, each week in so many slices of keys. With ``count`` there are no keys,
    but a column of that name: how many of them are in the same state over the same weeks. They are counted before they are
    stretched.
    """
    keys = list(keys)
    index = F.broadcast(period_index(periods, done))
    spans = _spans(active, keys, index)
    if keep is not None:
        spans = spans.where(keep)
    if slices is not None:
        spans = _cluster_blocks(spans, keys, slices)
    if count is not None:
        state = [c for c in active.columns if c not in ("period", *keys)]
        spans = spans.groupBy(*state, "idx", "last_idx").agg(F.count(F.lit(1)).alias(count))
    return _stretch(spans, index)


def _spans(active: DataFrame, keys: Sequence[str], index: DataFrame) -> DataFrame:
    """States with ``idx`` and ``last_idx``, the first and last wanted week in which they hold."""
    following = Window.partitionBy(*keys).orderBy("period")
    return active.join(index, "period").withColumn(
        "last_idx", F.coalesce(F.lead("idx").over(following), F.col("n_periods")) - 1
    ).where("last_idx >= idx").select(*active.columns, "idx", "last_idx")


def _stretch(spans: DataFrame, index: DataFrame) -> DataFrame:
    """A row for each wanted week of a span."""
    state = [c for c in spans.columns if c not in ("period", "idx", "last_idx", "block")]
    stretched = spans.select(*state, F.explode(F.sequence("idx", "last_idx")).alias("idx"))
    return stretched.join(index.where("wanted = 1"), "idx").select("period", *state)


def key_slice(keys: Sequence[str], slices: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(slices))


def _cluster_blocks(spans: DataFrame, keys: Sequence[str], slices: int) -> DataFrame:
    """Cut spans at the ends of blocks of weeks and bring the pieces of a block together. States are shuffled once for each
    block instead of once for each week."""
    start = F.col("block") * BLOCK_WEEKS
    blocks = F.sequence(*[F.floor(F.col(c) / BLOCK_WEEKS).cast("int") for c in ("idx", "last_idx")])
    return spans.withColumn("block", F.explode(blocks)).repartition("block", key_slice(keys, slices)).withColumns(
        {"idx": F.greatest("idx", start), "last_idx": F.least("last_idx", start + (BLOCK_WEEKS - 1))}
    )


def _legs(transfers: DataFrame) -> DataFrame:
    amount = F.col("amount").cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    leg = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), amount.alias("debit"), zero.alias("credit")),
            F.struct(F.col("dst").alias("id"), zero.alias("debit"), amount.alias("credit")),
        )
    )
    return transfers.select("period", leg.alias("leg")).select("period", "leg.id", "leg.debit", "leg.credit")


def weekly_net_flows(transfers: DataFrame) -> DataFrame:
    """Per week and account: sent (debit) and received (credit) in that week alone. Partial sums are taken
    map-side, so a hot account adds one row per task to the shuffle."""
    return _legs(transfers).groupBy("period", "id").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))


def _running_totals(weekly: DataFrame) -> DataFrame:
    running = Window.partitionBy("id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select(
        "period", "id", F.sum("debit").over(running).alias("debit"), F.sum("credit").over(running).alias("credit")
    )


def account_balances(transfers: DataFrame) -> DataFrame:
    """Per observed week and account seen so far: cumulative debit, credit and balance = credit - debit."""
    return carried_balances(weekly_net_flows(transfers))


def carried_balances(weekly: DataFrame, slices: int | None = None) -> DataFrame:
    """:func:`account_balances` from :func:`weekly_net_flows`; for ``slices`` see :func:`carry_forward`."""
    carried = carry_forward(_running_totals(weekly), ["id"], weekly, slices=slices)
    return carried.withColumn("balance", (F.col("credit") - F.col("debit")).cast(MONEY))


def fold_balances(stored: DataFrame, weekly: DataFrame, slices: int = 1) -> DataFrame:
    """The weeks of a stored :func:`account_balances` table that new transfers change or add, as they are afterwards.

    ``weekly`` has the :func:`weekly_net_flows` of the new transfers, which must not hold any that the stored table has
    counted. Only the stored weeks from the first new transfer on are read, and the last one before it. The new transfers'
    own running totals are stretched over those weeks and added to the rows stored there; a week that wasn't stored starts
    from the last stored one before it. Rows are shuffled once and come clustered by week, each in so many ``slices``.
    """
    first = F.broadcast(weekly.agg(F.min("period").alias("first")))
    known = stored.select("period").distinct().withColumn("stored", F.col("period"))
    # One row for each week of the calendar, with the stored week it starts from.
    weeks = known.join(weekly.select("period").distinct(), "period", "full").withColumn(
        "start", F.last("stored", ignorenulls=True).over(Window.orderBy("period"))
    )
    touched = F.broadcast(weeks.join(first, F.col("period") >= F.col("first")).select("period", "start"))
    added = carry_forward(_running_totals(weekly), ["id"], touched.select("period"))
    carried = touched.withColumnRenamed("period", "week").join(
        stored.withColumnRenamed("period", "start"), "start"
    ).select(F.col("week").alias("period"), "id", "debit", "credit")
    clustered = added.select(carried.columns).unionByName(carried).withColumn("slice", key_slice(["id"], slices)).repartition("period", "slice")
    return clustered.groupBy("period", "slice", "id").agg(
        F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit")
    ).select("period", "id", "debit", "credit", (F.col("credit") - F.col("debit")).cast(MONEY).alias("balance"))


def node_wealth(balances: DataFrame) -> DataFrame:
    """Accounts with a positive cumulative balance, per week, from :func:`account_balances` rows."""
    return balances.where(F.col("balance") > 0).select("period", "id", "balance")


def _changing_balances(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cumulative net balances of accounts in the weeks in which they sent or received, and the weekly sums behind them."""
    signed = F.col("amount").cast(MONEY)
    legs = transfers.select(
        "period",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), (-signed).alias("delta")),
                F.struct(F.col("dst").alias("id"), signed.alias("delta")),
            )
        ).alias("leg"),
    ).select("period", "leg.id", "leg.delta")
    weekly = legs.groupBy("period", "id").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("period", "id", F.sum("delta").over(running).cast(MONEY).alias("balance")), weekly


def positive_balances(transfers: DataFrame, done: DataFrame | None = None, count: str | None = None) -> DataFrame:
    """Per week, accounts whose cumulative net balance is positive, with that balance.

    Equals ``node_wealth(account_balances(transfers))`` but carries one signed sum instead of debit and
    credit, and stretches only positive spans over idle weeks. Weeks in ``done`` are left out. With ``count`` accounts
    are counted in a column of that name instead of named, and balances are doubles; a balance may have several rows.
    """
    cumulative, _ = _changing_balances(transfers)
    if count is not None:
        cumulative = cumulative.withColumn("balance", F.col("balance").cast("double"))
    # Weeks come from the transfers: those of the weekly sums would take a second shuffle of all transfers to find.
    return carry_forward(cumulative, ["id"], transfers, keep=F.col("balance") > 0, done=done, count=count)


def wealth_gini(transfers: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Per week that isn't in ``done``, Gini of accounts' positive cumulative balances."""
    return gini(positive_balances(transfers, done, count="accounts"), "balance", times="accounts")


def active_wallet_gini(transfers: DataFrame) -> DataFrame:
    """Per week, Gini of that week's own positive net inflows, nothing carried forward."""
    nets = weekly_net_flows(transfers).select("period", "id", (F.col("credit") - F.col("debit")).alias("net"))
    return gini(nets, "net")


def cumulative_pair_flows(transfers: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Per observed week and ordered pair seen so far, total amount sent up to and including that week. Weeks in
    ``done`` are left out."""
    weekly = transfers.groupBy("period", "src", "dst").agg(F.sum(F.col("amount").cast(MONEY)).alias("amount"))
    running = Window.partitionBy("src", "dst").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = weekly.select("period", "src", "dst", F.sum("amount").over(running).alias("amount"))
    return carry_forward(cumulative, ["src", "dst"], weekly, done=done)


def active_normalized_balances(transfers: DataFrame) -> DataFrame:
    """Those rows of ``normalize_balances(positive_balances(transfers))`` whose account sent or received in their week.

    Idle accounts count for a week's extremes, but their rows are never shuffled. Balances are summed up once and written
    with the weeks in which they hold; both the rows and the extremes are read from there.
    """
    cumulative, _ = _changing_balances(transfers)
    index = F.broadcast(period_index(transfers))
    spans = materialize(_spans(cumulative, ["id"], index).where("balance > 0"), "positive_balances")
    return normalize_balances(spans.select("period", "id", "balance"), among=_stretch(spans, index))


def normalize_balances(wealth: DataFrame, value: str = "balance", among: DataFrame | None = None) -> DataFrame:
    """Add ``norm_balance = (b - min) / (max - min)`` over each week's rows, or those of ``among``; null when max = min.

    Extremes come from a per-week aggregate joined back (one row per week, broadcast), not a window that
    would place a whole week in one task.
    """
    extremes = (wealth if among is None else among).groupBy("period").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    span = (F.col("hi") - F.col("lo")).cast("double")
    norm = F.when(F.col("hi") != F.col("lo"), (F.col(value) - F.col("lo")).cast("double") / span)
    return wealth.join(F.broadcast(extremes), "period").select(*wealth.columns, norm.alias("norm_balance"))


def ledger_growth(transfers: DataFrame) -> DataFrame:
    """Per observed week: transfers and distinct accounts seen up to and including it."""
    per_week = transfers.groupBy("period").agg(F.count(F.lit(1)).alias("n_transfers"))
    first_seen = (
        transfers.select("period", F.explode(F.array("src", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.min("period").alias("period"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_week.join(first_seen, "period", "left")
        .select(
            "period",
            F.sum("n_transfers").over(running).cast("bigint").alias("transfers"),
            F.sum(F.coalesce("n_new", F.lit(0))).over(running).cast("bigint").alias("accounts"),
        )
    )
