import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerscope.operators import wealth
from ledgerscope.plans.inputs import Ledger
from tests.conftest import  rows


def _transfers(spark, data):
    return spark.createDataFrame(data, "period int, tx_id bigint, src bigint, dst bigint, amount bigint")


def test_carry_forward_and_numeric_week_order(spark):
    # Week 10 sorts before week 2 as text; balances must follow numeric order and carry idle accounts.
    t = _transfers(spark, [(201901, 1, 1, 2, 100), (201902, 2, 2, 3, 30), (201910, 3, 3, 4, 10)])
    g = rows(wealth.wealth_gini(t))
    assert g == [(201901, 1, 0.0), (201902, 2, 0.2), (201910, 3, 0.4)]
    b = {(r.period, r.id): r.balance for r in wealth.account_balances(t).collect()}
    assert b[(201910, 2)] == Decimal(70) and b[(201910, 1)] == Decimal(-100)
    assert (201901, 3) not in b


def test_transfers_are_shuffled_once_for_balances(spark):
    t = _transfers(spark, [(201901, 1, 1, 2, 100), (201901, 1, 1, 2, 100), (201903, 2, 2, 3, 30)]).distinct()
    balances = wealth.positive_balances(t)
    plan = balances._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\([^)]*tx_id", plan)) == 1
    assert rows(balances) == [(201901, 2, Decimal(100)), (201903, 2, Decimal(70)), (201903, 3, Decimal(30))]


def test_weeks_of_balances_come_clustered(spark, sf0001):
    """Tables with a folder for each week are written without another shuffle of all accounts' weeks."""
    transfers = Ledger(spark, sf0001).transfers()
    is_late = F.col("tx_id") % 7 == 0
    earlier, late = [wealth.weekly_net_flows(transfers.where(c)) for c in (~is_late, is_late)]
    full = rows(wealth.account_balances(transfers))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for found in (
            wealth.carried_balances(wealth.weekly_net_flows(transfers), slices=3),
            wealth.fold_balances(wealth.carried_balances(earlier), late, slices=3),
        ):
            first = found.agg(F.min("period")).first()[0]
            assert rows(found) == [r for r in full if r[0] >= first]
            tasks = found.groupBy("period", F.spark_partition_id()).count().groupBy("period").count()
            assert 1 < tasks.agg(F.max("count")).first()[0] <= 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_active_balances_are_summed_up_once(spark):
    t = _transfers(spark, [(201901, 1, 1, 2, 100), (201902, 2, 2, 3, 30), (201903, 3, 4, 5, 10), (201910, 4, 3, 2, 5)])
    found = wealth.active_normalized_balances(t)
    every = {r[:2]: r for r in rows(wealth.normalize_balances(wealth.positive_balances(t)))}
    assert rows(found) == [every[k] for k in ((201901, 2), (201902, 2), (201902, 3), (201903, 5), (201910, 2), (201910, 3))]
    # Neither the rows nor the weeks' extremes add up transfers again.
    assert "delta" not in found._jdf.queryExecution().optimizedPlan().toString()
