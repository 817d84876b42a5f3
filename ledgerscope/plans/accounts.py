"""Jobs about what accounts do over time: traced funds, circular flows, payouts to delegators, contract usage, wealth
mobility and user retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import mobility, payouts
from ledgerscope.operators import transactions as tx
from ledgerscope.operators.graph import circles, trails
from ledgerscope.plans.inputs import NODE_WEALTH_SQL, STAMPED_SQL, USER_TRANSACTIONS_SQL, Ledger
from ledgerscope.sources.storage import materialize

# The account whose funds are traced by default: the marketplace contract.
TRACED_ACCOUNT = 5001

BAKER_PAYOUTS_SQL = """
WITH earned AS (SELECT cycle, baker_id, CAST(sum(sum(block_rewards + endorsement_rewards + block_fees + double_baking_rewards
                       + double_endorsing_rewards + double_preendorsing_rewards + revelation_rewards))
                       OVER (PARTITION BY baker_id ORDER BY cycle) AS HUGEINT) AS earned
                FROM baker_cycle_export GROUP BY cycle, baker_id),
payouts AS (SELECT DISTINCT t.tx_id, t.level, t.sender_id, t.target_id, t.amount FROM transaction_ops t
            JOIN account_export a ON a.id = t.target_id AND a.delegate_id = t.sender_id
            WHERE t.amount <> 0 AND t.target_id <> t.sender_id),
sums AS (SELECT e.cycle, e.baker_id, coalesce(sum(p.amount), 0) AS paid, count(DISTINCT p.target_id) AS paid_delegators
         FROM earned e JOIN cycle_export c ON c.cycle = e.cycle
         LEFT JOIN payouts p ON p.sender_id = e.baker_id AND p.level <= c.last_level GROUP BY e.cycle, e.baker_id)
SELECT e.cycle, e.baker_id, e.earned, s.paid, s.paid_delegators, s.paid / nullif(e.earned, 0)::DOUBLE AS payout_share
FROM earned e LEFT JOIN sums s ON s.cycle = e.cycle AND s.baker_id = e.baker_id
"""

WEALTH_MOBILITY_SQL = f"""
WITH wealth AS (SELECT period, period // 100 AS year, id, balance FROM ({NODE_WEALTH_SQL}) w),
years AS (SELECT year, max(period) AS period, lead(year) OVER (ORDER BY year) AS next_year FROM wealth GROUP BY year),
ranked AS (SELECT w.year, y.next_year, w.id, 1 + (10 * (rank() OVER (PARTITION BY w.year ORDER BY w.balance) - 1))
                  // count(*) OVER (PARTITION BY w.year) AS decile
           FROM wealth w JOIN years y ON w.period = y.period WHERE w.balance > 0)
SELECT coalesce(f.year, y.year) AS from_year, coalesce(f.next_year, y.next_year) AS to_year, coalesce(f.decile, 0) AS from_decile,
       coalesce(t.decile, 0) AS to_decile, count(*) AS accounts
FROM (SELECT * FROM ranked WHERE next_year IS NOT NULL) f
FULL JOIN (SELECT r.*, p.year AS before FROM ranked r JOIN years p ON p.next_year = r.year) t ON f.next_year = t.year AND f.id = t.id
LEFT JOIN years y ON y.next_year = t.year
GROUP BY 1, 2, 3, 4
"""

USER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT sender_id, period, date_trunc('week', ts) AS week FROM ({USER_TRANSACTIONS_SQL}) u),
firsts AS (SELECT *, min(period) OVER (PARTITION BY sender_id) AS cohort, min(week) OVER (PARTITION BY sender_id) AS first_week
           FROM active),
counts AS (SELECT cohort, CAST(date_diff('day', first_week, week) // 7 AS INTEGER) AS weeks_since, count(*) AS active_users
           FROM firsts GROUP BY 1, 2)
SELECT cohort, weeks_since, first(active_users) OVER w AS cohort_size, active_users, active_users / first(active_users) OVER w AS retention
FROM counts WINDOW w AS (PARTITION BY cohort ORDER BY weeks_since)
"""

WEEKLY_CIRCULAR_FLOWS_SQL = f"""
WITH t AS (SELECT period, tx_id, level, sender_id AS src, target_id AS dst, CAST(amount AS HUGEINT) AS amount
           FROM ({STAMPED_SQL}) s WHERE target_id IS NOT NULL AND amount <> 0),
pairs AS (SELECT a.tx_id AS first_id, b.tx_id AS next_id, a.src AS home, b.dst AS place, a.level AS since, b.level
          FROM t a JOIN t b ON b.src = a.dst WHERE (b.level, b.tx_id) > (a.level, a.tx_id) AND b.level <= a.level + 1440
          AND a.src <> a.dst AND b.src <> b.dst),
triples AS (SELECT p.first_id, p.next_id, c.tx_id AS last_id FROM pairs p JOIN t c ON c.src = p.place AND c.dst = p.home
            WHERE p.place <> p.home AND (c.level, c.tx_id) > (p.level, p.next_id) AND c.level <= p.since + 1440),
circular AS (SELECT unnest([first_id, next_id]) AS tx_id FROM pairs WHERE home = place
             UNION SELECT unnest([first_id, next_id, last_id]) FROM triples)
SELECT period, count(*) AS transfers, sum(amount) AS amount, count(c.tx_id) AS circular_transfers,
       coalesce(sum(CASE WHEN c.tx_id IS NOT NULL THEN amount END), 0) AS circular_amount,
       coalesce(sum(CASE WHEN c.tx_id IS NOT NULL THEN amount END), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS circular_share
FROM t LEFT JOIN circular c USING (tx_id) GROUP BY period
"""

WEEKLY_CONTRACT_USAGE_SQL = f"""
WITH calls AS (SELECT s.period, s.tx_id, s.target_id AS contract_id, coalesce(i.initiator_id, s.sender_id) AS caller, s.amount
               FROM ({STAMPED_SQL}) s JOIN (SELECT DISTINCT tx_id, initiator_id FROM transaction_ops) i USING (tx_id)
               WHERE s.target_id IN (SELECT id FROM account_export WHERE account_type = 2)),
marked AS (SELECT *, min(period) OVER (PARTITION BY contract_id, caller) AS first_period FROM calls)
SELECT period, contract_id, count(*) AS calls, count(DISTINCT caller) AS callers,
       count(DISTINCT CASE WHEN first_period = period THEN caller END) AS new_callers,
       coalesce(sum(CAST(amount AS HUGEINT)), 0) AS amount
FROM marked GROUP BY period, contract_id
"""


def trace_funds(spark: SparkSession, root: str, source: int = TRACED_ACCOUNT) -> DataFrame:
    """Every account that value sent by ``source`` could have reached, and the transfer that first brought it there."""
    return trails.earliest_arrivals(_transfers_by_level(Ledger(spark, root)), source)


def baker_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Per baker and cycle, what it has earned so far beside what it has paid its own delegators."""
    led = Ledger(spark, root)
    paid = payouts.delegator_payouts(_transfers_by_level(led).distinct(), led.accounts())
    return payouts.baker_payouts(led.table("baker_cycle_export"), led.table("cycle_export"), paid)


def wealth_mobility(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts move between wealth deciles from one year's end to the next."""
    return mobility.wealth_mobility(Ledger(spark, root).transfers_table())


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first transacted in a week, how many are active again in each later week."""
    return tx.user_retention(Ledger(spark, root).user_transactions())


def weekly_circular_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how much of the value transferred is back at its sender within a day, by way of one or two others."""
    raw = Ledger(spark, root).raw_transactions()
    transfers = tx.value_transfers(tx.stamp_weeks(raw, *tx.TRANSFER_COLUMNS, "level"), "level")
    return circles.weekly_circular_flows(materialize(transfers, "transfers"))


def weekly_contract_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per week and contract, how many accounts call it and how many of them for the first time."""
    led = Ledger(spark, root)
    return tx.contract_usage(led.raw_transactions(), led.accounts())


def _transfers_by_level(led: Ledger) -> DataFrame:
    """Value transfers ``tx_id, level, src, dst, amount`` whatever their time; repeated rows stay."""
    return led.raw_transactions().where(F.col("target_id").isNotNull() & (F.col("amount") != 0)).select(
        "tx_id", "level", F.col("sender_id").alias("src"), F.col("target_id").alias("dst"), "amount"
    )
