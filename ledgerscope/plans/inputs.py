"""Shared inputs of the named jobs: the exported tables of one folder and the cleaned tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.time import period_of
from ledgerscope.operators import transactions as tx
from ledgerscope.sources.storage import materialize
from ledgerscope.sources.tables import read_table


class Ledger:
    """Lazy accessors over one folder of exports; every accessor returns a new lazy DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def accounts(self) -> DataFrame:
        return self.table("account_export")

    def raw_transactions(self) -> DataFrame:
        return self.table("transaction_ops")

    def stamped(self) -> DataFrame:
        """One row per distinct transaction with a readable time, stamped with its ISO week."""
        return tx.stamp_weeks(self.raw_transactions())

    def transfers(self) -> DataFrame:
        """Value transfers ``period, tx_id, src, dst, amount``."""
        return tx.value_transfers(tx.stamp_weeks(self.raw_transactions(), *tx.TRANSFER_COLUMNS))

    def user_transactions(self) -> DataFrame:
        return tx.user_transactions(self.stamped(), self.accounts())

    def fee_edges(self) -> DataFrame:
        """Weekly fee-graph edges, one row per transaction."""
        return tx.fee_edges(self.user_transactions())

    def fee_graph(self) -> DataFrame:
        """Collapsed fee graph: distinct ``period, src, dst``. Copies of a transaction collapse with its edge."""
        rows = tx.stamp_rows(self.raw_transactions())
        return tx.fee_edges(tx.user_transactions(rows, self.accounts())).distinct()

    def fee_graph_table(self) -> DataFrame:
        """The collapsed fee graph written once as a table, for jobs that feed it to several metrics."""
        return materialize(self.fee_graph(), "fee_graph")

    def transfers_table(self) -> DataFrame:
        """Value transfers written once as a table, for jobs that use them several times."""
        return materialize(self.transfers(), "transfers")

    def value_graph(self) -> DataFrame:
        """Collapsed value graph: distinct ``period, src, dst`` of value transfers."""
        return tx.value_transfers(tx.stamp_rows(self.raw_transactions())).select("period", "src", "dst").distinct()

    def peer_transfers(self) -> DataFrame:
        """Successful value transfers of the peer chain ``period, tx_id, src, dst, amount`` (wei), a repeated
        hash once. Copies of a hash are identical rows, so filtering before de-duplicating keeps the result and
        shuffles fewer rows."""
        peer = self.table("peer_transfers").where(
            (F.col("status") == 1)
            & F.col("to_id").isNotNull()
            & F.col("ts").isNotNull()
            & F.col("value_wei").isNotNull()
            & (F.col("value_wei") != 0)
        )
        return peer.select("tx_hash", "ts", "from_id", "to_id", "value_wei").dropDuplicates(["tx_hash"]).select(
            period_of("ts").alias("period"),
            F.col("tx_hash").alias("tx_id"),
            F.col("from_id").alias("src"),
            F.col("to_id").alias("dst"),
            F.col("value_wei").alias("amount"),
        )

    def peer_graph(self) -> DataFrame:
        """Collapsed weekly transfer graph of the peer chain: any status and value, a repeated hash once."""
        peer = self.table("peer_transfers").select("tx_hash", "ts", "from_id", "to_id").dropDuplicates(["tx_hash"])
        return (
            peer.where(F.col("to_id").isNotNull() & F.col("ts").isNotNull())
            .select(period_of("ts").alias("period"), F.col("from_id").alias("src"), F.col("to_id").alias("dst"))
            .distinct()
        )


# DuckDB statements of the shared inputs, over the exported tables registered as views under their names.
# Query checks compose them as common table expressions.

STAMPED_SQL = """
SELECT DISTINCT tx_id, sender_id, target_id, amount, baker_fee, level, t AS ts,
       CAST(isoyear(t) AS INTEGER) AS year_no, CAST(week(t) AS INTEGER) AS week_no,
       CAST(isoyear(t) * 100 + week(t) AS INTEGER) AS period
FROM (SELECT *, CASE WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S') END AS t
      FROM transaction_ops) p
WHERE t IS NOT NULL
"""

USER_TRANSACTIONS_SQL = f"""
SELECT s.* FROM ({STAMPED_SQL}) s
WHERE s.sender_id IN (SELECT id FROM account_export WHERE account_type = 0)
"""

FEE_EDGES_SQL = f"""
SELECT period, sender_id AS src, target_id AS dst FROM ({USER_TRANSACTIONS_SQL}) u
WHERE baker_fee <> 0 AND target_id IS NOT NULL
"""

FEE_GRAPH_SQL = f"SELECT DISTINCT period, src, dst FROM ({FEE_EDGES_SQL}) e"

VALUE_TRANSFERS_SQL = f"""
SELECT period, tx_id, sender_id AS src, target_id AS dst, CAST(amount AS HUGEINT) AS amount
FROM ({STAMPED_SQL}) s WHERE target_id IS NOT NULL AND amount IS NOT NULL AND amount <> 0
"""

PEER_VALUE_TRANSFERS_SQL = """
SELECT CAST(isoyear(ts) * 100 + week(ts) AS INTEGER) AS period, tx_hash AS tx_id, from_id AS src, to_id AS dst,
       CAST(value_wei AS HUGEINT) AS amount
FROM (SELECT DISTINCT tx_hash, ts, from_id, to_id, value_wei, status FROM peer_transfers) p
WHERE status = 1 AND to_id IS NOT NULL AND ts IS NOT NULL AND value_wei IS NOT NULL AND value_wei <> 0
"""


def node_wealth_sql(transfers_sql: str) -> str:
    """Per observed week and account seen so far: cumulative debit, credit and balance of the given transfers."""
    return NODE_WEALTH_TEMPLATE.replace("{transfers}", transfers_sql)


# Positive cumulative balances per observed week: running sums per account, carried forward with an as-of join.
NODE_WEALTH_TEMPLATE = """
WITH transfers AS ({transfers}),
periods AS (SELECT DISTINCT period FROM transfers),
legs AS (SELECT period, src AS id, amount AS debit, 0 AS credit FROM transfers
         UNION ALL SELECT period, dst AS id, 0, amount FROM transfers),
weekly AS (SELECT id, period, sum(debit) AS debit, sum(credit) AS credit FROM legs GROUP BY id, period),
running AS (SELECT id, period, sum(debit) OVER w AS debit, sum(credit) OVER w AS credit FROM weekly
            WINDOW w AS (PARTITION BY id ORDER BY period)),
grid AS (SELECT p.period, a.id FROM periods p
         JOIN (SELECT id, min(period) AS first_period FROM weekly GROUP BY id) a ON a.first_period <= p.period)
SELECT g.period, g.id, r.debit, r.credit, r.credit - r.debit AS balance
FROM grid g ASOF JOIN running r ON g.id = r.id AND g.period >= r.period
"""

NODE_WEALTH_SQL = node_wealth_sql(VALUE_TRANSFERS_SQL)
