"""Live-feed jobs: watched operations and the chain head, run over the landed feed files until caught up."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.sources import storage
from ledgerscope.sources.schemas import BALANCE_SCHEMA, HEAD_FEED_SCHEMA, OPERATION_FEED_SCHEMA
from ledgerscope.plans.inputs import Ledger
from ledgerscope.sources.tables import read_if_exists, trim_text
from ledgerscope.streaming import balances, feeds

# The account whose operations are watched by default: the marketplace contract.
WATCHED_ACCOUNT = 5001
WATCHED_TYPES = ("transaction",)

WATCH_CONTRACT_OPERATIONS_SQL = """
SELECT DISTINCT * FROM operation_feed
WHERE op_type = 'transaction'
  AND (sender_address = (SELECT trim(address) FROM account_export WHERE id = 5001)
       OR target_address = (SELECT trim(address) FROM account_export WHERE id = 5001))
"""

CHAIN_HEAD_SQL = """
SELECT level, block_hash, ts FROM head_feed ORDER BY level DESC, received_at DESC, block_hash DESC LIMIT 1
"""

LIVE_ACCOUNT_BALANCES_SQL = r"""
WITH counted AS (SELECT DISTINCT op_id, level, sender_address, target_address, CAST(amount AS HUGEINT) AS amount FROM operation_feed
                 WHERE op_type = 'transaction' AND status = 'applied' AND target_address IS NOT NULL AND amount <> 0),
legs AS (SELECT sender_address AS address, amount AS debit, 0 AS credit, level FROM counted
         UNION ALL SELECT target_address, 0, amount, level FROM counted),
ids AS (SELECT regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, min(id) AS id FROM account_export GROUP BY 1)
SELECT l.address, any_value(i.id) AS id, sum(debit) AS debit, sum(credit) AS credit, sum(credit) - sum(debit) AS balance,
       max(level) AS last_level
FROM legs l LEFT JOIN ids i ON l.address = i.address GROUP BY l.address
"""


def watched_addresses(led: Ledger, ids: Iterable[int]) -> DataFrame:
    """Trimmed addresses of the given account ids, as a small static table."""
    return led.accounts().where(F.col("id").isin(list(ids))).select(F.trim("address").alias("address"))


def watch_contract_operations(spark: SparkSession, root: str) -> DataFrame:
    """Follow the operation feed landed in ``root`` until caught up; return the watched operations."""
    led = Ledger(spark, root)
    base = storage.fresh_path(spark, "watched_operations")
    stream = feeds.read_feed(spark, root, OPERATION_FEED_SCHEMA, "operation_feed*.parquet")
    query = feeds.start_watch(stream, watched_addresses(led, [WATCHED_ACCOUNT]), WATCHED_TYPES, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(OPERATION_FEED_SCHEMA).parquet(f"{base}/table")


def chain_head(spark: SparkSession, root: str) -> DataFrame:
    """Follow the chain-head feed landed in ``root`` until caught up; return the newest head."""
    base = storage.fresh_path(spark, "chain_head")
    stream = feeds.read_feed(spark, root, HEAD_FEED_SCHEMA, "head_feed*.parquet")
    feeds.start_chain_head(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def live_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Follow the operation feed landed in ``root`` until caught up; return every account's sent, received and net
    value, with its id in the account export where that knows the address."""
    led = Ledger(spark, root)
    base = storage.fresh_path(spark, "live_balances")
    stream = feeds.read_feed(spark, root, OPERATION_FEED_SCHEMA, "operation_feed*.parquet")
    balances.start_balances(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    ids = trim_text(led.accounts().select("id", "address")).groupBy("address").agg(F.min("id").alias("id"))
    return read_if_exists(spark, f"{base}/table", BALANCE_SCHEMA).join(ids, "address", "left").select(
        "address", "id", "debit", "credit", (F.col("credit") - F.col("debit")).cast("decimal(38,0)").alias("balance"), "last_level"
    )
