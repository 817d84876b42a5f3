"""Cleaning and landing jobs: typed raw and stage tables written from the exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.time import legacy_period_key, parse_timestamp, period_of
from ledgerscope.operators import accounts as acc
from ledgerscope.operators import baking, references
from ledgerscope.operators import transactions as tx
from ledgerscope.operators.reports import split_legacy_key
from ledgerscope.plans.inputs import FEE_EDGES_SQL, STAMPED_SQL, USER_TRANSACTIONS_SQL, Ledger
from ledgerscope.sources import storage
from ledgerscope.sources.schemas import SCHEMAS
from ledgerscope.sources.tables import (
    find_table,
    overwrite_periods,
    read_csv,
    read_periods,
    read_transaction_export,
    table_path,
    write_partitioned,
    write_table,
)

# Week range read by the range job by default (inclusive).
RANGE_LO, RANGE_HI = 202101, 202113

_ACCOUNT_SELECT = """
SELECT id, trim(address) AS address, account_type, first_level, last_level, balance, counter, contracts_count,
       token_balances_count, token_transfers_count, delegations_count, transactions_count, reveals_count,
       delegate_id, delegation_level, staked, kind, creator_id, activation_level, frozen_deposit_limit,
       frozen_deposit, blocks_count, proposals_count, double_baking_count, double_endorsing_count,
       double_preendorsing_count, nonce_revelations_count
FROM account_export
"""

EXPORT_BAKER_ACCOUNTS_SQL = _ACCOUNT_SELECT + "WHERE account_type = 1"

EXPORT_NON_BAKER_ACCOUNTS_SQL = _ACCOUNT_SELECT + "WHERE account_type <> 1"

IMPORT_TRANSACTION_OPS_SQL = """
SELECT tx_id, target_id, amount, trim(entrypoint) AS entrypoint, level,
       CASE WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S') END AS ts,
       sender_id, counter, baker_fee, storage_fee, allocation_fee, gas_limit, gas_used, initiator_id, nonce,
       storage_id, token_transfers
FROM transaction_ops
"""

CLEAN_BAKER_CYCLES_SQL = """
SELECT id, cycle, baker_id, delegators_count, delegated_balance, staking_balance, active_stake, selected_stake,
       blocks, endorsements, block_rewards, endorsement_rewards, block_fees, double_baking_rewards,
       double_endorsing_rewards, double_preendorsing_rewards, revelation_rewards, expected_blocks
FROM baker_cycle_export
"""

STAMP_TRANSACTION_WEEKS_SQL = STAMPED_SQL

USER_TRANSACTIONS_WEEKLY_SQL = USER_TRANSACTIONS_SQL

WEEKLY_FEE_EDGES_SQL = FEE_EDGES_SQL

READ_WEEK_RANGE_SQL = f"SELECT * FROM ({STAMPED_SQL}) s WHERE period BETWEEN {RANGE_LO} AND {RANGE_HI}"

LEGACY_PERIOD_KEYS_SQL = """
WITH t AS (SELECT DISTINCT tx_id,
             CASE WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S') END AS t FROM transaction_ops),
k AS (SELECT tx_id, CAST(isoyear(t) * 100 + week(t) AS INTEGER) AS period,
             coalesce(CAST(year(t) AS VARCHAR) || CAST(week(t) AS VARCHAR), '0') AS legacy_key FROM t)
SELECT tx_id, period, legacy_key,
       CASE WHEN length(legacy_key) > 4 THEN CAST(substr(legacy_key, 1, 4) AS INTEGER) END AS legacy_year,
       CASE WHEN length(legacy_key) > 4 THEN CAST(substr(legacy_key, 5) AS INTEGER) END AS legacy_week
FROM k
"""

TRANSACTION_TIME_EXTENT_SQL = """
SELECT min(t) AS min_ts, max(t) AS max_ts FROM
  (SELECT CASE WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S') END AS t FROM transaction_ops) r
"""


# Landing jobs overwrite the table at ``output``. Without one they write to a new folder below the shared folder.


def _land(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    out = output or storage.fresh_path(spark, name)
    write_table(df, out)
    return spark.read.parquet(out)


def _land_weekly(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    out = output or storage.fresh_path(spark, name)
    write_partitioned(df, out)
    return spark.read.parquet(out).select(*df.columns)


def export_baker_accounts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Baker accounts with the 27 kept columns, text trimmed; overwrites the baker table."""
    return _land(spark, acc.baker_accounts(Ledger(spark, root).accounts()), "bakers", output)


def export_non_baker_accounts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Accounts of a known type other than baker; overwrites the non-baker table."""
    return _land(spark, acc.non_baker_accounts(Ledger(spark, root).accounts()), "non_bakers", output)


def import_transaction_ops(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The transaction export named by position, ts parsed, entrypoint trimmed; overwrites the raw table."""
    raw = read_transaction_export(spark, *find_table(spark, root, "transaction_ops"))
    return _land(spark, tx.land_transactions(raw), "raw_transactions", output)


def clean_baker_cycles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _land(spark, baking.clean_baker_cycles(Ledger(spark, root).table("baker_cycle_export")), "baker_cycles", output)


def cycle_nakamoto_index(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return _land(spark, baking.with_nakamoto_index(Ledger(spark, root).table("cycle_export")), "cycles", output)


def stamp_transaction_weeks(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct transactions stamped with ISO year, week and period; one folder per week."""
    return _land_weekly(spark, Ledger(spark, root).stamped(), "stamped_transactions", output)


def user_transactions_weekly(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Week-stamped transactions sent by users; one folder per week."""
    return _land_weekly(spark, Ledger(spark, root).user_transactions(), "user_transactions", output)


def weekly_fee_edges(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fee-graph edges, one row per transaction; one folder per week."""
    return _land_weekly(spark, Ledger(spark, root).fee_edges(), "fee_edges", output)


def read_week_range(spark: SparkSession, root: str, lo: int = RANGE_LO, hi: int = RANGE_HI) -> DataFrame:
    """Land the week-stamped table, then read back only the folders of weeks ``lo..hi``."""
    out = storage.fresh_path(spark, "stamped_transactions")
    stamped = Ledger(spark, root).stamped()
    write_partitioned(stamped, out)
    return read_periods(spark, out, lo, hi).select(*stamped.columns)


def refresh_fee_edges(spark: SparkSession, stored: str, history: str, batch_raw: DataFrame,
                      accounts: DataFrame) -> DataFrame:
    """Merge a batch of exported transactions into the weekly fee-edge table stored at ``stored``.

    ``history`` is the path of the week-stamped transaction table of earlier loads (written by
    :func:`stamp_transaction_weeks`, one folder per week); the batch is added to it. Only the weeks the batch
    touches are rebuilt in both tables, a transaction present in history and batch counting once; the semi-join
    with the small table of touched weeks lets Spark read only those weeks' folders. The result equals a full
    rebuild, and a batch that was interrupted, or is loaded again, can simply be run again.
    """
    batch = tx.stamp_weeks(batch_raw)
    touched = F.broadcast(batch.select("period").distinct())
    earlier = spark.read.parquet(history).select(*tx.STAMPED_COLUMNS).join(touched, "period", "left_semi")
    merged = storage.materialize(earlier.unionByName(batch).dropDuplicates(["tx_id"]), "touched_weeks")
    overwrite_periods(merged, history)
    overwrite_periods(tx.fee_edges(tx.user_transactions(merged, accounts)), stored)
    storage.remove_written(merged)
    return spark.read.parquet(stored).select("period", "src", "dst")


def legacy_period_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct transaction: ISO period, legacy week key and the key split back into year and week."""
    raw = Ledger(spark, root).raw_transactions().select("tx_id", "ts").dropDuplicates(["tx_id"])
    ts = parse_timestamp("ts")
    keyed = raw.select("tx_id", period_of(ts).alias("period"), legacy_period_key(ts).alias("legacy_key"))
    return split_legacy_key(keyed)


def transaction_time_extent(spark: SparkSession, root: str) -> DataFrame:
    return tx.time_extent(Ledger(spark, root).raw_transactions())


def level_timestamps(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return tx.level_times(led.raw_transactions(), led.accounts())


#: The exports of one ledger, as CSV files or folders ``<name>.csv``.
CSV_EXPORTS = ("account_export", "transaction_ops", "baker_cycle_export", "cycle_export")


def control_totals(df: DataFrame, name: str) -> DataFrame:
    """One row for each column of a table: ``row_count``, ``filled`` rows, and the exact ``total`` of whole numbers. All
    come from one pass."""
    big = "decimal(38,0)"
    whole = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "bigint")}
    sums = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                   (F.sum(F.col(c).cast(big)) if c in whole else F.lit(None)).cast(big).alias("total")).alias(c) for c in df.columns],
    )
    return sums.select("row_count", F.explode(F.array(*df.columns)).alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "row_count", "c.filled", "c.total"
    )


def land_csv_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Land the CSV exports in ``source`` as typed tables ``<output>/<name>.parquet``; return control totals.

    Types are declared, values may hold commas, quotes and line breaks, and the transaction export has no header.
    Running it again replaces the same tables.
    """
    totals = []
    for name in CSV_EXPORTS:
        export = read_csv(spark, f"{source}/{name}.csv", SCHEMAS[name], header=name != "transaction_ops")
        if name == "transaction_ops":
            export = tx.land_transactions(export)
        totals.append(control_totals(_land(spark, export, name, table_path(output, name)), name))
    return reduce(DataFrame.unionByName, totals)


#: Columns that must name an account of the account export.
ACCOUNT_REFERENCES = {
    "account_export": ("delegate_id", "creator_id"),
    "transaction_ops": ("sender_id", "target_id", "initiator_id"),
    "baker_cycle_export": ("baker_id",),
}

_UNKNOWN_ACCOUNT = "{0} IS NOT NULL AND {0} NOT IN (SELECT id FROM account_export)"
_UNKNOWN = {(t, c): _UNKNOWN_ACCOUNT.format(c) for t, columns in ACCOUNT_REFERENCES.items() for c in columns} | {
    ("baker_cycle_export", "cycle"): "cycle NOT IN (SELECT cycle FROM cycle_export)",
    ("transaction_ops", "level"): "NOT EXISTS (SELECT 1 FROM cycle_export c WHERE level BETWEEN c.first_level AND c.last_level)",
}
CHECK_EXPORT_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS filled, count(CASE WHEN {fault} THEN 1 END) AS unknown_rows, "
    f"count(DISTINCT CASE WHEN {fault} THEN {c} END) AS unknown_values FROM {t}"
    for (t, c), fault in _UNKNOWN.items())


def check_export_references(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per column that names accounts, cycles or levels: rows ``filled``, and rows and values that name unknown ones.

    Faulty rows are written to ``<output>/<table>.parquet``, unchanged but for ``faulty_columns``. Values are counted first,
    so an account named by many rows is looked up once; rows then meet only the unknown values, which are few as a rule.
    """
    led = Ledger(spark, root)
    out = output or storage.fresh_path(spark, "quarantine")
    ids, cycles = led.accounts().select("id"), led.table("cycle_export")
    totals = []
    for name, columns in ACCOUNT_REFERENCES.items():
        table = led.table(name)
        checked = {c: references.unlisted(references.value_counts(table, c), ids) for c in columns}
        if name == "baker_cycle_export":
            checked["cycle"] = references.unlisted(references.value_counts(table, "cycle"), cycles.select("cycle"))
        if name == "transaction_ops":
            checked["level"] = references.outside(references.value_counts(table, "level"), cycles)
        checked = {c: storage.materialize(values, "references") for c, values in checked.items()}
        write_table(references.quarantined(table, {c: v.where("unknown") for c, v in checked.items()}), table_path(out, name))
        totals += [
            values.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("filled"),
                       F.coalesce(F.sum(F.when(F.col("unknown"), F.col("rows"))), F.lit(0)).alias("unknown_rows"),
                       F.count_if("unknown").alias("unknown_values"))
            .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "filled", "unknown_rows", "unknown_values")
            for c, values in checked.items()]
    return reduce(DataFrame.unionByName, totals)
