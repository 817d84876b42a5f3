"""Block-production jobs: per-cycle statistics, cycle times and the weekly Nakamoto index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.time import period_of
from ledgerscope.operators import baking
from ledgerscope.operators import transactions as tx
from ledgerscope.operators.inequality import gini
from ledgerscope.operators.reports import chronological, with_period_date
from ledgerscope.plans.inputs import USER_TRANSACTIONS_SQL, Ledger
from ledgerscope.sources import storage
from ledgerscope.sources.tables import write_table

CYCLE_BAKING_STATS_SQL = """
SELECT cycle, count(CASE WHEN blocks <> 0 THEN 1 END) AS blocks_count,
       CAST(sum(CASE WHEN blocks <> 0 THEN blocks END) AS BIGINT) AS blocks_sum,
       count(DISTINCT baker_id) AS bakers, count(CASE WHEN block_rewards <> 0 THEN 1 END) AS rewarded_rows
FROM baker_cycle_export GROUP BY cycle
"""

LEVEL_TIMESTAMPS_SQL = """
SELECT level, max(t) AS ts FROM
  (SELECT level, sender_id, CASE WHEN regexp_full_match(trim(ts), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                 THEN try_strptime(trim(ts), '%Y-%m-%d %H:%M:%S') END AS t FROM transaction_ops) r
WHERE t IS NOT NULL AND sender_id IN (SELECT id FROM account_export WHERE account_type = 0)
GROUP BY level
"""

CYCLE_TIMESTAMPS_SQL = f"""
WITH lt AS ({LEVEL_TIMESTAMPS_SQL})
SELECT c.cycle, c.first_level, c.last_level, c.total_bakers, CAST(floor(c.total_bakers / 3) AS BIGINT) AS nakamoto_index,
       f.ts AS first_ts, l.ts AS last_ts
FROM cycle_export c JOIN lt f ON f.level = c.first_level JOIN lt l ON l.level = c.last_level
"""

WEEKLY_NAKAMOTO_SQL = f"""
SELECT CAST(isoyear(first_ts) * 100 + week(first_ts) AS INTEGER) AS period,
       CAST(round(CAST(avg(nakamoto_index) AS DECIMAL(38,10)), 3) AS DOUBLE) AS avg_nakamoto_index
FROM ({CYCLE_TIMESTAMPS_SQL}) c GROUP BY 1
"""

NAKAMOTO_REPORT_SERIES_SQL = f"""
SELECT period, CAST(period // 100 AS INTEGER) AS year, CAST(period % 100 AS INTEGER) AS week,
       CAST(make_date(CAST(period // 100 AS INTEGER), 1, 1) + 7 * CAST(period % 100 AS INTEGER) AS DATE) AS report_date,
       avg_nakamoto_index
FROM ({WEEKLY_NAKAMOTO_SQL}) n
"""

CYCLE_STAKE_GINI_SQL = """
WITH s AS (SELECT cycle, CAST(staking_balance AS DOUBLE) AS x,
                  row_number() OVER (PARTITION BY cycle ORDER BY staking_balance) AS i,
                  count(*) OVER (PARTITION BY cycle) AS n
           FROM baker_cycle_export WHERE staking_balance > 0)
SELECT cycle, CAST(max(n) AS BIGINT) AS bakers, sum((2 * i - n - 1) * x) / (max(n) * sum(x)) AS gini
FROM s GROUP BY cycle
"""

CYCLE_NAKAMOTO_INDEX_SQL = """
SELECT *, CAST(floor(total_bakers / 3) AS BIGINT) AS nakamoto_index FROM cycle_export
"""

# Stake-weighted Nakamoto coefficient by its definition: bakers ordered by stake, largest first, counted while
# the stake strictly ahead of them is at most a third of the cycle's total.
CYCLE_STAKE_NAKAMOTO_SQL = """
WITH s AS (SELECT cycle, CAST(staking_balance AS HUGEINT) AS x FROM baker_cycle_export WHERE staking_balance > 0),
r AS (SELECT cycle, x, sum(x) OVER (PARTITION BY cycle) AS total,
             coalesce(sum(x) OVER (PARTITION BY cycle ORDER BY x DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
      FROM s),
k AS (SELECT cycle, count(*) AS bakers, max(total) AS total_stake,
             count(CASE WHEN 3 * ahead <= total THEN 1 END) AS stake_nakamoto FROM r GROUP BY cycle)
SELECT k.cycle, CAST(k.bakers AS BIGINT) AS bakers, CAST(k.total_stake AS DECIMAL(38,0)) AS total_stake,
       CAST(k.stake_nakamoto AS BIGINT) AS stake_nakamoto, CAST(floor(c.total_bakers / 3) AS BIGINT) AS nakamoto_index
FROM k LEFT JOIN cycle_export c USING (cycle)
"""

WEEKLY_STAKE_NAKAMOTO_SQL = f"""
SELECT CAST(isoyear(t.first_ts) * 100 + week(t.first_ts) AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS cycles,
       CAST(round(CAST(avg(k.stake_nakamoto) AS DECIMAL(38,10)), 3) AS DOUBLE) AS avg_stake_nakamoto,
       CAST(round(CAST(avg(t.nakamoto_index) AS DECIMAL(38,10)), 3) AS DOUBLE) AS avg_nakamoto_index
FROM ({CYCLE_TIMESTAMPS_SQL}) t LEFT JOIN ({CYCLE_STAKE_NAKAMOTO_SQL}) k USING (cycle)
GROUP BY 1
"""

BAKER_PERFORMANCE_SQL = """
WITH c AS (SELECT cycle, row_number() OVER (ORDER BY cycle) AS place FROM (SELECT DISTINCT cycle FROM baker_cycle_export WHERE blocks > 0) x),
r AS (SELECT b.*, place, expected_blocks IS NOT NULL AND isfinite(expected_blocks) AS known FROM baker_cycle_export b JOIN c USING (cycle)),
p AS (SELECT baker_id, place, sum(blocks) AS blocks FROM r GROUP BY ALL),
idle AS (SELECT baker_id, place - row_number() OVER (PARTITION BY baker_id ORDER BY place) AS run FROM p WHERE blocks = 0),
runs AS (SELECT baker_id, max(n) AS longest FROM (SELECT baker_id, run, count(*) AS n FROM idle GROUP BY ALL) i GROUP BY baker_id)
SELECT baker_id, count(DISTINCT place) AS cycles, CAST(sum(blocks) AS BIGINT) AS blocks,
       sum(CASE WHEN known THEN expected_blocks END)::DOUBLE AS expected,
       sum(CASE WHEN known THEN blocks END) / nullif(sum(CASE WHEN known THEN expected_blocks END), 0)::DOUBLE AS performance,
       coalesce(any_value(longest), 0) AS longest_idle
FROM r LEFT JOIN runs USING (baker_id) GROUP BY baker_id
"""

TIMED_CYCLE_COLUMNS = ["cycle", "first_level", "last_level", "total_bakers", "nakamoto_index", "first_ts", "last_ts"]


def cycle_baking_stats(spark: SparkSession, root: str) -> DataFrame:
    return baking.cycle_baking_stats(Ledger(spark, root).table("baker_cycle_export"))


def compute_cycle_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Cycles with first and last block times taken from user transactions.

    Only the boundary levels are needed, so user transactions are first narrowed to those levels with a
    broadcast semi-join (two levels per cycle; the cycle table is small and does not grow with volume).
    """
    led = Ledger(spark, root)
    cycles = baking.with_nakamoto_index(led.table("cycle_export"))
    wanted = F.broadcast(baking.boundary_levels(cycles))
    raw = led.raw_transactions().join(wanted, "level", "left_semi")
    times = tx.level_times(raw, led.accounts())
    return baking.cycle_boundaries(cycles, times).select(*TIMED_CYCLE_COLUMNS)


def cycle_timestamps(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Overwrites the timed-cycle stage table and returns it."""
    out = output or storage.fresh_path(spark, "timed_cycles")
    write_table(compute_cycle_timestamps(spark, root), out)
    return spark.read.parquet(out)


def compute_weekly_nakamoto(spark: SparkSession, root: str) -> DataFrame:
    return baking.weekly_nakamoto(compute_cycle_timestamps(spark, root))


def weekly_nakamoto(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Overwrites the curated weekly Nakamoto table and returns it."""
    out = output or storage.fresh_path(spark, "weekly_nakamoto")
    write_table(compute_weekly_nakamoto(spark, root), out)
    return spark.read.parquet(out)


def nakamoto_report_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly average Nakamoto index, dated and in time order, untrimmed."""
    dated = with_period_date(compute_weekly_nakamoto(spark, root))
    return chronological(dated.select("period", "year", "week", "report_date", "avg_nakamoto_index"))


def cycle_stake_gini(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, Gini of bakers' positive staking balances."""
    rows = Ledger(spark, root).table("baker_cycle_export").select("cycle", "staking_balance")
    return gini(rows, "staking_balance", by=["cycle"], count_name="bakers")


def cycle_stake_nakamoto(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, the stake-weighted Nakamoto coefficient beside the head-count index.

    ``stake_nakamoto`` is the fewest bakers holding more than a third of the cycle's positive staking balance;
    ``nakamoto_index`` is a third of the cycle's baker count, which ignores how stake is spread.
    """
    led = Ledger(spark, root)
    stake = baking.stake_nakamoto(led.table("baker_cycle_export").select("cycle", "staking_balance"))
    head_count = baking.with_nakamoto_index(led.table("cycle_export")).select("cycle", "nakamoto_index")
    return stake.join(head_count, "cycle", "left")


def weekly_stake_nakamoto(spark: SparkSession, root: str) -> DataFrame:
    """Per week, cycles starting in it and their mean stake-weighted and head-count Nakamoto indexes (3 decimals)."""
    led = Ledger(spark, root)
    stake = baking.stake_nakamoto(led.table("baker_cycle_export").select("cycle", "staking_balance"))
    timed = compute_cycle_timestamps(spark, root).select("cycle", "first_ts", "nakamoto_index")
    return (
        timed.join(stake.select("cycle", "stake_nakamoto"), "cycle", "left")
        .groupBy(period_of("first_ts").alias("period"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("cycles"),
            F.round(F.avg("stake_nakamoto"), 3).alias("avg_stake_nakamoto"),
            F.round(F.avg("nakamoto_index"), 3).alias("avg_nakamoto_index"),
        )
    )


def baker_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per baker, blocks made beside blocks expected, and its longest run of cycles without any."""
    return baking.baker_performance(Ledger(spark, root).table("baker_cycle_export"))
