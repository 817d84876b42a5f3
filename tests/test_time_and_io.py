"""Timestamp parsing, ISO week periods, legacy keys, and the readers and writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerscope.functions import time as tf
from ledgerscope.operators import reports
from ledgerscope.operators import transactions as tx
from ledgerscope.sources import tables
from ledgerscope.sources.schemas import ACCOUNT_SCHEMA, TRANSACTION_SCHEMA


def test_parse_timestamp(spark):
    # Made-up export text: padded, impossible, other layouts and the text NULL.
    texts = [" 2021-01-01 10:00:00 ", "2021-02-30 00:00:00", "NULL", "", None, "2020/12/21 00:09:58",
             "1970-01-01T00:00:00Z", "2020-01-01 23:59:60", "2020-01-01 24:00:00", "2019-12-30 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(tf.parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 10), None, None, None, None, None, None, None, None,
                   dt.datetime(2019, 12, 30, 23, 59, 59)]


def test_year_end_periods_and_legacy_keys(spark):
    days = ["2018-12-31", "2019-12-30", "2021-01-01", "2022-01-01"]
    df = spark.createDataFrame([(d + " 12:00:00",) for d in days], "s string").select(tf.parse_timestamp("s").alias("ts"))
    got = df.select(tf.period_of("ts").alias("p"), tf.legacy_period_key("ts").alias("k")).collect()
    assert [(r.p, r.k) for r in got] == [(201901, "20181"), (202001, "20191"), (202053, "202153"), (202152, "202252")]
    keys = spark.createDataFrame([("20181",), ("202153",), ("0",)], "legacy_key string")
    split = [(r.legacy_year, r.legacy_week) for r in reports.split_legacy_key(keys).collect()]
    assert split == [(2018, 1), (2021, 53), (None, None)]


def test_calendar_year_mode(spark):
    days = ["2018-12-31", "2019-12-30", "2021-01-01", "2022-01-01"]
    df = spark.createDataFrame([(d + " 12:00:00",) for d in days], "s string").select(tf.parse_timestamp("s").alias("ts"))
    iso = [r.period for r in tf.with_week(df).collect()]
    calendar = [r.period for r in tf.with_week(df, year_mode="calendar").collect()]
    assert iso == [201901, 202001, 202053, 202152]
    assert calendar == [201801, 201901, 202153, 202252]


def test_report_dates(spark):
    df = spark.createDataFrame([(202053,), (201826,)], "period int")
    got = reports.with_period_date(df).collect()
    assert got[0].report_date == dt.date(2020, 1, 1) + dt.timedelta(days=7 * 53)
    assert (got[1].year, got[1].week) == (2018, 26)


def test_stamp_drops_copies_and_unreadable(spark):
    raw = spark.createDataFrame(
        [(1, 2, 5, None, 1, "2020-01-06 00:00:00", 3, None, 1, 0, 0, 0, 0, None, None, None, None),
         (1, 2, 5, None, 1, "2020-01-06 00:00:00", 3, None, 1, 0, 0, 0, 0, None, None, None, None),
         (2, 2, 5, None, 1, "NULL", 3, None, 1, 0, 0, 0, 0, None, None, None, None)],
        TRANSACTION_SCHEMA,
    )
    got = tx.stamp_weeks(raw).collect()
    assert len(got) == 1 and got[0].period == 202002 and got[0].year_no == 2020


def test_csv_readers(spark, tmp_path):
    # Made-up account rows with padded fields.
    path = tmp_path / "accounts.csv"
    header = ",".join(ACCOUNT_SCHEMA.fieldNames())
    row = ["7", "  tz1abc  ", "1"] + ["5"] * 12 + ["true", "", "", "", "", "", "", "", "", "", "", ""]
    path.write_text(header + "\n" + ",".join(row) + "\n")
    df = tables.read_csv(spark, str(path), ACCOUNT_SCHEMA)
    r = df.collect()[0]
    assert r.address == "tz1abc" and r.account_type == 1 and r.staked is True and r.kind is None
    tx_path = tmp_path / "tx.csv"
    tx_path.write_text("10,20,300,,4, 2020-12-21 00:09:58 ,30,1,2,0,0,1,1,,,,\n")
    t = tables.read_transaction_export(spark, str(tx_path), fmt="csv").collect()[0]
    assert (t.tx_id, t.target_id, t.amount, t.sender_id, t.ts) == (10, 20, 300, 30, " 2020-12-21 00:09:58 ")


def test_partitioned_writes_and_range_reads(spark, tmp_path):
    df = spark.createDataFrame([(202101, 1), (202102, 2), (202113, 3), (202114, 4), (2021010, 5)], "period int, v int")
    out = str(tmp_path / "weekly")
    tables.write_partitioned(df, out)
    picked = tables.read_periods(spark, out, 202101, 202113)
    assert sorted(r.v for r in picked.collect()) == [1, 2, 3]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    tables.overwrite_periods(spark.createDataFrame([(202102, 20)], "period int, v int"), out)
    assert sorted(r.v for r in spark.read.parquet(out).collect()) == [1, 3, 4, 5, 20]
    done = spark.createDataFrame([(202101,), (202102,)], "period int")
    todo = tables.pending_periods(spark.read.parquet(out), done)
    assert sorted(r.period for r in todo.collect()) == [202113, 202114, 2021010]
