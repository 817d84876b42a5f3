"""Feeds landed in two steps: a restart continues from the checkpoint and equals the batch answer."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerscope.plans import streams
from ledgerscope.sources.schemas import HEAD_FEED_SCHEMA, OPERATION_FEED_SCHEMA
from ledgerscope.streaming import balances, feeds
from tests.conftest import rows


def land_in_two(src, folder, name):
    """Split one landed file into two arrival files; the second is added after the first run."""
    table = pq.read_table(src)
    half = table.num_rows // 2
    first, second = folder / f"{name}-1.parquet", folder / f"{name}-2.parquet"
    pq.write_table(table.slice(0, half), first)
    return lambda: pq.write_table(table.slice(half), second)


def test_watch_restart_equals_batch(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    add_second = land_in_two(f"{sf001}/operation_feed.parquet", landing, "operation_feed")
    accounts = spark.read.parquet(f"{sf001}/account_export.parquet")
    watched = accounts.where("id = 5001").select(F.trim("address").alias("address"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = feeds.read_feed(spark, str(landing), OPERATION_FEED_SCHEMA)
        feeds.start_watch(stream, watched, ["transaction"], out, ck).awaitTermination()

    run()
    first = spark.read.schema(OPERATION_FEED_SCHEMA).parquet(out).count()
    add_second()
    run()
    got = spark.read.schema(OPERATION_FEED_SCHEMA).parquet(out)
    address = watched.first().address
    batch = (
        spark.read.parquet(f"{sf001}/operation_feed.parquet")
        .where((F.col("op_type") == "transaction") & ((F.col("sender_address") == address) | (F.col("target_address") == address)))
        .distinct()
    )
    assert 0 < first < got.count()
    assert got.count() == got.select("op_id").distinct().count()
    assert rows(got) == rows(batch)


def test_chain_head_restart(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    add_second = land_in_two(f"{sf001}/head_feed.parquet", landing, "head_feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = feeds.read_feed(spark, str(landing), HEAD_FEED_SCHEMA)
        feeds.start_chain_head(stream, out, ck).awaitTermination()
        return spark.read.parquet(out).collect()

    run()
    add_second()
    head = run()
    full = spark.read.parquet(f"{sf001}/head_feed.parquet")
    want = full.orderBy(F.desc("level"), F.desc("received_at"), F.desc("block_hash")).select("level", "block_hash", "ts").first()
    assert len(head) == 1 and tuple(head[0]) == tuple(want)


def test_feeds_exported_as_folders_are_read(spark, sf001, tmp_path):
    for name in ("head_feed", "operation_feed"):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        land_in_two(f"{sf001}/{name}.parquet", folder, "part")()
    (tmp_path / "account_export.parquet").symlink_to(f"{sf001}/account_export.parquet")
    for job in (streams.chain_head, streams.watch_contract_operations, streams.live_account_balances):
        found = rows(job(spark, str(tmp_path)))
        assert found and found == rows(job(spark, sf001))


def test_reorganised_level_takes_latest_arrival(spark):
    # Made-up announcements: level 10 announced twice with different hashes; the later arrival wins.
    data = [
        (9, "h9", "2020-01-01 00:00:00", "2020-01-01 00:00:01"),
        (10, "late", "2020-01-01 00:01:00", "2020-01-01 00:05:00"),
        (10, "early", "2020-01-01 00:01:00", "2020-01-01 00:01:02"),
        (10, "late", "2020-01-01 00:01:00", "2020-01-01 00:05:00"),
    ]
    df = spark.createDataFrame(data, "level long, block_hash string, ts string, received_at string").select(
        "level", "block_hash", F.col("ts").cast("timestamp_ntz").alias("ts"), F.col("received_at").cast("timestamp_ntz").alias("received_at")
    )
    got = feeds.chain_head(df).collect()
    assert got[0].level == 10 and got[0].block_hash == "late"


def test_watch_with_bounded_state(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land_in_two(f"{sf001}/operation_feed.parquet", landing, "operation_feed")()
    pq.write_table(pq.read_table(f"{sf001}/operation_feed.parquet").slice(0, 100), landing / "operation_feed-0.parquet")
    accounts = spark.read.parquet(f"{sf001}/account_export.parquet")
    watched = accounts.where("id = 5001").select(F.trim("address").alias("address"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = feeds.read_feed(spark, str(landing), OPERATION_FEED_SCHEMA)
    feeds.start_watch(stream, watched, ["transaction"], out, ck, redelivery_within="3650 days").awaitTermination()
    got = spark.read.schema(OPERATION_FEED_SCHEMA).parquet(out)
    address = watched.first().address
    batch = (
        spark.read.parquet(f"{sf001}/operation_feed.parquet")
        .where((F.col("op_type") == "transaction") & ((F.col("sender_address") == address) | (F.col("target_address") == address)))
        .distinct()
    )
    assert got.count() > 0 and rows(got) == rows(batch)


def test_live_balances_survive_restarts_and_redeliveries(spark, tmp_path):
    # Made-up operations; half of them arrive in each run, some again in a later file and some out of order.
    rng = random.Random(3)
    ops = [
        (i, rng.choice(["transaction"] * 5 + ["reveal"]), rng.randrange(500), "2020-01-01 00:00:00", f"a{rng.randrange(9)}",
         rng.choice([None, *(f"A{j}" if j == 3 else f"a{j}" for j in range(9))]), rng.choice([None, 0, 5, 2**62]),
         rng.choice(["applied"] * 5 + ["failed"]), "2020-01-01 00:00:01")
        for i in range(300)
    ]
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    names = OPERATION_FEED_SCHEMA.fieldNames()
    typed = ", ".join(f"{f.name} {f.dataType.simpleString() if f.dataType.simpleString() != 'timestamp_ntz' else 'string'}" for f in OPERATION_FEED_SCHEMA)
    for arrived in (ops[150:], ops[:170], ops[100:200], []):
        frame = spark.createDataFrame(arrived, typed).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("ts", "received_at")})
        frame.select(names).coalesce(1).write.mode("append").parquet(str(landing))
        feed = feeds.read_feed(spark, str(landing), OPERATION_FEED_SCHEMA)
        balances.start_balances(feed, out, checkpoint).awaitTermination()
        # A batch that is repeated after a stop leaves the same table: the whole sums are written again.
    want = {}
    for _, kind, level, _, src, dst, amount, status, _ in ops:
        if kind == "transaction" and status == "applied" and dst and amount:
            for address, debit, credit in ((src, amount, 0), (dst, 0, amount)):
                d, c, last = want.get(address, (0, 0, 0))
                want[address] = (d + debit, c + credit, max(last, level))
    got = spark.read.parquet(out).collect()
    assert {r.address: (int(r.debit), int(r.credit), r.last_level) for r in got} == want and len(got) == len(want)
