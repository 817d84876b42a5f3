"""Jobs that keep tables: restarts, repeated runs, batches on top of earlier loads, and CSV exports."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import transactions as tx
from ledgerscope.operators.accounts import account_vertices
from ledgerscope.operators.graph.components import strong_components
from ledgerscope.operators.graph.structure import average_clustering, degree_assortativity, triangle_weights
from ledgerscope.plans import baking, etl, graphs
from ledgerscope.plans.inputs import Ledger
from ledgerscope.sources.storage import materialize, remove_intermediate
from ledgerscope.sources.tables import write_csv, write_partitioned

from .conftest import rows

PARTITIONED = (graphs.refresh_core_periphery, graphs.refresh_entities)


def test_landing_twice_replaces_the_table(spark, sf0001, tmp_path):
    for job in (etl.export_baker_accounts, etl.weekly_fee_edges, baking.weekly_nakamoto):
        out = str(tmp_path / job.__name__)
        first = rows(job(spark, sf0001, out))
        assert first and rows(job(spark, sf0001, out)) == first == rows(spark.read.parquet(out).select(*job(spark, sf0001).columns))


def test_two_batches_equal_a_full_rebuild(spark, sf0001, tmp_path):
    led = Ledger(spark, sf0001)
    raw, history, stored = led.raw_transactions(), str(tmp_path / "history"), str(tmp_path / "edges")
    low, high = raw.agg(F.min("level"), F.max("level")).first()
    third = (high - low) // 3
    write_partitioned(tx.stamp_weeks(raw.where(F.col("level") < low + third)), history)
    write_partitioned(tx.fee_edges(tx.user_transactions(spark.read.parquet(history), led.accounts())), stored)
    for start in (low + third, low + 2 * third):  # the first batch ends in the weeks in which the second starts
        part = raw.where(F.col("level").between(start - 10, start + third + 3))
        refreshed = etl.refresh_fee_edges(spark, stored, history, part, led.accounts())
    assert rows(refreshed) == rows(led.fee_edges().select("period", "src", "dst"))


def test_csv_exports_give_the_same_results(spark, sf0001, tmp_path):
    led = Ledger(spark, sf0001)
    write_csv(led.accounts(), str(tmp_path / "account_export.csv"))
    led.raw_transactions().write.csv(str(tmp_path / "transaction_ops.csv"))
    for job in (graphs.weekly_graph_size, etl.import_transaction_ops, etl.export_baker_accounts):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, sf0001))


def test_assortativity_around_a_hub(spark):
    edges = {(1, a, 0) for a in range(1, 60)} | {(1, a, a + 1) for a in range(1, 40)} | {(1, 0, 5), (1, 7, 7)}
    out, into = ({v: sum(e[i] == v for e in edges) for v in range(61)} for i in (1, 2))
    x, y = [out[e[1]] for e in edges], [into[e[2]] for e in edges]
    mean = lambda v: sum(v) / len(v)
    cov = mean([a * b for a, b in zip(x, y, strict=True)]) - mean(x) * mean(y)
    spread = ((mean([a * a for a in x]) - mean(x) ** 2) * (mean([b * b for b in y]) - mean(y) ** 2)) ** 0.5
    got = degree_assortativity(spark.createDataFrame(sorted(edges), "period int, src long, dst long")).first()
    assert got.assortative_coeff == pytest.approx(cov / spread)


@pytest.fixture
def small_partitions(spark):
    """Make Spark treat a few kilobytes as a large partition."""
    settings = {"advisoryPartitionSizeInBytes": "4k", "skewJoin.skewedPartitionThresholdInBytes": "4k",
                "skewJoin.skewedPartitionFactor": "2", "coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.adaptive.{name}")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_large_week_is_written_in_several_files(spark, tmp_path, small_partitions):
    week = spark.range(50_000, numPartitions=8).select("id", F.lit(202101).alias("period"))
    write_partitioned(week, str(tmp_path / "t"))
    assert len([f for f in os.listdir(tmp_path / "t" / "period=202101") if f.endswith(".parquet")]) > 1


def test_a_hub_is_split_where_pairs_meet_degrees(spark, capsys, small_partitions):
    hub = spark.range(1, 60_000, numPartitions=8).select(F.lit(1).alias("period"), F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    triangles = triangle_weights(hub.unionByName(spark.createDataFrame([(1, 1, 2)], "period int, src long, dst long")))
    assert sorted(tuple(r) for r in triangles.collect()) == [(1, 0, 1), (1, 1, 1), (1, 2, 1)]
    triangles.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_intermediate_tables_are_removed_on_request(spark, tmp_path):
    remove_intermediate(spark)
    kept = materialize(spark.range(3))
    ring = spark.createDataFrame([(1, i, (i + 1) % 5) for i in range(5)], "period int, src long, dst long")
    assert {r.component for r in strong_components(ring).collect()} == {0} and kept.count() == 3
    folder = os.path.dirname(kept.inputFiles()[0].removeprefix("file:"))
    others = set(os.listdir(os.path.dirname(folder))) - {os.path.basename(folder)}
    remove_intermediate(spark)
    assert not os.path.exists(folder) and set(os.listdir(os.path.dirname(os.path.dirname(folder)) + "/ledgerscope")) <= others


def test_vertices_are_accounts_that_do_not_bake(spark, sf0001):
    accounts = Ledger(spark, sf0001).accounts()
    want = {(r.id, r.balance) for r in accounts.collect() if r.account_type is not None and r.account_type != 1}
    assert want and {tuple(r) for r in account_vertices(accounts).collect()} == want


def test_sampled_clustering(spark, sf0001):
    everything = graphs.sampled_weekly_clustering(spark, sf0001, fraction=1.0)
    assert rows(everything.select("period", "avg_cluster")) == rows(average_clustering(Ledger(spark, sf0001).fee_graph()))
    sampled = rows(graphs.sampled_weekly_clustering(spark, sf0001))
    assert sampled and sampled == rows(graphs.sampled_weekly_clustering(spark, sf0001))
    assert all(0 <= value <= 1 for _, *values in sampled for value in values)
