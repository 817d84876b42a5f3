"""Circular flows, hub removal, entity tracking and reference checks against plain Python, on small made-up ledgers."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import references
from ledgerscope.operators.baking import baker_performance
from ledgerscope.operators.graph.build import undirected_pairs
from ledgerscope.operators.graph.circles import _passed_on, _sides, circular_transfers
from ledgerscope.operators.graph.communities import track_entities
from ledgerscope.operators.graph.resilience import hub_removal, largest_parts
from ledgerscope.operators.graph.structure import Neighbours, triangles
from ledgerscope.plans import baking, etl
from tests.conftest import duck, duck_rows, rows


def plain_circles(transfers, within):
    found = set()
    for length in (2, 3):
        for series in itertools.permutations(transfers, length):
            times = [(level, tx_id) for tx_id, level, _, _ in series]
            closed = all(a[3] == b[2] for a, b in zip(series, [*series[1:], series[0]], strict=True))
            if closed and times == sorted(times) and len({t[2] for t in series}) == length and times[-1][0] - times[0][0] <= within:
                found.update(t[0] for t in series)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_circles_equal_a_search_of_all_series(spark, seed):
    rng = random.Random(seed)
    transfers = [(i, rng.randrange(60), rng.randrange(7), rng.randrange(7)) for i in range(70)]
    table = spark.createDataFrame(transfers, "tx_id long, level long, src long, dst long")
    want = plain_circles(transfers, 5)
    assert 0 < len(want) < len(transfers)
    assert {r.tx_id for r in circular_transfers(table, 5).collect()} == want


def test_circles_among_accounts_that_only_send_or_receive(spark):
    rng = random.Random(9)
    transfers = [(i, rng.randrange(40), rng.randrange(12), rng.randrange(6, 18)) for i in range(100)]
    transfers += [(100, 3, 7, 7), (101, 4, 30, 31), (102, 5, 31, 30)]
    odd = [(110, None, 7, 8), (111, None, 8, 7), (112, 5, None, 7), (113, 6, 7, None)]
    table = spark.createDataFrame(transfers + odd, "tx_id long, level long, src long, dst long")
    want = plain_circles(transfers, 5)
    assert len(want) > 2 and {r.tx_id for r in circular_transfers(table, 5).collect()} == want
    assert circular_transfers(table.limit(0), 5).count() == 0


def test_only_transfers_that_can_be_on_a_circle_are_kept(spark):
    spans = [(1, 1, 1, 2), (1, 2, 2, 3), (1, 3, 3, 1), (1, 4, 9, 1), (1, 5, 1, 8), (2, 6, 1, 2), (2, 7, 2, 3)]
    table = spark.createDataFrame(spans, "period int, tx_id long, src long, dst long")
    assert sorted(r.tx_id for r in _passed_on(table).collect()) == [1, 2, 3]


def test_triangles_are_followed_only_where_their_edges_lead_round(spark):
    round_trip = [(1, 3, 1), (1, 1, 2), (1, 2, 3)]
    both_ways = [(3, a, b) for a, b in itertools.permutations((1, 2, 3), 2)]
    table = spark.createDataFrame([*round_trip, (2, 1, 2), (2, 2, 3), (2, 1, 3), *both_ways], "period int, src long, dst long")
    pairs = undirected_pairs(table, directed=True)
    ends = pairs.select("period", F.explode(F.array("a", "b")).alias("id")).groupBy("period", "id").agg(F.count(F.lit(1)).alias("k"))
    sides = _sides(triangles(Neighbours(pairs, ends), "ways"))
    assert sorted(tuple(r) for r in sides.select("period", "src", "dst").collect()) == sorted([*round_trip, *both_ways])


def plain_parts(edges, percent):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    order = sorted(near, key=lambda v: (-len(near[v] - {v}), v))
    gone = set(order[: math.ceil(percent * len(order) / 100)])
    largest, seen = 0, set(gone)
    for start in order:
        part, todo = 0, [start]
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                part += 1
                todo.extend(near[at])
        largest = max(largest, part)
    return len(gone), largest, largest / len(order)


def test_parts_left_without_hubs(spark):
    rng = random.Random(4)
    weeks = {202001: {(rng.randrange(90), rng.randrange(90)) for _ in range(95)}, 202002: {(0, i) for i in range(30)},
             202003: {(5, 5)}, 202004: {(1, 2), (2, 1), (3, 3)}}
    table = spark.createDataFrame([(w, a, b) for w, edges in weeks.items() for a, b in edges], "period int, src long, dst long")
    want = [(w, p, *plain_parts(edges, p)) for w, edges in weeks.items() for p in (0, 1, 5, 100)]
    assert rows(hub_removal(table, (0, 1, 5, 100))) == sorted((*r[:4], round(r[4], 6)) for r in want)
    assert hub_removal(table.limit(0)).count() == 0


def test_long_chains_are_merged_in_few_rounds(spark):
    chain = spark.range(500).select(F.lit(1).alias("period"), F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 199")
    assert [tuple(r) for r in largest_parts(chain, ["period"], max_rounds=15).collect()] == [(1, 301)]


def test_entities_continue_the_most_similar_one(spark):
    labels = [(202001, i, 1 if i < 4 else 5) for i in range(8)]
    labels += [(202005, i, 5 if i < 4 else 9) for i in range(3, 9)] + [(202006, 50, 5)]
    labels += [(202005, 0, 0), (202005, 1, 0), (202005, 4, 0)]
    table = spark.createDataFrame(sorted(set(labels) - {(202005, 4, 9)}), "period int, id long, label long")
    assert rows(track_entities(table)) == [
        (202001, 1, 4, None, 0, 0.0), (202001, 5, 4, None, 0, 0.0), (202005, 0, 3, 1, 2, 0.4), (202005, 5, 1, 1, 1, 0.25),
        (202005, 9, 4, 5, 3, 0.6), (202006, 5, 1, None, 0, 0.0)]


def test_idle_runs_skip_uncounted_cycles(spark):
    made = [(1, 7, 2, 1.0), (2, 7, 0, 1.0), (3, 7, 0, 1.0), (4, 7, 0, None), (5, 7, 0, 2.0), (5, 7, 0, float("nan")), (7, 7, 0, 1.0),
            *[(c, 8, 1, float("inf")) for c in (1, 2, 4, 5, 6, 7)], (9, 8, 0, 3.0)]
    table = spark.createDataFrame(made, "cycle int, baker_id long, blocks long, expected_blocks double")
    # Cycle 3 has no blocks at all and joins its neighbours; cycle 6 doesn't list baker 7 and parts them.
    assert rows(baker_performance(table)) == [(7, 5, 2, 5.0, 0.4, 3), (8, 6, 6, None, None, 0)]


def test_levels_outside_all_cycles(spark):
    cycles = spark.createDataFrame([(10, 19), (20, 29), (15, 40), (50, 59), (52, 53)], "first_level long, last_level long")
    levels = spark.createDataFrame([(x,) for x in range(5, 65)], "level long")
    found = references.outside(references.value_counts(levels, "level"), cycles).where("unknown")
    assert [r[0] for r in rows(found)] == [x for x in range(5, 65) if not (10 <= x <= 40 or 50 <= x <= 59)]
    assert references.outside(references.value_counts(levels, "level"), cycles.limit(0)).where("unknown").count() == 60


def test_faulty_rows_are_set_apart_unchanged(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    found = rows(etl.check_export_references(spark, root, str(tmp_path)))
    con = duck(root)
    assert found == duck_rows(con, etl.CHECK_EXPORT_REFERENCES_SQL)
    for name in etl.ACCOUNT_REFERENCES:
        apart = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        named = Counter(r[0] for r in apart.select(F.explode("faulty_columns")).collect())
        assert named == {column: n for table, column, _, n, _ in found if table == name and n}
        plain = apart.drop("faulty_columns")
        assert plain.exceptAll(spark.read.parquet(f"{root}/{name}.parquet").select(*plain.columns)).count() == 0


def test_bakers_of_the_odd_export(spark, data_dir):
    root = f"{data_dir}/odd"
    assert rows(baking.baker_performance(spark, root)) == duck_rows(duck(root), baking.BAKER_PERFORMANCE_SQL)
