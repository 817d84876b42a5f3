"""Traced funds, PageRank and balance refreshes against plain Python, on small made-up ledgers."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerscope.functions.time import week_number
from ledgerscope.operators.graph.rank import page_rank
from ledgerscope.operators.graph.trails import earliest_arrivals
from ledgerscope.operators.payouts import first_boundary
from ledgerscope.sources.tables import write_partitioned
from tests.conftest import rows

TRANSFERS = "tx_id long, level long, src long, dst long"


def replay(transfers, source):
    """Follow transfers one by one in the order in which they happen."""
    holders, first = {source}, {}
    for tx_id, level, src, dst in sorted(set(transfers), key=lambda t: (t[1], t[0])):
        if src in holders and dst not in holders:
            holders.add(dst)
            first[dst] = (dst, tx_id, level, src)
    return sorted(first.values())


@pytest.mark.parametrize("seed", range(4))
def test_arrivals_equal_a_replay(spark, seed):
    rng = random.Random(seed)
    transfers = [(i, rng.randrange(60), rng.randrange(25), rng.randrange(25)) for i in range(90)]
    transfers += [(100 + i, 100 + i, 30 + i, 31 + i) for i in range(12)] + [(99, 99, 0, 30)]  # a long chain in time order
    transfers += [(200 - i, 200 - i, 50 + i, 51 + i) for i in range(5)] + [(150, 150, 0, 50)]  # and one against it
    transfers += transfers[:20]
    found = earliest_arrivals(spark.createDataFrame(transfers, TRANSFERS), 0)
    assert rows(found) == replay(transfers, 0)


def test_a_silent_source_reaches_nobody(spark):
    assert earliest_arrivals(spark.createDataFrame([(1, 1, 2, 3)], TRANSFERS), 7).count() == 0
    assert earliest_arrivals(spark.createDataFrame([], TRANSFERS), 7).count() == 0


def plain_ranks(edges, rounds=400):
    leaving = defaultdict(list)
    for src, dst in edges:
        leaving[src].append(dst)
    ids = {v for edge in edges for v in edge}
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(rounds):
        lost = sum(rank[v] for v in ids if v not in leaving)
        fresh = dict.fromkeys(ids, (0.15 + 0.85 * lost) / len(ids))
        for src, targets in leaving.items():
            for dst in targets:
                fresh[dst] += 0.85 * rank[src] / len(targets)
        rank = fresh
    return rank


def test_page_rank_solves_its_equations(spark):
    rng = random.Random(2)
    weeks = {
        202001: [(1, 2), (2, 1)],  # all rank circles
        202002: [(5, 5)],
        202003: [(1, 1), (1, 2), (2, 3), (3, 3), (3, 1), (4, 1)],  # self-loops
        202004: [(1, 2), (3, 2)],  # only dead ends
        202005: sorted({(rng.randrange(30), rng.randrange(40) ** 2 // 40) for _ in range(150)}),
    }
    edges = spark.createDataFrame([(p, *e) for p, own in weeks.items() for e in own], "period int, src long, dst long")
    found = defaultdict(dict)
    for row in page_rank(edges).collect():
        found[row.period][row.id] = row.pagerank
    assert found.keys() == weeks.keys()
    for period, own in weeks.items():
        assert found[period] == pytest.approx(plain_ranks(own), rel=1e-4)
        assert sum(found[period].values()) == pytest.approx(1)
    assert page_rank(edges.where("false")).count() == 0


def test_weeks_are_counted_over_the_ends_of_years(spark):
    weeks = spark.createDataFrame([(202053, 202101), (201952, 202001), (202101, 202102), (197001, 197001)], "a int, b int")
    assert [r[0] for r in weeks.select(week_number("b") - week_number("a")).collect()] == [1, 1, 1, 0]
    assert weeks.where("a = 197001").select(week_number("a")).first()[0] == 0


def test_levels_meet_the_first_boundary_at_or_above(spark):
    ends = [3, 10, 11, 400, 5000]
    placed = first_boundary(spark.range(-5, 5100).withColumnRenamed("id", "level"), spark.createDataFrame([(e,) for e in [*ends, None, 10]], "last_level long"))
    assert {r.level: r.until for r in placed.collect()} == {i: min(e for e in ends if e >= i) for i in range(-5, 5001)}
    assert first_boundary(spark.range(3).withColumnRenamed("id", "level"), spark.createDataFrame([], "last_level long")).count() == 0
