import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators.graph import build, communities, components, structure
from ledgerscope.operators.graph.iterate import RoundCapReached
from ledgerscope.plans.inputs import Ledger
from tests.conftest import rows

WORKED = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 5), (6, 6)]


@pytest.fixture(scope="module")
def worked(spark):
    raw = spark.createDataFrame([(7, s, d) for s, d in WORKED], "period int, src bigint, dst bigint")
    return build.collapse_edges(raw).select("period", "src", "dst")


def by_id(df, col):
    return [v for _, v in sorted((r.id, r[col]) for r in df.collect())]


def test_degrees_and_size(worked):
    assert by_id(structure.degrees(worked), "degree") == [3, 3, 3, 2, 1, 2]
    assert rows(structure.graph_size(worked)) == [(7, 6, 7, round(14 / 6, 6))]
    hist = rows(structure.degree_histogram(structure.degrees(worked)))
    assert sum(d * n for _, d, n in hist) == 14


def test_components(worked):
    comp = components.strong_components(worked)
    assert by_id(comp, "component") == [1, 1, 1, 4, 5, 6]
    assert rows(components.largest_component(comp)) == [(7, 3, 6)]


def test_long_chain_of_components(spark):
    # 30 two-cycles in a chain with ids rising downstream, and the reverse order, plus a ring.
    edges = []
    for i in range(30):
        a, b = 10 * i, 10 * i + 1
        edges += [(1, a, b), (1, b, a)]
        if i:
            edges.append((1, 10 * (i - 1) + 1, a))
    for i in range(30):
        a, b = 1000 - 10 * i, 1001 - 10 * i
        edges += [(2, a, b), (2, b, a)]
        if i:
            edges.append((2, 1001 - 10 * (i - 1), a))
    edges += [(3, i, (i + 1) % 50) for i in range(50)]
    df = spark.createDataFrame(edges, "period int, src bigint, dst bigint")
    comp = {(r.period, r.id): r.component for r in components.strong_components(df).collect()}
    for i in range(30):
        assert comp[(1, 10 * i + 1)] == 10 * i
        assert comp[(2, 1001 - 10 * i)] == 1000 - 10 * i
    assert {comp[(3, i)] for i in range(50)} == {0}


def test_round_cap(spark):
    ring = spark.createDataFrame([(1, i, (i + 1) % 40) for i in range(40)], "period int, src bigint, dst bigint")
    with pytest.raises(RoundCapReached):
        components.strong_components(ring, max_rounds=3)


def test_assortativity(spark, worked):
    assert rows(structure.degree_assortativity(worked)) == [(7, 0.547723)]
    ring = spark.createDataFrame([(1, i, (i + 1) % 5) for i in range(5)], "period int, src bigint, dst bigint")
    assert rows(structure.degree_assortativity(ring)) == [(1, None)]


def test_clustering(worked):
    assert by_id(structure.local_clustering(worked), "clustering") == [0.5, 0.5, pytest.approx(1 / 3), 0, 0, 0]
    assert rows(structure.average_clustering(worked)) == [(7, 0.222222)]


def test_core(worked):
    assert rows(structure.core_size(worked)) == [(7, 2, 6)]
    core = {r.id for r in structure.core_membership(worked).where("is_core").collect()}
    assert core == {1, 3}


def test_label_propagation_votes(spark, worked):
    labels = communities.label_propagation(worked, rounds=5)
    assert labels.count() == 6
    one = communities.label_propagation(worked, rounds=1)
    # After one round: vertex 6 keeps its own label (two self votes); 5 hears only from 4.
    got = {r.id: r.label for r in one.collect()}
    assert got[6] == 6 and got[5] == 4


def test_labels_follow_the_votes_of_every_round(spark):
    draw = random.Random(5)
    edges = {(1, 1, 2), (1, 3, 4), (1, 4, 3), (1, 5, 5), (1, 6, 7), (1, 7, 7), (1, 9, 8), (1, 8, 10)}
    edges |= {(2, draw.randrange(60), draw.randrange(12)) for _ in range(70)} | {(3, draw.randrange(40), draw.randrange(40)) for _ in range(30)}
    labels = {(p, v): v for p, *ends in edges for v in ends}
    graph = spark.createDataFrame(sorted(edges), "period int, src bigint, dst bigint")
    for rounds in range(1, 5):
        votes = {v: Counter() for v in labels}
        for p, u, v in edges:
            votes[p, v][labels[p, u]] += 1
            votes[p, u][labels[p, v]] += 1
        labels = {v: min(heard, key=lambda label: (-heard[label], label)) for v, heard in votes.items()}
        if rounds in (1, 4):
            got = [((r.period, r.id), r.label) for r in communities.label_propagation(graph, rounds).collect()]
            assert sorted(got) == sorted(labels.items())


def test_votes_are_counted_without_sorting(spark, capsys):
    big = 2**63 - 1
    votes = [(7, 1, 5, 2), (7, 1, 9, 3), (7, 1, 8, 3), (7, 2, big, 1), (7, 3, 0, 1), (7, 3, -4, 1), (8, 1, big - 1, 1), (8, 1, big, 1)]
    chosen = communities.most_voted(spark.createDataFrame(votes, "period int, id bigint, label bigint, n bigint"))
    assert {tuple(r) for r in chosen.collect()} == {(7, 1, 8), (7, 2, big), (7, 3, -4), (8, 1, big - 1)}
    chosen.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_fee_graph_shuffles_transactions_once(spark, sf0001, capsys):
    Ledger(spark, sf0001).fee_graph().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_transfers_shuffle_only_their_own_columns(spark, sf0001, capsys):
    Ledger(spark, sf0001).transfers().explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 1 and "tx_id" in shuffled[0] and "year_no" not in shuffled[0]


def test_sample_is_deterministic(spark, worked):
    big = spark.createDataFrame([(1, i, i + 1) for i in range(2000)], "period int, src bigint, dst bigint")
    a = rows(build.sample_edges(big))
    b = rows(build.sample_edges(big.repartition(7)))
    assert a == b and 300 < len(a) < 500


def test_small_helpers(spark, worked):
    from ledgerscope.operators import accounts, reports

    vertices = spark.createDataFrame([(7, 1), (7, 6), (7, 9), (8, 1)], "period int, id bigint")
    kept = sorted((r.period, r.id) for r in build.drop_isolated(vertices, worked).collect())
    assert kept == [(7, 1), (7, 6)]
    bakers = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    others = spark.createDataFrame([(2,), (3,)], "id bigint")
    assert sorted(r.id for r in accounts.all_account_ids(bakers, others).collect()) == [1, 2, 2, 3]
    a = spark.createDataFrame([(1, 0.5), (2, 0.7)], "period int, x double")
    b = spark.createDataFrame([(2, 9)], "period int, y int")
    assert [tuple(r) for r in reports.align_metrics(a, b).collect()] == [(2, 0.7, 9)]
    stacked = reports.compare_chains({"ledger": a, "peer": a.where("period = 1")})
    assert sorted(tuple(r) for r in stacked.collect()) == [("ledger", 1, 0.5), ("ledger", 2, 0.7), ("peer", 1, 0.5)]
    shares = spark.createDataFrame([(3, 4), (1, 0)], "p long, w long").select(reports.share("p", "w", 100.0).alias("s"))
    assert [r.s for r in shares.collect()] == [75.0, None]
