"""Stake-weighted Nakamoto coefficient against a direct count, and entity sizes against a direct tally."""

import random
from collections import Counter

from ledgerscope.operators.baking import stake_nakamoto
from ledgerscope.operators.graph.communities import entity_size_distribution


def direct_stake_nakamoto(stakes):
    """Sort largest first and add bakers until their stake exceeds a third of the total."""
    xs = sorted((s for s in stakes if s is not None and s > 0), reverse=True)
    total, running = sum(xs), 0
    for k, x in enumerate(xs, 1):
        running += x
        if 3 * running > total:
            return len(xs), total, k
    return None


def test_stake_nakamoto_matches_direct_count(spark):
    rng = random.Random(7)
    cycles = {
        # Equal stakes: two of six hold exactly a third, so a third baker is needed.
        1: [5] * 6,
        # One baker above a third on its own.
        2: [10**12, 1, 2, 3],
        # Zero and missing stakes are ignored.
        3: [0, None, 4, 4, 4],
        # A single positive stake.
        4: [7],
        # Long tie runs across value buckets, stakes near 2^63.
        5: [2**62] * 3 + [2**62 - 1] * 4 + [3] * 50,
        # Heavy-tailed stakes with repeats.
        6: [int(rng.paretovariate(1.1) * 1000) for _ in range(400)],
    }
    data = [(c, s) for c, stakes in cycles.items() for s in stakes]
    df = spark.createDataFrame(data, "cycle INT, staking_balance BIGINT")
    got = {r.cycle: (r.bakers, int(r.total_stake), r.stake_nakamoto) for r in stake_nakamoto(df).collect()}
    want = {c: direct_stake_nakamoto(s) for c, s in cycles.items()}
    assert got == want


def test_entity_size_distribution(spark):
    labels = [(1, i, i % 3) for i in range(10)] + [(2, 1, 1), (2, 2, 1), (2, 3, 3)]
    df = spark.createDataFrame(labels, "period INT, id BIGINT, label BIGINT")
    got = sorted(tuple(r) for r in entity_size_distribution(df).collect())
    want = []
    for period in (1, 2):
        sizes = Counter(label for p, _, label in labels if p == period)
        want += [(period, size, n) for size, n in Counter(sizes.values()).items()]
    assert got == sorted(want)
