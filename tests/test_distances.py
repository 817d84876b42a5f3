"""Distances to active bakers against a plain-Python breadth-first search."""

import math
import random
from collections import defaultdict, deque

import pytest

from pyspark.sql import functions as F
from ledgerscope.plans.inputs import Ledger
from ledgerscope.operators import transactions as tx


def brute_force(spark, root):
    led = Ledger(spark, root)
    edges = led.value_graph().collect()
    bakers = {r.id for r in led.accounts().where("account_type = 1").select("id").collect()}
    known = {r.id for r in led.accounts().where("account_type IS NOT NULL").select("id").collect()}
    by_week = defaultdict(list)
    for e in edges:
        by_week[e.period].append((e.src, e.dst))
    per_landmark, nearest = {}, {}
    for week, es in by_week.items():
        rev = defaultdict(list)
        verts = set()
        for s, d in es:
            rev[d].append(s)
            verts.update((s, d))
        landmarks = {s for s, _ in es if s in bakers}
        for lm in landmarks:
            dist = {lm: 0}
            q = deque([lm])
            while q:
                v = q.popleft()
                for u in rev[v]:
                    if u not in dist:
                        dist[u] = dist[v] + 1
                        q.append(u)
            for v, d in dist.items():
                per_landmark[(week, v, lm)] = d
        for v in verts:
            if v in known:
                ds = [per_landmark[(week, v, lm)] for lm in landmarks if (week, v, lm) in per_landmark]
                nearest[(week, v)] = min(ds) if ds else None
    return per_landmark, nearest


def direct_percentile(vals, p):
    vals = sorted(vals)
    pos = p * (len(vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])


def test_exact_percentiles_match_direct_interpolation(spark):
    from ledgerscope.operators.reports import exact_percentiles

    rng = random.Random(3)
    groups = {
        1: [0.5],
        2: [0.0, 0.0, 0.0, 1.0],
        3: [-2.5, -1e-9, 0.0, 3.0, 3.0, 3.0, 7.25, None],
        4: [rng.lognormvariate(0, 3) for _ in range(500)] + [1.0] * 40,
        5: [rng.random() for _ in range(1000)],
    }
    data = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(data, "g INT, v DOUBLE")
    probs = [0.0, 0.025, 0.5, 0.975, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    spark_q = {
        r.g: list(r.q)
        for r in df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()
    }
    for g, vals in groups.items():
        present = [v for v in vals if v is not None]
        for i, p in enumerate(probs):
            want = direct_percentile(present, p)
            assert got[g][i] == pytest.approx(want, rel=1e-12, abs=1e-15)
            assert got[g][i] == pytest.approx(spark_q[g][i], rel=1e-12, abs=1e-15)
