"""Power-law fits against direct computation and against samples with known parameters."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import distributions as dist


def zeta(s, q, terms=200000):
    j = np.arange(terms, dtype="float64")
    return float(np.power(q + j, -s).sum() + (q + terms) ** (1 - s) / (s - 1) + (q + terms) ** (-s) / 2)


def brute_fit(values):
    xs = sorted(values)
    distinct = sorted(set(xs))
    best = None
    for xmin in distinct[:-1]:
        tail = [x for x in xs if x >= xmin]
        n = len(tail)
        alpha = 1 + n / sum(math.log(x / (xmin - 0.5)) for x in tail)
        zmin = zeta(alpha, xmin)
        ks = max(abs(sum(1 for t in tail if t < x) / n - (1 - zeta(alpha, x) / zmin)) for x in sorted(set(tail)))
        if best is None or ks < best[2] - 1e-9:
            best = (alpha, xmin, ks, n)
    return best


def frame(spark, weeks):
    return spark.createDataFrame([(p, int(v)) for p, vs in weeks.items() for v in vs], "period int, degree bigint")


def test_fit_matches_direct_computation(spark):
    rng = np.random.default_rng(7)
    weeks = {1: list(rng.zipf(2.3, 300)), 2: [1, 1, 2, 2, 2, 3, 5, 8, 13, 40], 3: [4, 4, 4]}
    got = {r.period: r for r in dist.power_law_fit(frame(spark, weeks)).collect()}
    for p in (1, 2):
        alpha, xmin, ks, n = brute_fit(weeks[p])
        r = got[p]
        assert r.xmin == xmin and r.n_tail == n
        assert abs(r.alpha - alpha) < 1e-9 and abs(r.ks - ks) < 1e-7
    assert got[3].alpha is None and got[3].xmin is None


def test_fit_recovers_exponent(spark):
    rng = np.random.default_rng(11)
    sample = rng.zipf(2.5, 20000)
    r = dist.power_law_fit(frame(spark, {1: sample})).collect()[0]
    assert 2.3 < r.alpha < 2.7


def test_exponential_comparison_direct(spark):
    rng = np.random.default_rng(3)
    weeks = {1: list(rng.zipf(2.2, 400)), 2: list(rng.geometric(0.3, 400))}
    df = frame(spark, weeks)
    fit = dist.power_law_fit(df)
    fits = {r.period: r for r in fit.collect()}
    got = {r.period: r for r in dist.compare_exponential(dist.degree_counts(df), fit).collect()}
    for p, vs in weeks.items():
        f = fits[p]
        tail = np.array([v for v in vs if v >= f.xmin], dtype=float)
        lam = math.log(1 + 1 / (tail.mean() - f.xmin))
        l = (-f.alpha * np.log(tail) - math.log(zeta(f.alpha, f.xmin))) - (math.log(1 - math.exp(-lam)) - lam * (tail - f.xmin))
        big_r, sigma, n = l.sum(), l.std(), len(tail)
        assert abs(got[p].r - big_r / (sigma * math.sqrt(n))) < 1e-6
        assert abs(got[p].p - math.erfc(abs(big_r) / (sigma * math.sqrt(2 * n)))) < 1e-6
    assert got[1].r > 0 > got[2].r


def test_truncated_and_lognormal_fits(spark):
    rng = np.random.default_rng(5)
    heavy = rng.zipf(2.1, 3000)
    lognormal = np.maximum(1, np.round(rng.lognormal(2.0, 0.6, 3000))).astype(int)
    df = frame(spark, {1: heavy, 2: lognormal})
    fit = dist.power_law_fit(df)
    hist = dist.degree_counts(df)
    tr = {r.period: r for r in dist.compare_truncated(hist, fit).collect()}
    ln = {r.period: r for r in dist.compare_lognormal(hist, fit).collect()}
    # The truncated model nests the power law, so it fits at least as well.
    assert tr[1].r <= 1e-6 and tr[2].r <= 1e-6 and 0 <= tr[1].p <= 1
    # A lognormal sample is better described by the lognormal.
    assert ln[2].r < 0 and 0 <= ln[2].p <= 1
    # The search finds a likelihood at least as high as that of the generating parameters.
    xmin = {r.period: r.xmin for r in fit.collect()}[2]
    values, counts = np.unique(lognormal[lognormal >= xmin], return_counts=True)
    x = values.astype(float)

    def loglik(mu, sigma):
        return float((counts * dist._lognormal_logpmf(x, xmin, np.array([mu]), np.array([sigma]))[0]).sum())

    assert loglik(ln[2].mu, ln[2].sigma) >= loglik(2.0, 0.6) - 1e-6


def test_lognormal_fit_recovers_parameters():
    rng = np.random.default_rng(9)
    sample = np.maximum(1, np.round(rng.lognormal(2.0, 0.6, 5000))).astype(int)
    values, counts = np.unique(sample, return_counts=True)
    pdf = pd.DataFrame({"period": 1, "x": values.astype(float), "c": counts, "alpha": 2.0, "xmin": 1.0})
    out = dist.fit_lognormal_tail(pdf).iloc[0]
    assert abs(out["mu"] - 2.0) < 0.05 and abs(out["sigma"] - 0.6) < 0.05


def test_truncated_fit_recovers_cutoff():
    rng = np.random.default_rng(13)
    # Power law with exponent 1.5 thinned by an exponential cut-off at rate 0.05.
    raw = rng.zipf(1.5, 400000)
    keep = rng.random(raw.size) < np.exp(-0.05 * raw)
    values, counts = np.unique(raw[keep][:20000], return_counts=True)
    pdf = pd.DataFrame({"period": 1, "x": values.astype(float), "c": counts, "alpha": 1.9, "xmin": 1.0})
    out = dist.fit_truncated_tail(pdf).iloc[0]
    assert abs(out["trunc_alpha"] - 1.5) < 0.1 and 0.03 < out["trunc_lambda"] < 0.08
    assert out["r"] < 0 and out["p"] < 0.01


def test_screen_and_summary(spark):
    fit = spark.createDataFrame([(1, 2.0), (2, 2.5), (3, None), (4, 3.0)], "period int, alpha double")
    exp = spark.createDataFrame([(1, 1.0, 0.5), (2, -1.0, 0.5), (3, None, 0.9), (4, 2.0, 0.05)], "period int, r double, p double")
    assert [r.period for r in dist.screen_power_law(fit, exp).collect()] == [1]
    fits = spark.createDataFrame([("a", float(v)) for v in range(1, 11)] + [("a", None)], "chain string, alpha double")
    s = dist.alpha_summary(fits).collect()[0]
    assert (s.min_alpha, s.max_alpha) == (1.0, 10.0)
    assert s.p10 == pytest.approx(1.9) and s.p30 == pytest.approx(3.7) and s.median == pytest.approx(5.5)


def test_sliced_evaluation_equals_single_slice(spark, monkeypatch):
    rng = np.random.default_rng(17)
    # Over 256 distinct values in one week, so the gap evaluation is split into several slices.
    values = list(range(1, 700)) + list(rng.zipf(1.8, 3000))
    df = frame(spark, {1: [v for v in values if v < 10_000], 2: [1, 2, 2, 3, 7]})
    sliced = sorted(tuple(r) for r in dist.power_law_fit(df).collect())
    monkeypatch.setattr(dist, "TAIL_SLICE", 1_000_000)
    single = sorted(tuple(r) for r in dist.power_law_fit(df).collect())
    assert sliced == single


def test_steep_tail_does_not_underflow(spark):
    """Two large, close top values give exponents whose plain zeta values are below the smallest double."""
    values = [1, 1, 2, 3, 200, 201]
    hist = dist.degree_counts(frame(spark, {1: values, 2: [1, 1, 2, 3000, 3001]}))
    fit = dist.power_law_fit_counts(hist)
    got = {r.period: r for r in fit.collect()}

    def alpha(xmin):
        tail = [v for v in values if v >= xmin]
        return 1 + len(tail) / sum(math.log(v / (xmin - 0.5)) for v in tail)

    def mass(x, a, xmin):
        last = x + 199_999.5
        return math.fsum(((x + j) / xmin) ** -a for j in range(200_000)) + (last / xmin) ** -a * last / (a - 1)

    gap = {}
    for xmin in (1, 2, 3, 200):
        a, tail = alpha(xmin), [v for v in values if v >= xmin]
        gap[xmin] = max(abs(sum(t < x for t in tail) / len(tail) - 1 + mass(x, a, xmin) / mass(xmin, a, xmin)) for x in tail)
    best = min(gap, key=gap.get)
    assert got[1].xmin == best and got[1].ks == pytest.approx(gap[best], abs=1e-6) and got[1].alpha == pytest.approx(alpha(best))
    assert got[2].alpha is not None and dist.compare_exponential(hist, fit).count() == 2


def test_fits_of_steep_tails_lie_inside_their_search_box():
    # Two neighbouring degrees: each family can meet their ratio exactly, so none is better than another.
    for x, c in (((30_000.0, 30_001.0), (40.0, 1.0)), ((5.0, 6.0), (100_000.0, 1.0))):
        alphas = np.geomspace(2, 1e6, 20_001)
        likeliest = max(alphas, key=lambda a: float((np.array(c) * dist._power_law_logpmf(np.array(x), a, x[0])).sum()))
        tail = pd.DataFrame({"period": 202001, "x": x, "c": c, "alpha": likeliest, "xmin": x[0]})
        for fit in (dist.fit_truncated_tail, dist.fit_lognormal_tail):
            found = fit(tail).iloc[0]
            assert abs(found["r"]) < 1e-3 and found["p"] > 0.9
