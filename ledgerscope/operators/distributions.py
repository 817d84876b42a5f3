"""Discrete power-law fits of weekly degree distributions and likelihood-ratio comparisons.

Everything starts from the per-week degree histogram (one row per distinct degree, O(sqrt E) rows a week).
The power-law exponent, KS distance and exponential comparison are closed-form column expressions over that
histogram. The truncated power law and the lognormal need numerical fits, done per week with
``applyInPandas`` on the week's tail histogram, which stays small whatever the number of vertices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.shipping import ship_by_value
from ledgerscope.functions.special import erfc, scaled_zeta

# Candidates whose KS distances differ by less than this count as equally good; the smaller xmin wins.
KS_TOLERANCE = 1e-9

# Distinct tail values per slice of the KS evaluation of one week.
TAIL_SLICE = 256

# Exact terms of the truncated power law's normalising sum before the integral takes over.
HEAD_TERMS = 200

# A search settles in a few hundred steps; one that needs this many never will, and is an error.
SEARCH_STEPS = 100_000
# How often a search box may double, and the log-likelihood that a doubling must gain for the search to go on.
WIDENINGS, LEAST_GAIN = 60, 1e-4

ship_by_value(__name__)


def degree_counts(values: DataFrame, column: str = "degree") -> DataFrame:
    """Per week and distinct value: ``x`` and its count ``c``."""
    return values.groupBy("period", F.col(column).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("c"))


def power_law_fit(values: DataFrame, column: str = "degree") -> DataFrame:
    """Per week power-law fit of a column of values; see :func:`power_law_fit_counts`."""
    return power_law_fit_counts(degree_counts(values, column))


def power_law_fit_counts(hist: DataFrame) -> DataFrame:
    """Per week: ``alpha, xmin, ks, n_tail`` of the discrete power law chosen by least KS distance.

    Every distinct value except the largest is a candidate ``xmin``; ``alpha = 1 + n / sum ln(x / (xmin -
    1/2))`` over the tail ``x >= xmin``. ``ks`` is the largest gap, over distinct tail values, between the
    tail's share below ``x`` and ``1 - zeta(alpha, x) / zeta(alpha, xmin)``. Weeks with fewer than two
    distinct values get nulls. ``hist`` holds ``period, x, c`` as made by :func:`degree_counts`.
    """
    down = Window.partitionBy("period").orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, 0)
    hist = (
        hist.withColumn("n_ge", F.sum("c").over(down))
        .withColumn("l_ge", F.sum(F.col("c") * F.log(F.col("x"))).over(down))
        .withColumn("x_max", F.max("x").over(Window.partitionBy("period")))
    )
    cand = hist.where(F.col("x") < F.col("x_max")).select(
        "period",
        F.col("x").alias("xmin"),
        F.col("n_ge").alias("n"),
        (F.lit(1.0) + F.col("n_ge") / (F.col("l_ge") - F.col("n_ge") * F.log(F.col("x") - 0.5))).alias("alpha"),
    )
    cand = cand.withColumn("z_min", scaled_zeta(F.col("alpha"), F.col("xmin"), F.col("xmin")))
    # A week with D distinct values needs D^2 / 2 gap evaluations (at most about twice its edges, since the
    # distinct degrees sum to at most 2E). Tail values are hashed into slices of about TAIL_SLICE values and
    # candidates are repeated per slice, so a large week is spread over many tasks instead of one.
    slices = F.greatest(F.lit(1), F.ceil(F.col("d") / F.lit(TAIL_SLICE))).cast("int")
    per_week = hist.groupBy("period").agg(F.count(F.lit(1)).alias("d")).select("period", slices.alias("slices"))
    tail = hist.join(per_week, "period").select(
        "period", "x", F.col("n_ge").alias("n_ge_x"), F.pmod(F.xxhash64("x"), F.col("slices")).cast("int").alias("slice")
    )
    cand = cand.join(per_week, "period").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    gaps = cand.join(tail, ["period", "slice"]).where(F.col("x") >= F.col("xmin"))
    empirical = (F.col("n") - F.col("n_ge_x")) / F.col("n")
    model = F.lit(1.0) - scaled_zeta(F.col("alpha"), F.col("x"), F.col("xmin")) / F.col("z_min")
    ks = (
        gaps.withColumn("gap", F.abs(empirical - model))
        .groupBy("period", "xmin", "alpha", "n")
        .agg(F.max("gap").alias("ks"))
    )
    best = ks.withColumn("ks_min", F.min("ks").over(Window.partitionBy("period"))).where(
        F.col("ks") <= F.col("ks_min") + KS_TOLERANCE
    )
    chosen = best.groupBy("period").agg(F.min_by(F.struct("alpha", "xmin", "ks", "n"), "xmin").alias("s"))
    periods = hist.select("period").distinct()
    return periods.join(chosen, "period", "left").select(
        "period",
        F.col("s.alpha").alias("alpha"),
        F.col("s.xmin").cast("bigint").alias("xmin"),
        F.col("s.ks").alias("ks"),
        F.col("s.n").cast("bigint").alias("n_tail"),
    )


def tail_histogram(hist: DataFrame, fit: DataFrame) -> DataFrame:
    """The histogram rows of each week's fitted tail, with that week's ``alpha`` and ``xmin``."""
    return hist.join(
        F.broadcast(fit.where(F.col("alpha").isNotNull()).select("period", "alpha", "xmin")), "period"
    ).where(F.col("x") >= F.col("xmin"))


def compare_exponential(hist: DataFrame, fit: DataFrame) -> DataFrame:
    """Normalised log-likelihood ratio of the power law against an exponential on the same tail.

    ``lambda = ln(1 + 1/(mean - xmin))``; per tail value ``l = ln p_pl - ln p_exp``; ``r = R / (s sqrt n)``
    and ``p = erfc(|R| / (s sqrt(2n)))`` with ``R = sum l`` and ``s`` the population deviation of ``l``.
    """
    tail = tail_histogram(hist, fit)
    week = Window.partitionBy("period")
    tail = tail.withColumn("n", F.sum("c").over(week)).withColumn("mean", F.sum(F.col("c") * F.col("x")).over(week) / F.col("n"))
    lam = F.log(F.lit(1.0) + F.lit(1.0) / (F.col("mean") - F.col("xmin")))
    ln_pl = -F.col("alpha") * F.log(F.col("x") / F.col("xmin")) - F.log(scaled_zeta(F.col("alpha"), F.col("xmin"), F.col("xmin")))
    ln_exp = F.log(F.lit(1.0) - F.exp(-F.col("lam"))) - F.col("lam") * (F.col("x") - F.col("xmin"))
    pointwise = tail.where(F.col("mean") > F.col("xmin")).withColumn("lam", lam).withColumn("l", ln_pl - ln_exp)
    pointwise = pointwise.withColumn("l_mean", F.sum(F.col("c") * F.col("l")).over(week) / F.col("n"))
    sums = pointwise.groupBy("period").agg(
        F.first("n").alias("n"),
        F.sum(F.col("c") * F.col("l")).alias("R"),
        F.sum(F.col("c") * F.pow(F.col("l") - F.col("l_mean"), 2)).alias("ss"),
    )
    sigma = F.sqrt(F.col("ss") / F.col("n"))
    stats = sums.where(F.col("ss") > 0).select(
        "period",
        (F.col("R") / (sigma * F.sqrt("n"))).alias("r"),
        (F.abs("R") / (sigma * F.sqrt(F.col("n") * 2.0))).alias("z"),
    )
    stats = stats.select("period", "r", erfc(F.col("z")).alias("p"))
    return fit.select("period").join(stats, "period", "left")


# ---------------------------------------------------------------- numerical fits of one week's tail


def _scaled_zeta(s: float, q: float, terms: int = 20) -> float:
    """Hurwitz zeta times ``q^s``, which doesn't underflow."""
    head = float(np.power(1 + np.arange(terms) / q, -s).sum())
    m = q + terms
    return head + (m / q) ** -s * (m / (s - 1) + 0.5 + s / (12 * m) - s * (s + 1) * (s + 2) / (720 * m**3))


def _log_upper_normal(z: np.ndarray) -> np.ndarray:
    """log P(Z > z) for a standard normal, without underflow far in the tail.

    Uses the Chebyshev fit ``erfc(x) = t * exp(poly(x))`` (fractional error below 1.2e-7), whose logarithm
    ``log t + poly`` stays finite for any ``x``.
    """
    x = np.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.5 * x)
    poly = -x * x - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (-0.18628806 + t * (
        0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223 + t * 0.17087277))))))))
    log_erfc = np.log(t) + poly
    return np.where(z >= 0, math.log(0.5) + log_erfc, np.log1p(-0.5 * np.exp(log_erfc)))


def _polish(loglik, start: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, float]:
    """Nelder-Mead ascent from ``start`` inside the box ``[lo, hi]`` (outside counts as -inf).

    Runs until the simplex has shrunk to a point or its values agree; raises if it never does.
    """

    def f(p: np.ndarray) -> float:
        if np.any(p < lo) or np.any(p > hi):
            return np.inf
        v = float(loglik(p[None, :])[0])
        return -v if np.isfinite(v) else np.inf

    dim = len(start)
    simplex = [start.astype("float64")]
    for i in range(dim):
        step = np.zeros(dim)
        step[i] = 0.05 * (hi[i] - lo[i])
        vertex = start + step
        if np.any(vertex > hi):
            vertex = start - step
        simplex.append(vertex)
    values = [f(p) for p in simplex]
    for _ in range(SEARCH_STEPS):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        spread = np.ptp(np.array(simplex), axis=0) / (hi - lo)
        if spread.max() < 1e-10 or values[-1] - values[0] <= 1e-14 * abs(values[0]):
            break
        centre = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        reflected = centre + (centre - worst)
        fr = f(reflected)
        if fr < values[0]:
            expanded = centre + 2.0 * (centre - worst)
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            contracted = centre + 0.5 * (worst - centre)
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (p - best) for p in simplex[1:]]
                values = [values[0]] + [f(p) for p in simplex[1:]]
    else:
        raise ArithmeticError(f"the search for the likeliest parameters did not settle in {SEARCH_STEPS} steps")
    k = int(np.argmin(values))
    return simplex[k], -values[k]


def _refine(loglik, lo: np.ndarray, hi: np.ndarray, points: int = 11, levels: int = 5) -> tuple[np.ndarray, float]:
    """Deterministic bounded search: a grid that shrinks around its best point, then a simplex polish."""
    best, best_ll = None, -np.inf
    box_lo, box_hi = lo.astype("float64"), hi.astype("float64")
    for _ in range(levels):
        axes = [np.linspace(box_lo[i], box_hi[i], points) for i in range(len(lo))]
        grid = np.stack([g.ravel() for g in np.meshgrid(*axes, indexing="ij")], axis=1)
        ll = loglik(grid)
        ll = np.where(np.isfinite(ll), ll, -np.inf)
        k = int(np.argmax(ll))
        if ll[k] > best_ll:
            best, best_ll = grid[k], float(ll[k])
        step = (box_hi - box_lo) / (points - 1)
        box_lo, box_hi = np.maximum(box_lo, best - 2 * step), np.minimum(box_hi, best + 2 * step)
    polished, polished_ll = _polish(loglik, best, lo.astype("float64"), hi.astype("float64"))
    if polished_ll > best_ll:
        return polished, polished_ll
    return best, best_ll


def _likeliest(loglik, lo: list[float], hi: list[float], limits: tuple[float, ...] = ()) -> tuple[np.ndarray, float]:
    """:func:`_refine` in a box that widens for as long as the likeliest parameters lie at its edge.

    ``limits`` are lower edges that mean something and stay. Some tails only approach their supremum as parameters grow
    without end; there the search stops once a box twice as wide gains less than ``LEAST_GAIN``. Raises if neither
    happens.
    """
    lo, hi = np.array(lo, "float64"), np.array(hi, "float64")
    firm = np.array([edge in limits for edge in lo])
    best, best_ll = _refine(loglik, lo, hi)
    for _ in range(WIDENINGS):
        width = hi - lo
        low, high = (best - lo < 1e-3 * width) & ~firm, hi - best < 1e-3 * width
        if not (low | high).any():
            return best, best_ll
        lo, hi = np.where(low, lo - width, lo), np.where(high, hi + width, hi)
        # The old optimum leads along a narrow ridge that a coarse grid can miss.
        found = max((_refine(loglik, lo, hi), _polish(loglik, best, lo, hi)), key=lambda f: f[1])
        gain = found[1] - best_ll
        if gain > 0:
            best, best_ll = found
        if gain < LEAST_GAIN:
            return best, best_ll
    raise ArithmeticError(f"the likeliest parameters still lie at the edge after {WIDENINGS} wider searches")


def _truncated_loglik(x: np.ndarray, c: np.ndarray, xmin: float, params: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``p(x) ~ x^-alpha e^(-lambda x)`` on ``x >= xmin`` for rows ``(alpha, log10 lambda)``.

    The normalising sum takes ``HEAD_TERMS`` terms exactly and the rest as the integral from the midpoint
    ``xmin + HEAD_TERMS - 1/2`` on, by the trapezoid rule on a log grid (the integrand is smooth there).
    """
    alpha, lam = params[:, 0], np.power(10.0, params[:, 1])
    span = np.arange(xmin, xmin + HEAD_TERMS)
    # All terms are taken relative to the one at xmin, so that steep tails don't underflow.
    head = np.exp(-alpha[:, None] * np.log(span / xmin)[None, :] - lam[:, None] * (span - xmin)[None, :]).sum(axis=1)
    start = math.log(xmin + HEAD_TERMS - 0.5)
    t = np.linspace(start, start + 40.0, 241)
    f = np.exp(t[None, :] - alpha[:, None] * (t - math.log(xmin))[None, :] - lam[:, None] * (np.exp(t) - xmin)[None, :])
    tail = ((f[:, 1:] + f[:, :-1]) * 0.5 * (t[1] - t[0])).sum(axis=1)
    z = head + tail
    return -alpha * (c * np.log(x / xmin)).sum() - lam * (c * (x - xmin)).sum() - c.sum() * np.log(z)


def _lognormal_logpmf(x: np.ndarray, xmin: float, mu: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Log mass of a lognormal discretised to ``[x - 1/2, x + 1/2)`` and renormalised above ``xmin - 1/2``.

    Rows are parameter pairs, columns the values ``x``. Masses are differences of normal tail probabilities
    taken in log space, on the side of the distribution where they are small, so no term underflows.
    """
    za = (np.log(x - 0.5)[None, :] - mu[:, None]) / sigma[:, None]
    zb = (np.log(x + 0.5)[None, :] - mu[:, None]) / sigma[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        upper_a, upper_b = _log_upper_normal(za), _log_upper_normal(zb)
        upper = upper_a + np.log1p(-np.exp(upper_b - upper_a))
        lower_a, lower_b = _log_upper_normal(-za), _log_upper_normal(-zb)
        lower = lower_b + np.log1p(-np.exp(lower_a - lower_b))
        log_mass = np.where(zb <= 0, lower, upper)
    z_min = (math.log(xmin - 0.5) - mu) / sigma
    return log_mass - _log_upper_normal(z_min)[:, None]


def _power_law_logpmf(x: np.ndarray, alpha: float, xmin: float) -> np.ndarray:
    return -alpha * np.log(x / xmin) - math.log(_scaled_zeta(alpha, xmin))


def fit_truncated_tail(pdf: pd.DataFrame) -> pd.DataFrame:
    """One week's tail histogram -> raw log-likelihood ratio against a truncated power law (nested test)."""
    x, c = pdf["x"].to_numpy("float64"), pdf["c"].to_numpy("float64")
    alpha, xmin = float(pdf["alpha"].iloc[0]), float(pdf["xmin"].iloc[0])
    ll_pl = float((c * _power_law_logpmf(x, alpha, xmin)).sum())
    # Without a cut-off the likeliest exponent is that of the power law, so the box holds it.
    params, ll_tr = _likeliest(
        lambda g: _truncated_loglik(x, c, xmin, g), [1.0001, -10.0], [max(8.0, 1.5 * alpha), 1.0], limits=(1.0001, -10.0)
    )
    r = ll_pl - ll_tr
    p = math.erfc(math.sqrt(abs(r)))
    return pd.DataFrame(
        {"period": [pdf["period"].iloc[0]], "r": [r], "p": [p], "trunc_alpha": [params[0]], "trunc_lambda": [10 ** params[1]]}
    )


def fit_lognormal_tail(pdf: pd.DataFrame) -> pd.DataFrame:
    """One week's tail histogram -> raw log-likelihood ratio against a discretised lognormal, Vuong p."""
    x, c = pdf["x"].to_numpy("float64"), pdf["c"].to_numpy("float64")
    alpha, xmin = float(pdf["alpha"].iloc[0]), float(pdf["xmin"].iloc[0])
    n = c.sum()
    span = math.log(max(x.max(), 2.0))

    def loglik(g):
        return (c[None, :] * _lognormal_logpmf(x, xmin, g[:, 0], np.exp(g[:, 1]))).sum(axis=1)

    params, _ = _likeliest(loglik, [-10.0 - span, math.log(0.05)], [2.0 * span + 5.0, math.log(20.0)])
    mu, sigma = params[0], math.exp(params[1])
    ratio = _power_law_logpmf(x, alpha, xmin) - _lognormal_logpmf(x, xmin, np.array([mu]), np.array([sigma]))[0]
    r = float((c * ratio).sum())
    var = float((c * (ratio - r / n) ** 2).sum() / n)
    p = math.erfc(abs(r) / math.sqrt(2.0 * n * var)) if var > 0 else None
    return pd.DataFrame({"period": [pdf["period"].iloc[0]], "r": [r], "p": [p], "mu": [mu], "sigma": [sigma]})


def compare_truncated(hist: DataFrame, fit: DataFrame) -> DataFrame:
    """Per week: raw ``r = LL_powerlaw - LL_truncated`` and ``p = erfc(sqrt|r|)`` (chi-square, 1 d.f.)."""
    tail = tail_histogram(hist, fit).select("period", "x", "c", "alpha", "xmin")
    schema = "period int, r double, p double, trunc_alpha double, trunc_lambda double"
    return fit.select("period").join(tail.groupBy("period").applyInPandas(fit_truncated_tail, schema), "period", "left")


def compare_lognormal(hist: DataFrame, fit: DataFrame) -> DataFrame:
    """Per week: raw ``r = LL_powerlaw - LL_lognormal`` and Vuong ``p``."""
    tail = tail_histogram(hist, fit).select("period", "x", "c", "alpha", "xmin")
    schema = "period int, r double, p double, mu double, sigma double"
    return fit.select("period").join(tail.groupBy("period").applyInPandas(fit_lognormal_tail, schema), "period", "left")


def screen_power_law(fit: DataFrame, exponential: DataFrame, p: float = 0.1) -> DataFrame:
    """Weeks whose exponential comparison is *not* significant (``p > 0.1``) and not against the power law
    (``r >= 0``). This is a screen, not a goodness-of-fit test."""
    joined = fit.join(exponential, "period")
    return joined.where((F.col("p") > p) & (F.col("r") >= 0)).select(
        "period", "alpha", F.col("r").alias("exponential_r"), F.col("p").alias("exponential_p")
    )


def alpha_summary(fits: DataFrame) -> DataFrame:
    """Per chain: min, 0.1 and 0.3 quantiles, median and max of weekly exponents (exact, interpolated)."""
    q = F.percentile(F.col("alpha"), F.array(F.lit(0.1), F.lit(0.3), F.lit(0.5)))
    return (
        fits.where(F.col("alpha").isNotNull())
        .groupBy("chain")
        .agg(F.min("alpha").alias("min_alpha"), q.alias("q"), F.max("alpha").alias("max_alpha"))
        .select("chain", "min_alpha", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p30"), F.col("q")[2].alias("median"), "max_alpha")
    )
