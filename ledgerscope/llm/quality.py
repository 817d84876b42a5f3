"""Document quality learned from pairwise preferences.

A Bradley-Terry model gives every document a worth ``w . x`` over surface features of its text. It is learned
from preference pairs, a good document against a poor one, by logistic loss on the difference of their features.
The cut between keep and reject is a quantile of the worths of the labelled documents, and scores are scaled so
that the cut is always the same number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import words

#: The score at which a document is kept.
CUT = 0.3
#: Labelled rows used for fitting, at most; they are the first by a hash of their id.
MAX_LABELLED = 20_000

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_PROSE = b".,;:'\"()-?"
FEATURES = ("length", "symbols", "upper", "digits", "prose marks", "marked words", "word length", "long words",
            "repeated words", "top word", "repeated pairs", "repeated lines", "line length")


def text_features(text: str | None) -> list[float]:
    """Surface measures of a text, most of them shares between 0 and 1; all zero without words."""
    tokens = words(text)
    if not tokens:
        return [0.0] * len(FEATURES)
    n = len(tokens)
    joined = b"".join(tokens)
    size = len(joined)
    letters, upper, digits, prose = ((size - len(joined.translate(None, kind))) / size
                                     for kind in (_LETTERS, _UPPER, _DIGITS, _PROSE))
    counts = Counter(tokens)
    lines = [x for x in text.split("\n") if x.strip()]
    marked = sum(1 for w in tokens if w[-1] in b"#*$%&|<>!~^=+_@{}[]\\/")
    pairs = len(set(zip(tokens, tokens[1:], strict=False)))
    return [
        math.log1p(n) / 10, max(0.0, 1 - letters - digits - prose), upper, digits, prose, marked / n,
        min(size / n, 40) / 40, sum(1 for w in tokens if len(w) > 24) / n, 1 - len(counts) / n if n > 1 else 0.0,
        counts.most_common(1)[0][1] / n if n > 4 else 0.0, 1 - pairs / (n - 1) if n > 1 else 0.0,
        1 - len(set(lines)) / len(lines) if lines else 0.0, min(n / max(1, len(lines)), 200) / 200,
    ]


def _curve(x: np.ndarray) -> np.ndarray:
    """Features with a saturating copy of each, so that a small share of junk already counts."""
    return np.hstack([x, x / (x + 0.1)])


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the worth at the chosen quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    quantile: float

    def worth(self, features: np.ndarray) -> np.ndarray:
        return (_curve(features) - self.mean) / self.scale @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, increasing in worth, and ``CUT`` at the cut."""
        z = np.clip(self.worth(features) - self.cut + math.log(CUT / (1 - CUT)), -40, 40)
        return 1 / (1 + np.exp(-z))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = 60_000, ridge: float = 1e-3,
                    seed: int = 7) -> QualityModel:
    """Fit the Bradley-Terry weights to random pairs of a good and a poor row.

    The cut is the quantile of the rows' worths that parts good from poor with the fewest errors. Without both
    kinds of rows there is nothing to prefer: all worths are equal and above the cut.
    """
    width = 2 * len(FEATURES)
    if not len(good) or good.all() or not good.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0, 0.0)
    x = _curve(features)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - mean) / scale
    rng = np.random.default_rng(seed)
    d = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    w = np.zeros(width)
    for _ in range(50):  # Newton steps on the convex pairwise loss
        p = 1 / (1 + np.exp(np.clip(d @ w, -40, 40)))  # the chance that the poor row wins
        step = np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d / pairs + ridge * np.eye(width),
                               d.T @ p / pairs - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    order = np.argsort(z @ w, kind="stable")
    worth, sorted_good = (z @ w)[order], good[order]
    errors = np.concatenate([[0], np.cumsum(sorted_good)]) + np.concatenate([np.cumsum(~sorted_good[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    k = int(best[len(best) // 2])
    edges = np.concatenate([[worth[0] - 1], worth, [worth[-1] + 1]])
    return QualityModel(mean, scale, w, float((edges[k] + edges[k + 1]) / 2), k / len(good))


def features(text: Column) -> Column:
    """:func:`text_features` as an array column."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_features(t) for t in batch], dtype=object)

    return F.pandas_udf(compute, "array<double>")(text)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs`` (``doc_id``, ``text``).

    At most ``max_labelled`` labelled ids are used, the first by a hash of the id, so that the fit on the driver
    and the broadcast of ids are bounded at any volume. Null labels, ids without a text row and ids with
    contradicting labels are left out.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).select("doc_id", "quality")
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", F.xxhash64("text").alias("key"), features(F.col("text")).alias("x"))
        .groupBy("doc_id").agg(F.min_by(F.struct("quality", "x"), "key").alias("row")).select("doc_id", "row.*")
        .toPandas().sort_values("doc_id")
    )
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_preferences(x, rows["quality"].to_numpy() == 1)


def score(text: Column, model: QualityModel) -> Column:
    """The quality of a text between 0 and 1; at ``CUT`` or more it is worth keeping. Null counts as empty."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([text_features(t) for t in batch], float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(x))

    return F.pandas_udf(compute, "double")(text)
