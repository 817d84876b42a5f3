"""Toxicity from subword-bag embeddings averaged into a linear softmax.

A word is the average of the embeddings of its character n-grams, so misspelt and inflected words share most of their
vector with the words seen in training; a linear softmax turns the average into a chance of being toxic. Embeddings
and softmax are trained together in NumPy.

Labels belong to whole documents while a few words make one toxic, so a document is as toxic as its worst few words, in
training as in scoring, and long texts don't dilute an insult.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import words

#: The score at which a document counts as toxic.
CUT = 0.7
#: How many of its worst words, each counted once, a document is judged by.
WORST_WORDS = 3
#: Labelled documents used for fitting, at most, half of them toxic.
MAX_LABELLED = 3_000

BUCKETS = 1 << 18
GRAM_BYTES = (4, 5, 6)
_LEAST_DOCUMENTS = 4  # n-grams in fewer labelled documents say nothing
_LEAST_GRAMS = 10  # what a very short word is averaged over
_PICKED_WORDS = 8  # words of a document that a round trains on
_FALSE_ALARM = 10.0  # what the share of clean documents above the cut weighs against that of toxic ones below it
_SPACE = 32
_MARKS = bytes(33 if i < 48 or 58 <= i < 65 or 91 <= i < 97 or 123 <= i < 128 else i for i in range(256))
_MARKS = _MARKS[:_SPACE] + b" " + _MARKS[_SPACE + 1 :]
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D, 0xFD7046C5], np.uint32)


@dataclass
class Subwords:
    """N-gram buckets of a text's different words: for each n-gram length, the bucket and whether one is at that byte.

    An n-gram lies in one word; its first and last byte may be the word's border.
    """

    buckets: list[np.ndarray]
    valid: list[np.ndarray]
    borders: np.ndarray  # the space before each word, and the one after the last

    @classmethod
    def of(cls, text: str | None) -> Subwords:
        tokens = list(dict.fromkeys(words(text)))
        plain = b" ".join(tokens).decode("utf-8", "replace").lower().encode("utf-8", "replace")
        raw = np.frombuffer(b" " + plain.translate(_MARKS) + b" " * max(GRAM_BYTES), np.uint8)
        inside = raw > _SPACE + 1
        letters = np.where(inside, raw, _SPACE).astype(np.uint32)
        size = len(raw) - max(GRAM_BYTES)
        borders = np.flatnonzero(raw[: size + 1] == _SPACE)
        buckets, valid = [], []
        hashed = letters[:size] * _PRIMES[0] + letters[1 : size + 1] * _PRIMES[1]
        fits = inside[1 : size + 1]
        for n in range(3, max(GRAM_BYTES) + 1):
            hashed = hashed + letters[n - 1 : size + n - 1] * _PRIMES[n - 1]
            if n in GRAM_BYTES:
                buckets.append((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(14))
                valid.append(fits)
            fits = fits & inside[n - 1 : size + n - 1]
        return cls(buckets, valid, borders)

    def odds(self, table: np.ndarray) -> np.ndarray:
        """The average of ``table`` over each word's n-grams."""
        size = len(self.valid[0])
        total, count = np.zeros(size + 1), np.zeros(size + 1, np.int64)
        for b, ok in zip(self.buckets, self.valid, strict=True):
            total[1:] += table[b] * ok
            count[1:] += ok
        total, count = np.cumsum(total), np.cumsum(count)
        ends = np.minimum(self.borders, size)
        return np.diff(total[ends]) / np.maximum(np.diff(count[ends]), _LEAST_GRAMS)

    def grams(self, word: int | None = None) -> np.ndarray:
        """The buckets in one word, or in the whole text."""
        part = slice(None) if word is None else slice(*self.borders[word : word + 2])
        return np.concatenate([b[part][ok[part]] for b, ok in zip(self.buckets, self.valid, strict=True)])


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram bucket adds to the log-odds of its word, and the log-odds at the cut.

    The softmax is linear in the average, so embeddings times softmax weights give one number for each bucket.
    """

    table: np.ndarray
    bias: float
    cut: float

    def worst(self, text: str | None) -> float:
        """Mean log-odds of the most toxic words; a word that a short text lacks says nothing."""
        return float(np.sort(Subwords.of(text).odds(self.table))[-WORST_WORDS:].sum()) / WORST_WORDS + self.bias

    def score(self, worst: np.ndarray) -> np.ndarray:
        """Between 0 and 1, increasing in the log-odds, and ``CUT`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(worst - self.cut + math.log(CUT / (1 - CUT)), -40, 40)))


class _Bags:
    """Averages of embeddings over bags of buckets, and the gradient back to the embeddings."""

    def __init__(self, bags: list[np.ndarray], common: np.ndarray):
        self.common = common[:, None]
        sizes = np.fromiter(map(len, bags), np.int64, len(bags))
        self.buckets = np.concatenate(bags).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.divisor = np.maximum(sizes, _LEAST_GRAMS).astype(np.float32)[:, None]
        order = np.argsort(self.buckets, kind="stable")
        self.rows = np.repeat(np.arange(len(bags), dtype=np.int32), sizes)[order]
        self.used, self.firsts = np.unique(self.buckets[order], return_index=True)

    def average(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[self.buckets], self.starts, axis=0) / self.divisor

    def gradient(self, of_average: np.ndarray) -> np.ndarray:
        out = np.zeros((BUCKETS, of_average.shape[1]), np.float32)
        out[self.used] = np.add.reduceat((of_average / self.divisor)[self.rows], self.firsts, axis=0)
        return out * self.common


def _train(bags: _Bags, toxic: np.ndarray, dims: int, steps: int, rate: float, decay: float,
           seed: int) -> tuple[np.ndarray, float]:
    """Embeddings and softmax by Adam on the log loss, both labels weighing the same.

    The softmax's bias stays on the clean side, so that a text without evidence is clean.
    """
    rng = np.random.default_rng(seed)
    softmax = np.stack([-np.ones(dims), np.ones(dims)], axis=1) + rng.normal(0, 0.1, (dims, 2))
    params = [np.zeros((BUCKETS, dims), np.float32), softmax.astype(np.float32)]
    bias = np.array([1, -1], np.float32)
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for step in range(1, steps + 1):
        table, softmax = params
        average = bags.average(table)
        logits = average @ softmax + bias
        p = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
        error = (weight * (p - toxic)).astype(np.float32)
        error = np.stack([-error, error], axis=1)
        for i, g in enumerate([bags.gradient(error @ softmax.T) + decay * table, average.T @ error]):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.02 * (g * g - second[i])
            params[i] = params[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.98**step)) + 1e-7)
    table, softmax = params
    return table @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def fit_texts(texts: list[str | None], toxic: np.ndarray, dims: int = 4, steps: int = 30, rounds: int = 2,
              rate: float = 0.1, decay: float = 3e-5, seed: int = 7) -> ToxicityModel:
    """Train on whole documents. The first guess at the worst words comes from how often toxic and clean
    documents hold an n-gram; each round trains on the worst words so far and then picks anew.

    Without both kinds of documents nothing is learned, and every score is low.
    """
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 10.0)
    held = np.ones((2, BUCKETS))
    for text, t in zip(texts, toxic, strict=True):
        held[int(t), np.unique(Subwords.of(text).grams())] += 1
    common = held.sum(axis=0) >= _LEAST_DOCUMENTS + 2
    table, bias = np.log(held[1] / (toxic.sum() + 2)) - np.log(held[0] / ((~toxic).sum() + 2)), 0.0
    table *= common
    chosen: list[dict[int, np.ndarray]] = [{} for _ in texts]  # clean documents keep earlier picks as well
    for round_ in range(rounds):
        for own, text, t in zip(chosen, texts, toxic, strict=True):
            subwords = Subwords.of(text)
            if t:
                own.clear()
            for word in np.argsort(-subwords.odds(table), kind="stable")[:_PICKED_WORDS]:
                own[int(word)] = subwords.grams(int(word))
        bags = [(bag, t) for own, t in zip(chosen, toxic, strict=True) for bag in own.values() if len(bag)]
        if len({t for _, t in bags}) < 2:
            break
        table, bias = _train(_Bags([b for b, _ in bags], common), np.array([t for _, t in bags]), dims, steps, rate,
                             decay, seed + round_)
    model = ToxicityModel(table.astype(np.float32), bias, 0.0)
    return ToxicityModel(model.table, bias, max(bias + 0.5, _cut(np.array([model.worst(t) for t in texts]), toxic)))


def _cut(worst: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that parts toxic from clean documents with the least cost of errors."""
    order = np.argsort(worst, kind="stable")
    w, t = worst[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(t)]) / t.sum()
    false = np.concatenate([np.cumsum(~t[::-1])[::-1], [0]]) / (~t).sum()
    k = int(np.argmin(missed + _FALSE_ALARM * false))
    edges = np.concatenate([[w[0] - 1], w, [w[-1] + 1]])
    return float((edges[k] + edges[k + 1]) / 2)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs`` (``doc_id``, ``text``).

    At most ``max_labelled`` ids take part, half of each label, the first by a hash of the id, which bounds what the
    driver receives at any volume. Only the different words of a text matter, so only they leave the executors. Null
    labels, ids without a text row and ids with contradicting labels are left out. Repeated rows count once; without
    labels nothing is learned, and every score is low.
    """
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
        .select("doc_id", "toxic")
    )
    different = F.array_join(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+")), " ")
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = by_hash.where("toxic = 1").limit(max_labelled // 2).union(by_hash.where("toxic = 0").limit(max_labelled // 2))
    rows = (
        docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", different.alias("text"))
        .distinct().toPandas().sort_values(["doc_id", "text"])
    )
    return fit_texts(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score(text: Column, model: ToxicityModel) -> Column:
    """How toxic a text is, between 0 and 1; at ``CUT`` or more it counts as toxic. Null counts as empty."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array([model.worst(t) for t in batch], float)))

    return F.pandas_udf(compute, "double")(text)
