"""Quality rules from tokeniser fertility.

A public vocabulary was made for ordinary text, so ordinary text costs few tokens. Three measures of a document's
tokens tell when it isn't: characters per token fall with noise and broken encodings, the share of byte-fallback
tokens rises with symbols outside the vocabulary, and the entropy of the token distribution falls with
repetition. Rejection bands, blended from each language and its script, turn them into a verdict; plain counts of
words, symbols and repetition are reported beside it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import settled
from .text import WordCache, portions, words

LEAST_WORDS = 50
MOST_REPEATED = 0.5
_SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURES = "n_tokens long, chars_per_token double, byte_share double, entropy double, script string"


@dataclass(frozen=True)
class Band:
    """What a kept document of a script has at least or at most, whatever its corpus looks like."""

    least_chars_per_token: float
    most_byte_share: float


#: By script. The more documents a script and a language have, the more their own corpus narrows the band.
BANDS = {
    "latin": Band(1.2, 0.10), "greek": Band(0.7, 0.30), "cyrillic": Band(1.0, 0.15), "semitic": Band(0.5, 0.40),
    "indic": Band(0.3, 0.85), "cjk": Band(0.3, 0.75), "other": Band(0.25, 1.0),
}
LEAST_ENTROPY = 0.5
#: How many standard deviations below the median of its language a document's characters per token may lie, and how
#: narrow that may get as a part of the median.
DEVIATIONS, LEAST_WIDTH = 4.0, 0.06
#: As how many documents of a language its script counts, and as how many of a script its entry in ``BANDS``.
PRIOR_DOCUMENTS = 10

_SCRIPT_ENDS = {  # the code point after each run of one script, from U+0080 on
    0xC0: "other", 0x250: "latin", 0x370: "other", 0x400: "greek", 0x530: "cyrillic", 0x590: "other",
    0x780: "semitic", 0x900: "other", 0xE00: "indic", 0x1E00: "other", 0x1F00: "latin", 0x2000: "greek",
    0x3040: "other", 0xA000: "cjk", 0xAC00: "other", 0xD7B0: "cjk", 0x110000: "other",
}


def script_of(text: str) -> str:
    """The script that most letters of a text are in; ``other`` without letters."""
    raw = text.encode("utf-8", "replace")
    latin = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
    counts = {"other": 0, "latin": latin}
    if not text.isascii():
        points = np.frombuffer(raw.translate(None, bytes(range(128))).decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        runs = np.bincount(np.searchsorted(list(_SCRIPT_ENDS), points, side="right"), minlength=len(_SCRIPT_ENDS))
        for script, n in zip(_SCRIPT_ENDS.values(), runs.tolist(), strict=False):
            if script != "other":
                counts[script] = counts.get(script, 0) + n
    return max(counts, key=counts.get)


def base_counts(text: str | None, tokens: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in a 3-word window that the text has twice."""
    joined = b"".join(tokens)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
    lines = [x for x in (text or "").encode("utf-8", "replace").split(b"\n") if x.strip()]
    repeated = 0
    if len(tokens) > 3:
        h = np.fromiter(map(hash, tokens), np.int64, len(tokens)).astype(np.uint64)
        windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        order = np.argsort(windows)
        same = np.flatnonzero(np.diff(windows[order]) == 0)
        twice = np.zeros(len(tokens) + 2, bool)
        twice[2 + order[same]] = twice[2 + order[same + 1]] = True
        repeated = int((twice[2:] | twice[1:-1] | twice[:-2]).sum())
    return len(tokens), chars, symbols, len(lines) - len(set(lines)), repeated


class Fertility:
    """Token measures of texts under a SentencePiece vocabulary, given as the bytes of its ``.model`` file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        # No piece joins two words, so a text has the tokens of its words.
        self.cache = WordCache(self._encode)

    def _encode(self, fresh: list[bytes]) -> list[bytes]:
        ids = self.model.encode([w.decode("utf-8", "replace") for w in fresh], num_threads=1) if fresh else []
        ends = (4 * np.cumsum([len(i) for i in ids], dtype=np.int64)).tolist()
        packed = np.fromiter(itertools.chain.from_iterable(ids), "<i4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def measures(self, texts: list[list[bytes]], chars: list[int]) -> list[tuple[int, float, float, float]]:
        """Tokens, characters per token, share of byte tokens, and entropy as a part of the most possible."""
        out = []
        for packed, n_chars in zip(self.cache.join_all(texts), chars, strict=True):
            ids = np.frombuffer(packed, "<i4")
            if not len(ids):
                out.append((0, 0.0, 0.0, 0.0))
                continue
            counts = np.unique(ids, return_counts=True)[1]
            p = counts / len(ids)
            # Ordinary text of n tokens has about n ** 0.75 different ones, in uneven shares.
            most = 0.75 * math.log(len(ids)) if len(ids) > 1 else 1.0
            entropy = 1.0 if len(ids) == 1 else float(-(p * np.log(p)).sum() / most)
            out.append((len(ids), n_chars / len(ids), float(self.is_byte[ids].mean()), entropy))
        return out


def measure(text: Column, model: bytes) -> Column:
    """A struct of all counts and measures of whole texts; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    fields = f"{COUNTS}, {MEASURES}"
    names = [x.split()[0] for x in fields.split(", ")]

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fertility = Fertility(shared.value)
        for batch in batches:
            rows = []
            for texts in portions(batch):
                split = [words(t) for t in texts]
                counts = [base_counts(t, w) for t, w in zip(texts, split, strict=True)]
                measured = fertility.measures(split, [c[1] for c in counts])
                rows += [(*c, *m, script_of(t or "")) for t, c, m in zip(texts, counts, measured, strict=True)]
            yield pd.DataFrame(rows, columns=names)

    return F.pandas_udf(compute, fields)(text)


def least_chars_per_token(measured: DataFrame) -> DataFrame:
    """``group`` and ``least``: the fewest characters per token that each language allows.

    ``measured`` has ``group`` (the language), ``script``, ``text_key`` (a hash of the text) and ``chars_per_token`` of
    ordinary documents. A few documents say little about their language, so its limit is blended with that of all
    languages in its script, and that one with the fixed limit of the script, each weighted by its documents. Copies
    count once, so that a text that is copied often can't narrow the band.
    """
    def limit(median: Column, deviation: Column) -> Column:
        return median - F.greatest(DEVIATIONS * deviation, LEAST_WIDTH * median)

    def blend(own: Column, n: str, prior: Column) -> Column:
        return (F.col(n) * own + PRIOR_DOCUMENTS * prior) / (F.col(n) + PRIOR_DOCUMENTS)

    languages = settled(
        measured.groupBy("group", "text_key").agg(F.min("script").alias("script"), F.min("chars_per_token").alias("chars_per_token"))
        .groupBy("group").agg(F.percentile_approx("chars_per_token", [0.25, 0.5], 10_000).alias("q"), F.count("*").alias("n"),
                              F.mode("script", deterministic=True).alias("script"))
        # The deviation is that of a normal distribution, from its lower quartile.
        .select("group", "script", "n", F.col("q")[1].alias("median"), ((F.col("q")[1] - F.col("q")[0]) / 0.6745).alias("deviation"))
    )
    # Languages of one script differ in their medians, which counts as deviation there.
    variance = F.sum(F.col("n") * (F.col("deviation") ** 2 + F.col("median") ** 2)) / F.sum("n") - F.col("mean") ** 2
    means = languages.groupBy("script").agg((F.sum(F.col("n") * F.col("median")) / F.sum("n")).alias("mean"))
    scripts = (
        languages.join(means, "script").groupBy("script", "mean")
        .agg(F.sum("n").alias("n_script"), F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spread"))
        .select("script", blend(limit(F.col("mean"), F.col("spread")), "n_script", _by_script("least_chars_per_token")).alias("usual"))
    )
    return languages.join(scripts, "script").select(
        "group", blend(limit(F.col("median"), F.col("deviation")), "n", F.col("usual")).alias("least"))


def _by_script(name: str) -> Column:
    """A field of the fixed band of ``script``."""
    return F.create_map(*[x for script, band in BANDS.items() for x in (F.lit(script), F.lit(getattr(band, name)))])[F.col("script")]


def judge(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, all counts and measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. A document fails the base rules with under ``LEAST_WORDS``
    words or with over ``MOST_REPEATED`` of its words in repeated 3-word windows; null and empty texts do. It is
    kept if it also lies in the band of its script and of its language (see :func:`least_chars_per_token`). Documents
    without a language count as one language for each script. Repeated rows are judged alike; no rows give no result.
    """
    measured = settled(docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"), measure(F.col("text"), model).alias("m"))
                       .select("doc_id", "text_key", "m.*", F.coalesce("lang", "m.script").alias("group")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    inside = (
        (F.col("chars_per_token") >= F.greatest("least", _by_script("least_chars_per_token")))
        & (F.col("byte_share") <= _by_script("most_byte_share")) & (F.col("entropy") >= LEAST_ENTROPY)
    )
    return (
        measured.join(settled(least_chars_per_token(measured.where(~failed))), "group", "left")
        .withColumn("base_failed", failed).withColumn("kept", ~failed & inside).drop("group", "least", "text_key")
    )
