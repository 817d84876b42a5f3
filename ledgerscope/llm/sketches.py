"""Document fingerprints as threshold-scaled sketches.

Of all hashes of a text's word shingles, a sketch keeps every one below a fixed fraction of the hash range. What two
texts share is then kept or left out in both alike, so the kept part of the smaller text that the larger one holds
too estimates how much of it is contained there, however unequal they are. Sketches of parts merge into the sketch of
the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WordCache, portions, words

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 4
_BITS = 31  # of a hash, so that it fits in an int
_LIMIT = (1 << _BITS) // SCALE
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses nothing
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _hash_words(fresh: list[bytes]) -> list[bytes]:
    return [xxhash.xxh64_intdigest(w).to_bytes(8, "little") for w in fresh]


def _shingle_hashes(of_words: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hashes of all runs of ``shingle_words`` words, or of the whole sequence if it is shorter."""
    n = min(shingle_words, len(of_words))
    hashes = np.zeros(len(of_words) - n + 1, np.uint64)
    for i in range(n):
        hashes = hashes * _STEP + of_words[i : i + len(hashes)]
    for shift, factor in zip((30, 27), _MIX, strict=True):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * factor
    return (hashes ^ hashes >> np.uint64(31)) >> np.uint64(64 - _BITS)


def text_sketches(texts: list[str | None], cache: WordCache, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted sketch of each text. One without words has none; otherwise the smallest hash stays in any case."""
    sketches = []
    for packed in cache.join_all([words(t) for t in texts]):
        if packed:
            hashes = np.unique(_shingle_hashes(np.frombuffer(packed, "<u8"), shingle_words))
            hashes = hashes[: max(1, int(np.searchsorted(hashes, np.uint64(_LIMIT))))]
        else:
            hashes = np.empty(0, np.uint64)
        sketches.append(hashes.astype(np.int32))
    return sketches


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text as a sorted array of ints; empty for null and for texts without words."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = WordCache(_hash_words)
        for batch in batches:
            yield pd.Series([s for run in portions(batch) for s in text_sketches(run, cache, shingle_words)], dtype=object)

    return F.pandas_udf(compute, "array<int>")(text)


def merged(a: Column, b: Column) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < _LIMIT)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the larger one holds too, from 0 to 1.

    Two texts without words contain each other; otherwise, one without words shares nothing. Texts so short that none of
    their hashes lies below the limit are alike only if they share the smallest one.
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(sketch_: Column) -> Column:
    """A sketch as one string, 8 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch_, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")
