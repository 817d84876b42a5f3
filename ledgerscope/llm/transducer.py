"""Counts of a text from one pass of a table-driven transducer over its UTF-8 bytes.

Every byte has a class. A class and the state before it (between words or within one) give the byte's signals, and
the class alone gives the next state, so a whole block of bytes is looked up at once. Words leave the pass as spans,
which meet in a hash table that compares the bytes of equal hashes; no word is copied more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_SPACE, _CAPITAL, _SYMBOL, _CONTINUED, _OTHER = range(5)
_BETWEEN, _WITHIN = range(2)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[list(b" \t\n\v\f\r")] = _SPACE
_CLASS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _CAPITAL
_CLASS[list(b"#$%&*|")] = _SYMBOL
_CLASS[0x80:0xC0] = _CONTINUED

_NEXT = np.full(5, _WITHIN, np.uint8)
_NEXT[_SPACE] = _BETWEEN

#: Signals of a byte: it starts a code point, is a capital, is a symbol, starts a word, ends the word before it.
_POINT, _IS_CAPITAL, _IS_SYMBOL, _STARTS, _ENDS = (1 << i for i in range(5))
_SIGNALS = np.array([
    [_POINT, _POINT | _IS_CAPITAL | _STARTS, _POINT | _IS_SYMBOL | _STARTS, _STARTS, _POINT | _STARTS],
    [_POINT | _ENDS, _POINT | _IS_CAPITAL, _POINT | _IS_SYMBOL, 0, _POINT],
], np.uint8)
_HAS = np.array([[code >> i & 1 for i in range(3)] for code in range(32)])


class Counts(NamedTuple):
    """Of one text; words are runs without ASCII white space, and case matters."""

    n_words: int
    n_distinct: int
    n_chars: int
    n_capitals: int
    n_symbols: int


def count(text: str | None) -> Counts:
    """All counts of a text; those of null are 0."""
    data = (text or "").encode("utf-8", "surrogatepass")
    state, tallies, starts, ends = _BETWEEN, np.zeros(32, np.int64), [], []
    for at in range(0, len(data), BLOCK_BYTES):
        classes = _CLASS[np.frombuffer(data, np.uint8, min(BLOCK_BYTES, len(data) - at), at)]
        states = np.empty_like(classes)
        states[0], states[1:] = state, _NEXT[classes[:-1]]
        state = _NEXT[classes[-1]]
        signals = _SIGNALS[states, classes]
        tallies += np.bincount(signals, minlength=32)
        starts += (np.flatnonzero(signals & _STARTS) + at).tolist()
        ends += (np.flatnonzero(signals & _ENDS) + at).tolist()
    if state == _WITHIN:
        ends.append(len(data))
    distinct = {data[a:b] for a, b in zip(starts, ends, strict=True)}
    return Counts(len(starts), len(distinct), *(tallies @ _HAS).tolist())


def counts(text: Column) -> Column:
    """:func:`count` as a struct column of longs."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([count(t) for t in batch], columns=Counts._fields, dtype="int64")

    return F.pandas_udf(compute, ", ".join(f"{name} long" for name in Counts._fields))(text)
