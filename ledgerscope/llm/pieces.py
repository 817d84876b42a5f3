"""SentencePiece encoding and decoding: unigram Viterbi search over a double-array trie.

A text becomes the sequence of vocabulary pieces with the highest sum of log scores. Characters that no piece
covers fall back to their UTF-8 bytes. White space is part of the pieces: a piece's marker U+2581 stands for a
space, and a text starts with one more, so decoding gives back exactly the text that was encoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import WordCache, portions

MARKER = "▁"
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 with spaces for markers (``None`` for control pieces), their log scores, and the ids of the
    256 byte pieces."""

    surfaces: list[bytes | None]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece ``.model`` file on the driver.

        Unigram models bring log scores. Files of merge ranks (0, -1, -2 ...) bring an order by frequency, from
        which Zipf's law gives log scores: a piece's frequency falls with its rank.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        surfaces = [None if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                    else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        scores = [model.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            scores = [-math.log(2 - s) for s in scores]
        return cls(surfaces, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie: state ``s`` goes by byte ``c`` to ``t = base[s] + c`` if
    ``check[t] == s``; ``value[t]`` is the key's number or -1. The root is state 0."""
    children: list[dict[int, int]] = [{}]
    values = [_NO_PIECE]
    for key, value in sorted(keys.items()):
        node = 0
        for c in key:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                values.append(_NO_PIECE)
            node = children[node][c]
        values[node] = value
    size = 3 * len(children) + 4096
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, _NO_PIECE, np.int32)
    taken = np.zeros(size, bool)
    taken[0] = True
    state_of, open_from, queue = {0: 0}, {}, [0]  # open_from: by number of children, where the last search ended
    for node in queue:
        if not (own := sorted(children[node])):
            continue
        start = max(open_from.get(len(own), 1), own[0] + 1)
        while True:  # the first place where all children find free cells
            fits = ~taken[start : start + 512]
            for c in own[1:]:
                fits &= ~taken[start + c - own[0] : start + c - own[0] + 512]
            if fits.any():
                break
            start += 512
        at = start + int(np.argmax(fits)) - own[0]
        open_from[len(own)] = start
        state = state_of[node]
        base[state] = at
        for c in own:
            taken[at + c] = True
            check[at + c], value[at + c] = state, values[children[node][c]]
            state_of[children[node][c]] = at + c
            queue.append(children[node][c])
    last = int(np.flatnonzero(taken)[-1]) + 257
    return base[:last], check[:last], value[:last]


class Tokenizer:
    """Encodes and decodes texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, arrays: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.vocabulary = vocabulary
        known = [(s, i) for i, s in enumerate(vocabulary.surfaces) if s]
        self.arrays = arrays or double_array(dict(reversed(known)))  # of equal pieces the first counts
        self.byte_score = min(vocabulary.scores) - 10.0
        # Where no piece joins two words or lines, the best pieces of a text are those of its parts.
        whole = any(re.search(rb"[^ ] |.\n|\n.", s, re.DOTALL) for s, _ in known)
        self.parts = None if whole else re.compile(rb"\n| *[^ \n]+| +")
        self._cache = WordCache(self._segment_packed)

    def segment(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the best pieces of all UTF-8 strings in a row, and how many each string has.

        Of equally good pieces, those count whose last one is longest.

        All strings are searched together: first the trie is walked from every character at once, then the best
        scores advance by one byte of all strings at a time.
        """
        base, check, value = self.arrays
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1  # each ends with a byte no piece has
        firsts = np.cumsum(sizes) - sizes
        raw = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64)
        ends = np.zeros(len(raw), bool)
        ends[firsts + sizes - 1] = True
        starts = np.flatnonzero(((raw & 0xC0) != 0x80) & ~ends)
        lead = raw[starts]
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)

        scores = np.array(self.vocabulary.scores)
        covered = np.zeros(len(raw), bool)
        found, at, state = [], starts, np.zeros(len(starts), np.int64)
        wide = np.zeros(len(raw), np.int64)
        wide[starts] = width
        for depth in range(1, int(sizes.max())):
            after = base[state] + raw[at + depth - 1]
            goes = (check[after] == state) & ~ends[at + depth - 1]
            at, state = at[goes], after[goes]
            if not len(at):
                break
            hit = value[state] >= 0
            found.append((at[hit], np.full(hit.sum(), depth), value[state[hit]], scores[value[state[hit]]]))
            covered[at[hit & (wide[at] == depth)]] = True
        bare = ~covered[starts]
        found.append((starts[bare], width[bare], np.full(bare.sum(), _NO_PIECE), width[bare] * self.byte_score))
        start, length, piece, gain = (np.concatenate(x) for x in zip(*found, strict=True))

        offset = start - np.repeat(firsts, sizes)[start]
        order = np.argsort(offset, kind="stable")
        start, end, piece, gain = start[order], (start + length)[order], piece[order], gain[order]
        best, back, via = np.full(len(raw), -np.inf), np.zeros(len(raw), np.int64), np.full(len(raw), _NO_PIECE)
        best[firsts] = 0.0
        steps = np.flatnonzero(np.diff(offset[order], prepend=-1, append=-1))
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            score = best[start[a:b]] + gain[a:b]
            better = np.flatnonzero(score > best[end[a:b]]) + a  # the ends of one step are all different
            best[end[better]], back[end[better]], via[end[better]] = score[better - a], start[better], piece[better]

        chosen = np.full(len(raw), _NO_PIECE, np.int32)
        byte_ids = np.array(self.vocabulary.byte_ids)
        at = firsts + sizes - 1
        at = at[at > firsts]
        low = np.repeat(firsts, sizes)
        while len(at):
            before = back[at]
            by_byte = via[at] == _NO_PIECE
            chosen[before[~by_byte]] = via[at[~by_byte]]
            for k in range(4):
                inside = before[by_byte] + k
                inside = inside[inside < at[by_byte]]
                chosen[inside] = byte_ids[raw[inside]]
            at = before[before > low[before]]
        used = chosen >= 0
        return chosen[used], np.add.reduceat(used, firsts, dtype=np.int64)

    def _segment_packed(self, parts: list[bytes]) -> list[bytes]:
        if not parts:
            return []
        ids, counts = self.segment(parts)
        packed, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of texts; an empty text has none, null stays null."""
        raw = [(" " + t).encode("utf-8", "replace") if t else b"" for t in texts]
        parts = [self.parts.findall(r) if self.parts else [r] for r in raw]
        ids = [np.frombuffer(x, "<i4") if r else np.empty(0, np.int32)
               for x, r in zip(self._cache.join_all(parts), raw, strict=True)]
        return [None if t is None else i for t, i in zip(texts, ids, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. Control pieces give nothing; broken UTF-8 gives replacement characters."""
        surface = [s or b"" for s in self.vocabulary.surfaces]
        for byte, i in enumerate(self.vocabulary.byte_ids):
            surface[i] = bytes([byte])
        self.decode = lambda ids: b"".join([surface[i] for i in ids]).decode("utf-8", "replace")[1:]
        return self.decode(ids)


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Piece ids as an array column; null stays null, an empty text has none."""
    shared = _broadcast(tokenizer)

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared()
        for texts in portions(t for batch in batches for t in batch):  # results needn't keep the batches
            yield pd.Series(own.encode(texts), dtype=object)

    return F.pandas_udf(compute, "array<int>")(text)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """The texts of piece ids; null stays null."""
    shared = _broadcast(tokenizer)

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared()
        for batch in batches:
            yield pd.Series([None if i is None else own.decode(i.tolist()) for i in batch], dtype=object)

    return F.pandas_udf(compute, "string")(ids)


def _broadcast(tokenizer: Tokenizer) -> Callable[[], Tokenizer]:
    """Sends the tables, a few MB, once to each executor; the result builds the tokenizer from them there."""
    vocabulary = tokenizer.vocabulary
    tables = SparkSession.active().sparkContext.broadcast(
        (vocabulary.surfaces, vocabulary.scores, vocabulary.byte_ids, tokenizer.arrays))
    return lambda: Tokenizer(Vocabulary(*tables.value[:3]), tables.value[3])
