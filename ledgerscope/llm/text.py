"""Small text helpers that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text, split at ASCII white space (space, tab to carriage return); null has none."""
    return text.encode("utf-8", "replace").split() if text else []


class WordCache:
    """Packed results of ``compute`` (bytes per word), remembered for up to ``limit`` bytes of words and results.

    Prose repeats most of its words, so per-word work runs once per distinct word of a task; when the cache is
    full it starts anew, which bounds memory and changes no result.
    """

    _ENTRY = 150  # bytes that an entry takes besides its contents

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], limit: int = 32_000_000):
        self.compute, self.limit, self.known, self.size = compute, limit, {}, 0

    def join_all(self, texts: list[list[bytes]]) -> list[bytes]:
        """For each text, given as words, the results of its words in order as one byte string."""
        if self.size > self.limit:
            self.known, self.size = {}, 0
        known = self.known
        fresh = list({w for tokens in texts for w in tokens if w not in known})
        results = self.compute(fresh)
        known.update(zip(fresh, results, strict=True))
        self.size += sum(map(len, fresh)) + sum(map(len, results)) + self._ENTRY * len(fresh)
        return [b"".join([known[w] for w in tokens]) for tokens in texts]


def portions(texts: Iterable[str | None], chars: int = 400_000) -> Iterator[list[str | None]]:
    """Runs of texts, in order, that end when they reach ``chars`` characters, to bound what is held at once."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run
