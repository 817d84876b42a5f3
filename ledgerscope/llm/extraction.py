"""Main text of web pages from boosted trees over DOM nodes.

Gradient-boosted trees give every node of a page the chance that it holds article text, from its names and those of
its ancestors, text density, link share, depth, siblings and place. Nodes don't decide alone: of all choices in which
nothing below a dropped node is kept, the page takes the most likely one.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .dom import Page, node_features
from .layouts import MARK, training_page

SEPARATOR = "\n\n"


def learn(pages: int = 700, seed: int = 5) -> Trees:
    """Fit the trees to made-up layouts. Deterministic; takes some seconds on the driver.

    What hangs below a dropped part is easy and plentiful; a sixth of it is enough.
    """
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = Page.read(training_page(rng))
        holds = [MARK in text for text in page.text]
        page.text = [text.replace(MARK, "") for text in page.text]
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parent[i]] |= holds[i]
        used = [i for i in range(1, len(holds)) if holds[page.parent[i]] or rng.random() < 1 / 6]
        rows.append(node_features(page)[used])
        labels += [holds[i] for i in used]
    return fit_trees(np.vstack(rows), np.array(labels, float))


def decode(parent: list[int], odds: list[float]) -> list[bool]:
    """Which nodes to keep: the most likely choice in which every kept node's parent is kept.

    ``odds`` are log-odds; parents come before their children, and the root is kept.
    """
    worth = odds[:]  # of keeping a node with the best choice below it, against dropping it all
    for i in range(len(parent) - 1, 0, -1):
        if worth[i] > 0:
            worth[parent[i]] += worth[i]
    keep = [True] * len(parent)
    for i in range(1, len(parent)):
        keep[i] = keep[parent[i]] and worth[i] > 0
    return keep


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """The article text of each page: its blocks in order, joined by an empty line; empty if there is none."""
    read = [Page.read(p) for p in pages]
    if not read:
        return []
    odds = trees.log_odds(np.vstack([node_features(p) for p in read])).tolist()
    texts, at = [], 0
    for page in read:
        keep = decode(page.parent, odds[at : at + len(page.parent)])
        at += len(page.parent)
        texts.append(SEPARATOR.join(t for t, k in zip(page.text, keep, strict=True) if k and t))
    return texts


def main_text(source: Column, trees: Trees, pages_at_once: int = 200) -> Column:
    """The article text of HTML pages as a column; null and empty pages give an empty text."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = batch.tolist()
            yield pd.Series([text for a in range(0, len(pages), pages_at_once)
                             for text in main_texts(pages[a : a + pages_at_once], trees)], dtype=object)

    return F.pandas_udf(compute, "string")(source)
