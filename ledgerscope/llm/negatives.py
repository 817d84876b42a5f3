"""Hard negatives by coordinate pruning, for scores that are inner products.

Vectors lie in buckets of similar length. Within a block of a bucket every coordinate has a sorted list. A search that
needs a least score needs a least cosine there, which leaves each coordinate of a match a range around the anchor's; the
ranges of the anchor's focus coordinates, its largest, cut down the candidates, and only those left are multiplied out.

A first look at a sample tells how good a match must be to count, so the search prunes from its start. What it finds is
exact: the sample only ever proves that enough better matches exist.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import settled

#: Rows in one block of vectors; smaller tables are cut finer, into some blocks for each core.
MOST_IN_BLOCK, LEAST_IN_BLOCK = 65_536, 1024
#: Rows of the sample, about.
SAMPLE = 4096
FOCUS = 4
#: Lengths in one bucket differ by this factor at most.
BUCKET_RATIO = 1.25
_ASKS_AT_ONCE = 128
_LONGEST = float(1 << 31)  # inner products of such vectors still fit in a long
_EXACT = float(1 << 53)
_FOUND = "anchor_id long, target long, vec_id long, score long"


class Block:
    """Integer vectors of one bucket with a sorted list for each coordinate of their unit vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.longest = float(lengths.max())
        self.exact = self.vectors.astype(float)  # products of floats are fast, and exact below 2 ** 53
        self.units = (self.exact / np.maximum(lengths, 1e-300)[:, None]).T.astype(np.float32)
        self.lists = np.argsort(self.units, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(self.units, self.lists, axis=1)

    def ranges(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Focus coordinates of an anchor and what a vector with at least the score ``least`` may have there; none if no
        vector of this length can have it."""
        length = float(np.linalg.norm(anchor))
        reach = length * self.longest
        if least > reach * (1 + 1e-9):
            return None
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
        angle = math.acos(max(-1.0, min(1.0, least / reach if reach else -1.0)))
        own = np.arccos(np.clip(unit[focus], -1, 1))
        slack = 1e-5  # for the rounding of units
        return focus, np.cos(np.minimum(np.pi, own + angle)) - slack, np.cos(np.maximum(0, own - angle)) + slack

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all vectors whose score with ``anchor`` may reach ``least``, as far as the focus coordinates tell."""
        ranges = self.ranges(anchor, least)
        if ranges is None:
            return np.empty(0, np.int64)
        focus, low, high = ranges
        spans = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, "right"))
                 for f, a, b in zip(focus, low, high, strict=True)]
        shortest = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        rows = self.lists[focus[shortest], slice(*spans[shortest])]
        for i, f in enumerate(focus):
            if i != shortest and spans[i][1] - spans[i][0] < len(self.ids):
                rows = rows[(self.units[f, rows] >= low[i]) & (self.units[f, rows] <= high[i])]
        return np.sort(rows)

    def scores(self, anchors: np.ndarray, least: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor, its candidates and their exact scores. Anchors that rule out little share one product."""
        found = [self.candidates(anchor, bound) for anchor, bound in zip(anchors, least, strict=True)]
        as_float = float(np.linalg.norm(anchors, axis=1).max(initial=0)) * self.longest < _EXACT
        vectors = self.exact if as_float else self.vectors
        anchors = anchors.astype(vectors.dtype)
        many = [i for i, rows in enumerate(found) if 4 * len(rows) > len(self.ids)]
        together = dict(zip(many, anchors[many] @ vectors.T, strict=True))
        for i, rows in enumerate(found):
            yield rows, (together[i][rows] if i in together else vectors[rows] @ anchors[i]).astype(np.int64)


def _search(block: Block, asks: pd.DataFrame, k: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(place of the ask, place of its target, ids, scores)``: the best ``k`` rows of the block for each target.

    A target is a range of scores, ``least`` to ``most``. Best are the highest scores, then the smallest ids.
    """
    anchors = np.stack(asks["vector"].to_numpy()).astype(np.int64)
    least = [float(min(t["least"] for t in targets)) for targets in asks["targets"]]
    for i, (rows, scores) in enumerate(block.scores(anchors, least)):
        wanted = (scores >= least[i]) & ((block.labels[rows] == asks["label"].iat[i]) == same_label)
        wanted &= block.ids[rows] != asks["anchor_id"].iat[i]
        rows, scores = rows[wanted], scores[wanted]
        order = np.argsort(-scores, kind="stable")  # rows are in order of ids
        rows, scores = rows[order], scores[order]
        for j, target in enumerate(asks["targets"].iat[i]):
            first = np.searchsorted(-scores, -target["most"])
            last = min(first + k, np.searchsorted(-scores, -target["least"], "right"))
            yield i, j, block.ids[rows[first:last]], scores[first:last]


def _block_of(table: pa.Table) -> Block:
    return Block(table["id"].to_numpy(), table["label"].to_numpy(), np.stack(table["vector"].to_pandas().to_numpy()))


def _raise_bounds(asks: DataFrame, sample: pa.Table, k: int, same_label: bool) -> DataFrame:
    """``asks`` whose targets start at their ``k``-th best score in the sample, where it has so many."""
    if not len(sample):
        return asks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _block_of(sample)
        for batch in batches:
            for at in range(0, len(batch), _ASKS_AT_ONCE):
                part = batch.slice(at, _ASKS_AT_ONCE).to_pandas()
                targets = [[dict(t) for t in row] for row in part["targets"]]
                for i, j, _, scores in _search(block, part, k, same_label):
                    if len(scores) == k:
                        targets[i][j]["least"] = max(targets[i][j]["least"], int(scores[-1]))
                yield pa.RecordBatch.from_pandas(part.assign(targets=targets), schema=batch.schema, preserve_index=False)

    return asks.mapInArrow(run, asks.schema)


def _search_blocks(rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Meet vectors and asks block by block. In each, vectors come first; asks then stream past them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, stored, block = None, [], None
        for batch in batches:
            places = batch["block"].to_numpy()
            asks = batch["targets"].is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if places[a] != at:
                    at, stored, block = places[a], [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    stored.append(part)
                    continue
                if stored:
                    block, stored = _block_of(pa.Table.from_batches(stored)), []
                for c in range(0, len(part) if block else 0, _ASKS_AT_ONCE):
                    some = part.slice(c, _ASKS_AT_ONCE).to_pandas().rename(columns={"id": "anchor_id"})
                    found = [(np.full(len(ids), some["anchor_id"].iat[i]), np.full(len(ids), some["targets"].iat[i][j]["target"]), ids, scores)
                             for i, j, ids, scores in _search(block, some, k, same_label)]
                    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "target", "vec_id", "score"])

    return rows.mapInArrow(run, _FOUND)


class _Index:
    """Vectors of one number of components, placed in blocks of their length's bucket."""

    def __init__(self, vectors: DataFrame):
        bucket = F.floor(F.log(F.greatest("length", F.lit(1.0))) / math.log(BUCKET_RATIO)).cast("int")
        placed = vectors.withColumn("bucket", bucket)
        # At most log(2 ** 31) / log(BUCKET_RATIO), or 97, buckets.
        buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy("bucket").collect()
        self.size = sum(b["n"] for b in buckets)
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        rows = min(MOST_IN_BLOCK, max(LEAST_IN_BLOCK, self.size // (2 * cores)))
        self.blocks, table = 0, []
        for b in buckets:
            n = -(-b["n"] // rows)
            table.append((b["bucket"], self.blocks, n, b["longest"]))
            self.blocks += n
        self.table = vectors.sparkSession.createDataFrame(table, "bucket int, first int, n int, longest double")
        self.vectors = placed.join(F.broadcast(self.table), "bucket").select(
            (F.col("first") + F.pmod(F.xxhash64("vec_id"), "n")).cast("int").alias("block"), F.col("vec_id").alias("id"), "label", "vector")
        self.sample = (vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(max(1, self.size // SAMPLE))) == 0)
                       .select(F.col("vec_id").alias("id"), "label", "vector").toArrow())

    def best(self, asks: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``anchor_id``, ``target``, ``vec_id``, ``score`` and ``rank``: the best ``k`` rows for each target of ``asks``."""
        asks = _raise_bounds(asks, self.sample, k, same_label)
        lowest = F.array_min(F.transform("targets", lambda t: t["least"]))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        visits = asks.join(F.broadcast(self.table), lowest <= length * F.col("longest") * (1 + 1e-9)).select(
            F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("block"),
            F.col("anchor_id").alias("id"), "label", "vector", "targets")
        stored = self.vectors.withColumn("targets", F.lit(None).cast(asks.schema["targets"].dataType))
        met = stored.unionByName(visits).repartition(self.blocks, "block").sortWithinPartitions("block", F.col("targets").isNotNull())
        order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
        return _search_blocks(met, k, same_label).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _target(name: Column, least: Column, most: Column) -> Column:
    return F.struct(name.cast("long").alias("target"), least.cast("long").alias("least"), most.cast("long").alias("most"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the hardest rows of another label that still score clearly lower than the positive.

    ``vectors`` has ``vec_id`` (long), ``vector`` (array of longs) and ``label`` (an integer). An anchor's positives are
    the rows of its label with the highest inner products. A negative scores between ``least`` and ``most`` percent of
    the positive, both included. Ties go to smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; positives without negatives have no rows.

    Rows with a null id, label, vector or component take no part, nor do vectors of length 2 ** 31 or more. Of rows with
    the same id, the one with the smallest label and vector counts. Vectors meet those with as many components.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
              .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
              .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
              .withColumn("length", length).where(F.col("length") < _LONGEST))  # null components make the length null
    usable = settled(usable)
    found = None
    for row in usable.groupBy(F.size("vector").alias("n")).agg(F.count_if(is_anchor).alias("asks")).where("asks > 0").orderBy("n").collect():
        part = _mine(usable.where(F.size("vector") == row["n"]), is_anchor, positives, negatives, least, most)
        found = part if found is None else found.union(part)
    return found if found is not None else _nothing(vectors.sparkSession)


def _nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _mine(vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    index = _Index(vectors)
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    anything = _target(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62))
    near = settled(index.best(anchors.withColumn("targets", F.array(anything)), positives, same_label=True)
                   .where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # No negative has a lower score than half of a negative one. Whole numbers: rounded up from below, down from above.
    score = F.col("positive_score").cast("decimal(38,0)")
    band = _target(F.col("positive_id"), F.ceil(score * least / 100), F.floor(score * most / 100))
    targets = near.groupBy("anchor_id").agg(F.collect_list(band).alias("targets"))  # ``positives`` at most
    hard = index.best(anchors.join(targets, "anchor_id"), negatives, same_label=False)
    return hard.join(near, (hard["anchor_id"] == near["anchor_id"]) & (F.col("target") == F.col("positive_id"))).select(
        hard["anchor_id"], "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
