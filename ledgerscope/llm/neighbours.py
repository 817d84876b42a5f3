"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a unit vector onto a random normal direction and cuts the line into cells; a few of them
name a bucket of a table. A query doesn't only look where it lies itself: given the cosine of a neighbour worth
finding, the place of the neighbour's projection is a normal distribution around the query's, so every bucket has an
estimated chance of holding it. Buckets are visited from the best chance down until the chances add up to the wanted
success. The candidates of all tables are ranked by their exact cosine.

What is worth finding depends on the query: it first looks for half of its close neighbours, if there are any, and those
found are to be beaten. In a dense region few other buckets can hold nearer ones.

Buckets grow in number with the table and are cut into blocks of bounded size. Each block meets the queries that visit it
in tasks of bounded size.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import settled

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
#: Vectors that a bucket holds on average, as long as there are no more than ``4 ** MOST_FUNCTIONS`` buckets.
BUCKET_VECTORS = 1024
MOST_FUNCTIONS = 8
#: Cosine of close neighbours, and the chance of visiting the bucket of one at first.
CLOSE, FIRST_SUCCESS = 0.9, 0.5


@dataclass(frozen=True)
class Hashing:
    """Tables of hash functions, and what their probes aim at.

    ``cosine``: of the farthest neighbours worth finding. ``success``: the chance of visiting such a neighbour's bucket, in
    each table. There are ``tables * cells ** functions`` buckets at most.
    """

    dimensions: int
    tables: int = 2
    functions: int = 3
    cells: int = 4
    cosine: float = 0.35
    success: float = 0.85
    seed: int = 11

    def directions(self) -> np.ndarray:
        return np.random.default_rng(self.seed).normal(size=(self.tables, self.functions, self.dimensions))

    def edges(self) -> np.ndarray:
        """The inner borders of the cells for each function, shifted at random; the outer cells have no end."""
        shift = np.random.default_rng(self.seed + 1).uniform(-0.5, 0.5, (self.tables, self.functions, 1))
        return np.arange(1, self.cells) - self.cells / 2 + shift

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """The bucket of each unit vector in each table."""
        cells = (np.einsum("nd,tfd->ntf", units, self.directions())[..., None] >= self.edges()).sum(axis=-1)
        return cells @ self.cells ** np.arange(self.functions)

    def chances(self, units: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """By vector, table and bucket, the chance that a neighbour of the vector's ``cosine`` lies there."""
        cosine = cosine[:, None, None, None]
        at = np.einsum("nd,tfd->ntf", units, self.directions())[..., None] * cosine
        below = 0.5 + 0.5 * _erf((self.edges() - at) / np.sqrt(2 * (1 - cosine**2)))
        ends = np.concatenate([np.zeros_like(below[..., :1]), below, np.ones_like(below[..., :1])], axis=-1)
        cell = np.diff(ends, axis=-1)
        out = np.ones((*cell.shape[:2], 1))
        for f in range(self.functions):  # the first function's cell is the lowest digit of a bucket
            out = (cell[:, :, f, :, None] * out[:, :, None, :]).reshape(*cell.shape[:2], -1)
        return out


_erf = np.vectorize(math.erf, otypes=[float])


def _matrix(vectors: pd.Series | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        flat = vectors.combine_chunks()
        return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)
    return np.stack(vectors.to_numpy()).astype(float)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(embedding: Column) -> Column:
    """Not null or zero, and all parts finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & ~odd & F.exists(embedding, lambda x: x != 0)


def _compare(k: int):
    """The best ``k`` pairs for each query of one block, each id once with its nearest vector."""

    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(vectors) and len(queries):
            vectors = vectors.sort_by("vec_id")
            v, q = _matrix(vectors["embedding"]), _matrix(queries["vector"])
            ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
            v_norm, q_norm = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
            parts = []
            for a in range(0, len(q), 256):
                close = (q[a : a + 256] @ v.T) / v_norm / q_norm[a : a + 256, None]
                close[asked[a : a + 256, None] == ids] = -np.inf
                by_id = close if len(starts) == len(ids) else np.maximum.reduceat(close, starts, axis=1)
                least = np.partition(by_id, -k, axis=1)[:, -k, None] if len(starts) > k else np.full((len(close), 1), -2.0)
                # Matrix products round differently by place; all ties of the last place stay for exact scores.
                row, col = np.nonzero((close >= least - 1e-9) & (close > -2))
                score = (q[a + row] * v[col]).sum(axis=1) / (v_norm[col] * q_norm[a + row])
                order = np.lexsort([-score, ids[col], row])
                again = (np.diff(row[order], prepend=-1) == 0) & (np.diff(ids[col[order]], prepend=0) == 0)
                order = order[~again]
                order = order[np.lexsort([ids[col[order]], -score[order], row[order]])]
                place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                order = order[place < k]
                parts.append((asked[a + row[order]], ids[col[order]], score[order]))
            found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    return best


def _pairs(usable: DataFrame, is_query: Column, k: int, hashes: Hashing) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the best ``k`` in each block a query visits, for vectors of one length."""

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(hashes.buckets(_units(_matrix(batch)))) if len(batch) else [], dtype=object)

    placed = settled(usable.withColumn("buckets", F.pandas_udf(place, "array<int>")("embedding")).withColumn("asks", is_query))
    filled = placed.select("vec_id", F.posexplode("buckets").alias("table", "bucket")).groupBy("table", "bucket").agg(
        F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()
    counts, ids = np.zeros((2, hashes.tables, hashes.cells**hashes.functions), np.int64)
    for row in filled:  # as many rows as there are buckets, at most
        counts[row["table"], row["bucket"]], ids[row["table"], row["bucket"]] = row["rows"], row["ids"]
    blocks = -(-counts // BLOCK_VECTORS)
    first_block = (np.cumsum(blocks) - blocks.ravel()).reshape(blocks.shape)

    def likeliest(units: np.ndarray, cosine: np.ndarray, success: float) -> Iterator[np.ndarray]:
        for a in range(0, len(units), 64):  # all buckets' chances for a few queries at a time
            for chances in hashes.chances(units[a : a + 64], cosine[a : a + 64]):
                visited = [np.empty(0, np.int64)]
                for table, chance in enumerate(chances):
                    order = np.argsort(-chance, kind="stable")
                    order = order[counts[table, order] > 0]
                    enough = (np.cumsum(chance[order]) >= success) & (np.cumsum(ids[table, order]) > k)
                    for bucket in order[: int(np.argmax(enough)) + 1 if enough.any() else len(order)]:
                        visited.append(first_block[table, bucket] + np.arange(blocks[table, bucket]))
                yield np.concatenate(visited)

    def start(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            units = _units(_matrix(batch)) if len(batch) else np.empty((0, hashes.dimensions))
            yield pd.Series(list(likeliest(units, np.full(len(units), CLOSE), FIRST_SUCCESS)), dtype=object)

    def go_on(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for vectors, seen, to_beat in batches:
            units = _units(_matrix(vectors)) if len(vectors) else np.empty((0, hashes.dimensions))
            cosine = to_beat.fillna(hashes.cosine).clip(hashes.cosine, 0.99).to_numpy(float)
            more = likeliest(units, cosine, hashes.success)
            yield pd.Series([np.setdiff1d(new, old) for new, old in zip(more, seen, strict=True)], dtype=object)

    starts = usable.sparkSession.createDataFrame(
        [(t, b, int(first_block[t, b]), int(blocks[t, b])) for t, b in itertools.product(*map(range, counts.shape))],
        "table int, bucket int, first long, n long")
    stored = (placed.select("vec_id", "embedding", F.posexplode("buckets").alias("table", "bucket"))
              .join(F.broadcast(starts), ["table", "bucket"])
              .select("vec_id", "embedding", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "n")).alias("block")))

    def meet(queries: DataFrame) -> DataFrame:
        """Each block's vectors, once for every so many queries that visit it, beside those queries."""
        asked = queries.select("query_id", "vector", F.explode("blocks").alias("block"))
        slices = asked.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("slices"))
        asked = asked.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64("query_id"), "slices").cast("int"))
        copies = stored.join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        return (copies.select("vec_id", "embedding", "block", "slice").groupBy("block", "slice")
                .cogroup(asked.select("query_id", "vector", "block", "slice").groupBy("block", "slice"))
                .applyInArrow(_compare(k), "query_id long, vec_id long, score double"))

    queries = settled(placed.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"), F.pandas_udf(start, "array<long>")("embedding").alias("blocks")))
    near = settled(meet(queries))
    to_beat = _ranked(near, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("to_beat"))
    further = queries.join(to_beat, "query_id", "left").select(
        "query_id", "vector", F.pandas_udf(go_on, "array<long>")("vector", "blocks", "to_beat").alias("blocks"))
    return near.union(meet(settled(further)))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` pairs of each query, each id once, with their ``rank``."""
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _functions(vectors: int) -> int:
    """Hash functions in each table of so many vectors, of four cells each."""
    return min(MOST_FUNCTIONS, max(3, round(math.log(max(1, vectors / BUCKET_VECTORS), 4))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, **hashing) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest found for each query.

    ``vectors`` has ``vec_id`` (long) and ``embedding``; ``is_query`` picks the queries among them, and all other rows
    of its length are candidates. Nearness is the cosine; ties go to the smaller id. Vectors that are null or zero, or
    that hold null or non-finite parts, take no part. A query whose first buckets hold fewer than ``k`` candidates
    visits more, so it gets all there are if there are fewer. Repeated ids count once.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", "embedding")
    by_length = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("asks"))
    lengths = {row["length"]: row["n"] for row in by_length.where("n > 1 AND asks > 0").orderBy("length").collect()}
    if not lengths:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = [_pairs(usable.where(F.size("embedding") == length), is_query, k, Hashing(length, **{"functions": _functions(n)} | hashing))
             for length, n in lengths.items()]
    return _ranked(functools.reduce(DataFrame.union, found), k)
