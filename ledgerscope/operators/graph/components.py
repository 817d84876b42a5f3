"""Strongly connected components of every week's directed graph, exactly.

Forward-backward colouring: every vertex takes the smallest id among vertices that reach it (``f``) and among
vertices it reaches (``b``), both by min-label propagation to a fixed point. When ``f == b`` the vertex and the
vertex ``f`` reach each other, and ``f`` is the smallest member of their component, which is then final. The
members of one component always share ``(f, b)``, so edges between different ``(f, b)`` classes cannot lie in a
component and are dropped before the next phase. A chain of components thus splits apart after one phase,
instead of losing one component per phase.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.graph.build import graph_vertices
from ledgerscope.operators.graph.iterate import DEFAULT_MAX_ROUNDS, check_round, few_or_all, materialize, materialize_counting
from ledgerscope.sources.storage import remove_written

# Trimming passes per phase: each drops edges from vertices without in-edges and into vertices without
# out-edges. Such vertices are components of their own, and removing them keeps their labels from masking
# the components downstream and upstream of them.
TRIM_PASSES = 3


def _propagate(edges: DataFrame, labels: DataFrame, max_rounds: int, rounds: list[int]) -> DataFrame:
    """Min-label propagation of ``f`` along and ``b`` against edge direction, to a fixed point.

    ``edges`` holds each edge once per direction (``sender, receiver, forward``): ``f`` travels along forward
    rows and ``b`` along the reversed ones, so one join sends both. Edge messages are sent only from vertices
    whose labels changed in the previous round. Each round also
    jumps pointers: a vertex's label is the id of a vertex that reaches it (or that it reaches), whose own
    label is then valid for it too, so chains converge in about log(length) rounds instead of length.
    """
    frontier, changed = labels, math.inf
    previous = None
    while True:
        rounds[0] += 1
        check_round(rounds[0], max_rounds, "strongly connected components")
        news = few_or_all(frontier.select("period", F.col("id").alias("sender"), "f", "b"), changed)
        sent = edges.join(news, ["period", "sender"])
        best = (
            sent.select(
                "period",
                F.col("receiver").alias("id"),
                F.when(F.col("forward"), F.col("f")).alias("mf"),
                F.when(~F.col("forward"), F.col("b")).alias("mb"),
            )
            .groupBy("period", "id")
            .agg(F.min("mf").alias("mf"), F.min("mb").alias("mb"))
        )
        via_f = labels.select("period", F.col("id").alias("f"), F.col("f").alias("jf"))
        via_b = labels.select("period", F.col("id").alias("b"), F.col("b").alias("jb"))
        jumped = labels.join(via_f, ["period", "f"], "left").join(via_b, ["period", "b"], "left")
        updated = jumped.join(best, ["period", "id"], "left").select(
            "period",
            "id",
            F.least("f", "mf", "jf").alias("f"),
            F.least("b", "mb", "jb").alias("b"),
            ((F.least("mf", "jf") < F.col("f")) | (F.least("mb", "jb") < F.col("b"))).alias("changed"),
        )
        updated, changed = materialize_counting(updated, F.col("changed"))
        remove_written(previous)
        previous = updated
        frontier = updated.where(F.col("changed"))
        labels = updated.select("period", "id", "f", "b")
        if changed == 0:
            return updated


def _vertex_sides(edges: DataFrame) -> DataFrame:
    """Whether each vertex has in-edges and out-edges, as 0 or 1."""
    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        )
    )
    return edges.select("period", ends.alias("e")).groupBy("period", F.col("e.id").alias("id")).agg(
        F.max("e.i").alias("has_in"), F.max("e.o").alias("has_out")
    )


def _trim_once(edges: DataFrame, flags: DataFrame) -> DataFrame:
    """Drop edges that leave a vertex with no in-edge or enter a vertex with no out-edge."""
    src_ok = flags.where(F.col("has_in") == 1).select("period", F.col("id").alias("src"))
    dst_ok = flags.where(F.col("has_out") == 1).select("period", F.col("id").alias("dst"))
    return edges.join(src_ok, ["period", "src"], "left_semi").join(dst_ok, ["period", "dst"], "left_semi")


def _trim(edges: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Up to ``TRIM_PASSES`` trimming passes, each written once; stops early when a pass removes nothing.

    Vertices are written too: Spark splits a hub's edges in a join only if the other side is read from a table.
    """
    made = None
    for _ in range(TRIM_PASSES):
        flags = materialize(_vertex_sides(edges))
        trimmed, remaining = materialize_counting(_trim_once(edges, flags), F.lit(True))
        remove_written(flags)
        remove_written(made)
        made = trimmed
        if remaining == size:
            return trimmed, remaining
        edges, size = trimmed, remaining
    return edges, size


def strong_components(edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS, collapsed: bool = False) -> DataFrame:
    """Per week and vertex, ``component`` = smallest id of its strongly connected component.

    Vertices are all endpoints of ``edges``; a vertex on no cycle is its own component and a self-loop joins
    nothing. Raises :class:`RoundCapReached` if propagation needs more than ``max_rounds`` rounds in total.
    ``collapsed`` says that ``edges`` are a table already, in which no edge is repeated.
    """
    not_loop = F.col("src") != F.col("dst")
    graph = edges.select("period", "src", "dst")
    if collapsed:
        size = graph.where(not_loop).count()
    else:
        graph, size = materialize_counting(graph.distinct(), not_loop)
    vertices = graph_vertices(graph)
    live = graph.where(not_loop)
    found: list[DataFrame] = []
    rounds = [0]
    while True:
        phase_input = live
        live, size = _trim(live, size)
        remove_written(phase_input)
        if size == 0:
            remove_written(live)
            break
        start = materialize(
            graph_vertices(live).select("period", "id", F.col("id").alias("f"), F.col("id").alias("b"))
        )
        both_ways = materialize(
            live.select("period", F.col("src").alias("sender"), F.col("dst").alias("receiver"), F.lit(True).alias("forward"))
            .unionByName(
                live.select("period", F.col("dst").alias("sender"), F.col("src").alias("receiver"), F.lit(False).alias("forward"))
            )
        )
        final = _propagate(both_ways, start, max_rounds, rounds)
        labels = final.select("period", "id", "f", "b")
        found.append(
            materialize(labels.where((F.col("f") == F.col("b")) & (F.col("f") != F.col("id"))).select(
                "period", "id", F.col("f").alias("component")
            ))
        )
        open_ = labels.where(F.col("f") != F.col("b"))
        src_side = open_.select("period", F.col("id").alias("src"), F.col("f").alias("sf"), F.col("b").alias("sb"))
        dst_side = open_.select("period", F.col("id").alias("dst"), F.col("f").alias("df"), F.col("b").alias("db"))
        trimmed = live
        live, size = materialize_counting(
            trimmed.join(src_side, ["period", "src"])
            .join(dst_side, ["period", "dst"])
            .where((F.col("sf") == F.col("df")) & (F.col("sb") == F.col("db")))
            .select("period", "src", "dst"),
            F.lit(True),
        )
        for used in (start, final, both_ways, trimmed):
            remove_written(used)
    if not found:
        return vertices.select("period", "id", F.col("id").alias("component"))
    merged = reduce(DataFrame.unionByName, found)
    return vertices.join(merged, ["period", "id"], "left").select(
        "period", "id", F.coalesce("component", "id").alias("component")
    )


def largest_component(components: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Per week: ``max_count`` = size of the largest component, ``total_vertices`` = vertices counted.

    ``vertices`` (``period, id``) narrows both numbers to those vertices, for example to non-baker accounts.
    """
    if vertices is not None:
        components = components.join(vertices, ["period", "id"], "left_semi")
    sizes = components.groupBy("period", "component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("period").agg(
        F.max("size").cast("bigint").alias("max_count"), F.sum("size").cast("bigint").alias("total_vertices")
    )
