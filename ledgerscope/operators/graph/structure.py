"""One-pass structure metrics of weekly directed graphs: degrees, size, assortativity, clustering, core."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.graph.build import graph_vertices, undirected_pairs
from ledgerscope.operators.graph.iterate import materialize

# Vertices of one week are ranked for the core in this many hash-salted slices before a final merge.
CORE_RANK_SLICES = 64


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree on collapsed edges; a self-loop adds one to each."""
    one, zero = F.lit(1), F.lit(0)
    legs = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), zero.alias("i"), one.alias("o")),
            F.struct(F.col("dst").alias("id"), one.alias("i"), zero.alias("o")),
        )
    )
    return (
        edges.select("period", legs.alias("l"))
        .groupBy("period", F.col("l.id").alias("id"))
        .agg(F.sum("l.i").cast("bigint").alias("in_deg"), F.sum("l.o").cast("bigint").alias("out_deg"))
        .withColumn("degree", F.col("in_deg") + F.col("out_deg"))
    )


def degree_histogram(degs: DataFrame, column: str = "degree") -> DataFrame:
    return degs.groupBy("period", F.col(column).alias("degree")).agg(F.count(F.lit(1)).alias("vertices"))


def graph_size(edges: DataFrame, degs: DataFrame | None = None) -> DataFrame:
    """Per week: vertices, collapsed edges (self-loops included) and mean total degree. ``degs`` are the edges'
    :func:`degrees`, if there is a table of them."""
    return (degrees(edges) if degs is None else degs).groupBy("period").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("out_deg").cast("bigint").alias("edges"),
        F.avg("degree").alias("avg_degree"),
    )


def _pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from exact integer sums; null when either variance is zero."""
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    return F.when((vx > 0) & (vy > 0), cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))


def degree_assortativity(edges: DataFrame, degs: DataFrame | None = None) -> DataFrame:
    """Per week, Pearson correlation over collapsed edges of out-degree(src) with in-degree(dst).

    A vertex with out-degree ``x`` is the source of ``x`` edges, so sums of ``x`` over edges are sums of ``x * x``
    over vertices, and likewise for ``y``. Only the mixed sum needs edges: out-degrees are added up per target,
    with map-side partials, so no row of a much-used target is joined. Degrees are read from a table there, which
    lets Spark split the edges of a much-used source; ``degs`` is that table, if there is one.
    """
    big = "decimal(20,0)"
    c = F.col
    degs = materialize(degrees(edges)) if degs is None else degs
    x = degs.where("out_deg > 0").select("period", c("id").alias("src"), c("out_deg").alias("x"))
    heard = (
        edges.join(x, ["period", "src"]).groupBy("period", c("dst").alias("id")).agg(F.sum("x").alias("sources_out"))
    )
    vertices = degs.join(heard, ["period", "id"], "left").select(
        "period",
        c("out_deg").cast(big).alias("x"),
        c("in_deg").cast(big).alias("y"),
        F.coalesce("sources_out", F.lit(0)).cast(big).alias("sources_out"),
    )
    sums = vertices.groupBy("period").agg(
        F.sum("x").cast(big).alias("n"),
        F.sum(c("x") * c("x")).cast(big).alias("sx"),
        F.sum(c("y") * c("y")).cast(big).alias("sy"),
        F.sum((c("x") * c("x")).cast(big) * c("x")).alias("sxx"),
        F.sum((c("y") * c("y")).cast(big) * c("y")).alias("syy"),
        F.sum(c("sources_out") * c("y")).alias("sxy"),
    )
    return sums.select("period", _pearson(c("n"), c("sx"), c("sy"), c("sxx"), c("syy"), c("sxy")).alias("assortative_coeff"))


class Neighbours(NamedTuple):
    """Tables of who is linked with whom, whatever the direction: ``pairs`` as :func:`undirected_pairs` gives them, and
    per week and vertex in ``ends`` the number of neighbours ``k``, of reciprocal ones ``r``, and of edges ``d``."""

    pairs: DataFrame
    ends: DataFrame


def neighbours(edges: DataFrame) -> Neighbours:
    """The two tables, written once for all metrics that use them. ``edges`` must be collapsed."""
    pairs = materialize(undirected_pairs(edges))
    ends = pairs.select("period", "w", F.explode(F.array("a", "b")).alias("id")).groupBy("period", "id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("w").cast("bigint").alias("d"), F.count_if(F.col("w") == 2).alias("r")
    )
    return Neighbours(pairs, materialize(ends))


def _oriented(near: Neighbours, value: str) -> DataFrame:
    """Orient each undirected pair from lower to higher ``(degree, id)`` so every vertex has at most about
    sqrt(2E) out-neighbours, which bounds the wedge join even around hubs. Degrees are read from a table, which
    lets Spark split a hub's pairs where the two meet."""
    pairs, deg = near
    ka = deg.select("period", F.col("id").alias("a"), F.col("k").alias("ka"))
    kb = deg.select("period", F.col("id").alias("b"), F.col("k").alias("kb"))
    ranked = pairs.join(ka, ["period", "a"]).join(kb, ["period", "b"])
    a_first = (F.col("ka") < F.col("kb")) | ((F.col("ka") == F.col("kb")) & (F.col("a") < F.col("b")))
    return ranked.select(
        "period",
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        value,
    )


def triangles(near: Neighbours, value: str = "w") -> DataFrame:
    """Every triangle ``period, u, v1, v2`` once, whatever the directions of its edges, with a ``value`` of its pairs: ``x1``
    of ``u`` and ``v1``, ``x2`` of ``u`` and ``v2``, ``x3`` of ``v1`` and ``v2``."""
    out = _oriented(near, value)
    e1 = out.select("period", "u", F.col("v").alias("v1"), F.col(value).alias("x1"))
    e2 = out.select("period", "u", F.col("v").alias("v2"), F.col(value).alias("x2"))
    wedges = e1.join(e2, ["period", "u"]).where(F.col("v1") < F.col("v2"))
    closing = near.pairs.select("period", F.col("a").alias("v1"), F.col("b").alias("v2"), F.col(value).alias("x3"))
    return wedges.join(closing, ["period", "v1", "v2"]).select("period", "u", "v1", "v2", "x1", "x2", "x3")


def triangle_weights(edges: DataFrame, near: Neighbours | None = None) -> DataFrame:
    """Per week and vertex on a triangle: ``t`` = sum over its triangles of ``w_ij * w_jk * w_ik``."""
    return (
        triangles(near or neighbours(edges))
        .select("period", (F.col("x1") * F.col("x2") * F.col("x3")).alias("p"), F.explode(F.array("u", "v1", "v2")).alias("id"))
        .groupBy("period", "id")
        .agg(F.sum("p").cast("bigint").alias("t"))
    )


def _clustered(edges: DataFrame, near: Neighbours | None = None) -> DataFrame:
    """:func:`local_clustering` of the vertices on a triangle."""
    near = near or neighbours(edges)
    denom = F.col("d") * (F.col("d") - 1) - 2 * F.col("r")
    return triangle_weights(edges, near).join(near.ends, ["period", "id"]).select(
        "period", "id", (F.col("t").cast("double") / denom.cast("double")).alias("clustering")
    )


def local_clustering(edges: DataFrame) -> DataFrame:
    """Directed local clustering per week and vertex (all endpoints, self-loops ignored).

    ``c = T / (d(d - 1) - 2r)`` with ``T`` the weighted triangle sum, ``d`` in- plus out-degree and ``r`` the
    reciprocal neighbours; 0 without triangles.
    """
    return graph_vertices(edges).join(_clustered(edges), ["period", "id"], "left").select(
        "period", "id", F.coalesce("clustering", F.lit(0.0)).alias("clustering")
    )


def average_clustering(edges: DataFrame, near: Neighbours | None = None, vertices: DataFrame | None = None) -> DataFrame:
    """Per week, mean directed clustering over all vertices. ``near`` has the edges' :func:`neighbours` and ``vertices``
    their endpoints, if there are tables of them."""
    vertices = graph_vertices(edges) if vertices is None else vertices
    counts = vertices.groupBy("period").agg(F.count(F.lit(1)).alias("n"))
    sums = _clustered(edges, near).groupBy("period").agg(F.sum("clustering").alias("total"))
    return counts.join(sums, "period", "left").select(
        "period", (F.coalesce("total", F.lit(0.0)) / F.col("n")).alias("avg_cluster")
    )


def random_clustering(p: Column, n: Column) -> Column:
    """Clustering expected of a random graph with edge probability ``p`` on ``n`` vertices; 0 when n < 3."""
    q = F.lit(1.0) - p
    value = p * (F.lit(1.0) - F.pow(q, n - 1) - (n - 1) * p * F.pow(q, n - 2))
    return F.when(n < 3, F.lit(0.0)).otherwise(value)


def clustering_baseline(edges: DataFrame, p: str = "observed") -> DataFrame:
    """Mean clustering beside a random-graph baseline.

    ``p="observed"`` uses the measured clustering as the edge probability; ``p="density"`` uses
    ``m / (n(n - 1))`` with ``m`` the collapsed edges that are not self-loops (null when n < 2).
    """
    size = edges.groupBy("period").agg(F.sum(F.when(F.col("src") != F.col("dst"), 1).otherwise(0)).alias("m"))
    n_vertices = graph_vertices(edges).groupBy("period").agg(F.count(F.lit(1)).alias("n"))
    joined = average_clustering(edges).join(n_vertices, "period").join(size, "period")
    n = F.col("n").cast("double")
    if p == "observed":
        return joined.select("period", "avg_cluster", random_clustering(F.col("avg_cluster"), n).alias("avg_cluster_rand"))
    if p == "density":
        density = F.when(F.col("n") >= 2, F.col("m").cast("double") / (n * (n - 1)))
        return joined.select(
            "period", "avg_cluster", density.alias("density"), random_clustering(density, n).alias("avg_cluster_rand")
        )
    raise ValueError(f"unknown baseline {p!r}")


def undirected_degrees(edges: DataFrame, near: Neighbours | None = None, vertices: DataFrame | None = None) -> DataFrame:
    """Distinct neighbours other than itself, per week and vertex; 0 for vertices with only a self-loop. ``near`` and
    ``vertices`` are those of :func:`average_clustering`."""
    if near is None:
        deg = (
            undirected_pairs(edges).select("period", F.explode(F.array("a", "b")).alias("id"))
            .groupBy("period", "id")
            .agg(F.count(F.lit(1)).alias("degree"))
        )
    else:
        deg = near.ends.select("period", "id", F.col("k").alias("degree"))
    vertices = graph_vertices(edges) if vertices is None else vertices
    return vertices.join(deg, ["period", "id"], "left").select(
        "period", "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def _core_thresholds(udeg: DataFrame) -> DataFrame:
    """Per week from the degree histogram: core size ``k`` (h-index, at least 1), network size, the degree
    ``d_star`` of the k-th vertex by descending degree, and ``need`` = core places left for vertices of
    degree ``d_star`` after all higher-degree vertices."""
    hist = udeg.groupBy("period", "degree").agg(F.count(F.lit(1)).alias("cnt"))
    at_least = Window.partitionBy("period").orderBy(F.desc("degree")).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("n_ge", F.sum("cnt").over(at_least))
    per = hist.groupBy("period").agg(
        F.greatest(F.max(F.least("degree", "n_ge")), F.lit(1)).cast("bigint").alias("core_count"),
        F.sum("cnt").cast("bigint").alias("network_size"),
    )
    star = (
        hist.join(per, "period")
        .where(F.col("n_ge") >= F.col("core_count"))
        .groupBy("period")
        .agg(F.max_by(F.struct("degree", "cnt", "n_ge"), "degree").alias("s"))
        .select("period", F.col("s.degree").alias("d_star"), (F.col("s.n_ge") - F.col("s.cnt")).alias("above"))
    )
    return per.join(star, "period").withColumn("need", F.col("core_count") - F.col("above"))


def core_size(edges: DataFrame, near: Neighbours | None = None, vertices: DataFrame | None = None) -> DataFrame:
    """Per week: core size by the first minimum of the core-periphery cost (the h-index of undirected
    degrees, at least 1) and the network size. ``near`` and ``vertices`` are those of :func:`average_clustering`."""
    return _core_thresholds(undirected_degrees(edges, near, vertices)).select("period", "core_count", "network_size")


def core_membership(edges: DataFrame) -> DataFrame:
    """Per week and vertex, whether it is among the ``core_count`` vertices of highest degree (ties to the
    smaller id).

    Only vertices tied at the threshold degree need ranking. They are ranked by id within hash slices first,
    keeping at most ``need`` per slice, and then once more per week over the survivors, so no task sorts a
    whole week.
    """
    udeg = undirected_degrees(edges)
    th = F.broadcast(_core_thresholds(udeg).select("period", "d_star", "need"))
    marked = udeg.join(th, "period")
    ties = marked.where(F.col("degree") == F.col("d_star")).withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.lit(CORE_RANK_SLICES))
    )
    in_slice = Window.partitionBy("period", "slice").orderBy("id")
    ties = ties.withColumn("rs", F.row_number().over(in_slice)).where(F.col("rs") <= F.col("need"))
    in_week = Window.partitionBy("period").orderBy("id")
    chosen = (
        ties.withColumn("rw", F.row_number().over(in_week))
        .where(F.col("rw") <= F.col("need"))
        .select("period", "id", F.lit(True).alias("tie_in"))
    )
    return marked.join(chosen, ["period", "id"], "left").select(
        "period",
        "id",
        ((F.col("degree") > F.col("d_star")) | F.coalesce(F.col("tie_in"), F.lit(False))).alias("is_core"),
    )
