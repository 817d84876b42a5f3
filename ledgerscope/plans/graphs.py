"""Weekly fee-graph jobs: size, degrees, components, entities, assortativity, clustering and core.

The fee graph of a week holds the distinct ``(sender, target)`` pairs of user-sent transactions with a
non-zero fee and a target; self-loops are kept and vertices are all endpoints. The peer chain's weekly
transfer graph is built the same way from its own export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.graph import build, communities, components, rank, reach, resilience, structure
from ledgerscope.operators.reports import chronological, compare_chains, share
from ledgerscope.operators.accounts import BAKER
from ledgerscope.plans.inputs import FEE_EDGES_SQL, FEE_GRAPH_SQL, Ledger
from ledgerscope.plans.outputs import done_periods, for_periods, resume_weekly
from ledgerscope.sources import storage


# ---- DuckDB statements of the weekly graph metrics, as functions of a collapsed edge table's SQL.

PEER_GRAPH_SQL = """
SELECT DISTINCT CAST(isoyear(ts) * 100 + week(ts) AS INTEGER) AS period, from_id AS src, to_id AS dst
FROM (SELECT DISTINCT tx_hash, ts, from_id, to_id FROM peer_transfers) p
WHERE to_id IS NOT NULL AND ts IS NOT NULL
"""


def degrees_sql(graph: str) -> str:
    return f"""
SELECT period, id, CAST(sum(i) AS BIGINT) AS in_deg, CAST(sum(o) AS BIGINT) AS out_deg,
       CAST(sum(i) + sum(o) AS BIGINT) AS degree
FROM (SELECT period, src AS id, 0 AS i, 1 AS o FROM ({graph}) g UNION ALL SELECT period, dst, 1, 0 FROM ({graph}) g)
GROUP BY period, id
"""


def assortativity_sql(graph: str) -> str:
    return f"""
WITH g AS ({graph}), d AS ({degrees_sql(graph)}),
e AS (SELECT g.period, CAST(s.out_deg AS HUGEINT) AS x, CAST(t.in_deg AS HUGEINT) AS y FROM g
      JOIN d s ON s.period = g.period AND s.id = g.src JOIN d t ON t.period = g.period AND t.id = g.dst),
m AS (SELECT period, CAST(count(*) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy,
             sum(x * y) AS sxy FROM e GROUP BY period)
SELECT period, CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
                    THEN CAST(n * sxy - sx * sy AS DOUBLE) / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE))
               END AS assortative_coeff
FROM m
"""


def clustering_sql(graph: str, baseline: str = "observed") -> str:
    if baseline == "observed":
        p = "avg_cluster"
        extra = ""
    else:
        p = "CASE WHEN n >= 2 THEN CAST(m AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1)) END"
        extra = f", {p} AS density"
    return f"""
WITH g AS ({graph}),
pairs AS (SELECT period, least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS w FROM g WHERE src <> dst GROUP BY ALL),
tri AS (SELECT p1.period, p1.a AS x, p1.b AS y, p2.b AS z, p1.w * p2.w * p3.w AS p FROM pairs p1
        JOIN pairs p2 ON p1.period = p2.period AND p1.a = p2.a AND p1.b < p2.b
        JOIN pairs p3 ON p3.period = p1.period AND p3.a = p1.b AND p3.b = p2.b),
t AS (SELECT period, id, sum(p) AS t FROM (SELECT period, x AS id, p FROM tri UNION ALL SELECT period, y, p FROM tri
                                          UNION ALL SELECT period, z, p FROM tri) GROUP BY ALL),
st AS (SELECT period, id, sum(w) AS d, sum(CASE WHEN w = 2 THEN 1 ELSE 0 END) AS r
       FROM (SELECT period, a AS id, w FROM pairs UNION ALL SELECT period, b, w FROM pairs) GROUP BY ALL),
v AS (SELECT period, src AS id FROM g UNION SELECT period, dst FROM g),
c AS (SELECT v.period, v.id, CASE WHEN t.t > 0 THEN t.t / (st.d * (st.d - 1) - 2 * st.r) ELSE 0 END AS c
      FROM v LEFT JOIN st USING (period, id) LEFT JOIN t USING (period, id)),
agg AS (SELECT period, avg(c) AS avg_cluster, count(*) AS n FROM c GROUP BY period),
sz AS (SELECT period, sum(CASE WHEN src <> dst THEN 1 ELSE 0 END) AS m FROM g GROUP BY period),
j AS (SELECT * FROM agg JOIN sz USING (period))
SELECT period, avg_cluster{extra},
       CASE WHEN n < 3 THEN 0.0 ELSE ({p}) * (1 - pow(1 - ({p}), n - 1) - (n - 1) * ({p}) * pow(1 - ({p}), n - 2)) END
         AS avg_cluster_rand
FROM j
"""


def core_sql(graph: str) -> str:
    return f"""
WITH g AS ({graph}),
pairs AS (SELECT DISTINCT period, least(src, dst) AS a, greatest(src, dst) AS b FROM g WHERE src <> dst),
v AS (SELECT period, src AS id FROM g UNION SELECT period, dst FROM g),
k AS (SELECT period, id, count(*) AS degree FROM (SELECT period, a AS id FROM pairs UNION ALL SELECT period, b FROM pairs) GROUP BY ALL),
u AS (SELECT v.period, v.id, coalesce(k.degree, 0) AS degree FROM v LEFT JOIN k USING (period, id)),
h AS (SELECT period, degree, count(*) AS cnt FROM u GROUP BY ALL),
hs AS (SELECT *, sum(cnt) OVER (PARTITION BY period ORDER BY degree DESC) AS n_ge FROM h),
sizes AS (SELECT period, CAST(greatest(max(least(degree, n_ge)), 1) AS BIGINT) AS core_count,
                 CAST(sum(cnt) AS BIGINT) AS network_size FROM hs GROUP BY period)
"""


WEEKLY_COLLAPSED_EDGES_SQL = f"SELECT period, src, dst, count(*) AS n_tx FROM ({FEE_EDGES_SQL}) e GROUP BY ALL"

WEEKLY_VERTEX_DEGREES_SQL = degrees_sql(FEE_GRAPH_SQL)

WEEKLY_DEGREE_HISTOGRAM_SQL = f"""
SELECT period, degree, count(*) AS vertices FROM ({WEEKLY_VERTEX_DEGREES_SQL}) d GROUP BY ALL
"""

WEEKLY_GRAPH_SIZE_SQL = f"""
SELECT period, count(*) AS vertices, CAST(sum(out_deg) AS BIGINT) AS edges, avg(degree) AS avg_degree
FROM ({WEEKLY_VERTEX_DEGREES_SQL}) d GROUP BY period
"""

WEEKLY_DEGREE_ASSORTATIVITY_SQL = assortativity_sql(FEE_GRAPH_SQL)

WEEKLY_CLUSTERING_SQL = clustering_sql(FEE_GRAPH_SQL)

WEEKLY_CLUSTERING_DENSITY_BASELINE_SQL = clustering_sql(FEE_GRAPH_SQL, baseline="density")

WEEKLY_CORE_PERIPHERY_SQL = core_sql(FEE_GRAPH_SQL) + "SELECT period, core_count, network_size FROM sizes"

CORE_SHARE_SERIES_SQL = core_sql(FEE_GRAPH_SQL) + """
SELECT period, core_count, network_size, CAST(core_count AS DOUBLE) / network_size AS core_share FROM sizes
"""

WEEKLY_CORE_MEMBERSHIP_SQL = core_sql(FEE_GRAPH_SQL) + """
SELECT u.period, u.id,
       row_number() OVER (PARTITION BY u.period ORDER BY u.degree DESC, u.id) <= s.core_count AS is_core
FROM u JOIN sizes s USING (period)
"""

# Components by transitive closure: the component of v is the least id among vertices that reach v and that v
# reaches, v included.
WEEKLY_SCC_MEMBERSHIP_SQL = f"""
WITH RECURSIVE g AS (SELECT * FROM ({FEE_GRAPH_SQL}) f WHERE src <> dst),
reach(period, s, t) AS (SELECT period, src, dst FROM g
                        UNION SELECT r.period, r.s, g.dst FROM reach r JOIN g ON g.period = r.period AND g.src = r.t),
v AS (SELECT period, src AS id FROM ({FEE_GRAPH_SQL}) f UNION SELECT period, dst FROM ({FEE_GRAPH_SQL}) f),
mutual AS (SELECT a.period, a.s AS id, min(a.t) AS m FROM reach a
           JOIN reach b ON b.period = a.period AND b.s = a.t AND b.t = a.s GROUP BY ALL)
SELECT v.period, v.id, least(v.id, coalesce(mutual.m, v.id)) AS component FROM v LEFT JOIN mutual USING (period, id)
"""

WEEKLY_LARGEST_SCC_SQL = f"""
SELECT period, CAST(max(size) AS BIGINT) AS max_count, CAST(sum(size) AS BIGINT) AS total_vertices
FROM (SELECT period, component, count(*) AS size FROM ({WEEKLY_SCC_MEMBERSHIP_SQL}) c GROUP BY ALL) GROUP BY period
"""


def _label_rounds_sql(graph: str, rounds: int) -> str:
    parts = [f"g AS ({graph})", "l0 AS (SELECT period, id, id AS label FROM (SELECT period, src AS id FROM g UNION SELECT period, dst FROM g))"]
    for k in range(1, rounds + 1):
        parts.append(f"""v{k} AS (SELECT period, id, label, count(*) AS n FROM (
                 SELECT g.period, g.dst AS id, l.label FROM g JOIN l{k - 1} l ON l.period = g.period AND l.id = g.src
                 UNION ALL SELECT g.period, g.src, l.label FROM g JOIN l{k - 1} l ON l.period = g.period AND l.id = g.dst)
               GROUP BY ALL)""")
        parts.append(f"""l{k} AS (SELECT period, id, label FROM (SELECT *, row_number() OVER (PARTITION BY period, id ORDER BY n DESC, label) AS rk
                                                     FROM v{k}) WHERE rk = 1)""")
    return "WITH " + ",\n".join(parts)


WEEKLY_ENTITY_LABELS_SQL = _label_rounds_sql(FEE_GRAPH_SQL, 5) + "\nSELECT period, id, label FROM l5"

WEEKLY_ENTITIES_SQL = _label_rounds_sql(FEE_GRAPH_SQL, 5) + """,
counted AS (SELECT * FROM l5 WHERE id IN (SELECT id FROM account_export WHERE account_type IS NOT NULL AND account_type <> 1)),
sizes AS (SELECT period, label, count(*) AS size FROM counted GROUP BY ALL)
SELECT period, CAST(max(size) AS BIGINT) AS max_count_entity, sum(size) / count(*) AS avg_address_per_entity,
       CAST(count(*) AS BIGINT) AS total_labels, CAST(sum(size) AS BIGINT) AS total_vertices
FROM sizes GROUP BY period
"""

ENTITY_SIZE_DISTRIBUTION_SQL = _label_rounds_sql(FEE_GRAPH_SQL, 5) + """,
sizes AS (SELECT period, label, count(*) AS size FROM l5 GROUP BY ALL)
SELECT period, CAST(size AS BIGINT) AS size, CAST(count(*) AS BIGINT) AS entities FROM sizes GROUP BY ALL
"""

SCC_SHARE_SERIES_SQL = f"""
SELECT s.period, CASE WHEN s.total_vertices <> 0 THEN 100.0 * s.max_count / s.total_vertices END AS scc_share,
       CASE WHEN e.total_vertices <> 0 THEN 100.0 * e.max_count_entity / e.total_vertices END AS entity_share
FROM ({WEEKLY_LARGEST_SCC_SQL}) s JOIN ({WEEKLY_ENTITIES_SQL}) e USING (period)
"""

WEEKLY_NETWORK_SUMMARY_SQL = f"""
SELECT s.period, s.total_vertices, z.edges, s.max_count, e.total_labels, a.assortative_coeff, c.avg_cluster, k.core_count
FROM ({WEEKLY_LARGEST_SCC_SQL}) s
JOIN ({WEEKLY_GRAPH_SIZE_SQL}) z USING (period)
LEFT JOIN ({WEEKLY_ENTITIES_SQL}) e USING (period)
JOIN ({WEEKLY_DEGREE_ASSORTATIVITY_SQL}) a USING (period)
JOIN ({WEEKLY_CLUSTERING_SQL}) c USING (period)
JOIN ({WEEKLY_CORE_PERIPHERY_SQL}) k USING (period)
"""

COMPARE_CHAINS_ASSORTATIVITY_SQL = f"""
SELECT 'ledger' AS chain, * FROM ({WEEKLY_DEGREE_ASSORTATIVITY_SQL}) a
UNION ALL SELECT 'peer', * FROM ({assortativity_sql(PEER_GRAPH_SQL)}) b
"""

COMPARE_CHAINS_CLUSTERING_SQL = f"""
SELECT 'ledger' AS chain, period, avg_cluster FROM ({WEEKLY_CLUSTERING_SQL}) a
UNION ALL SELECT 'peer', period, avg_cluster FROM ({clustering_sql(PEER_GRAPH_SQL)}) b
"""

TRACK_ENTITIES_SQL = f"""
WITH l AS MATERIALIZED ({WEEKLY_ENTITY_LABELS_SQL}),
w AS (SELECT period, lag(period) OVER (ORDER BY period) AS before FROM (SELECT DISTINCT period FROM l) p),
n AS (SELECT period, label, count(*) AS members FROM l GROUP BY ALL),
s AS (SELECT a.period, a.label, b.label AS prev_label, b.period AS before, count(*) AS shared
      FROM l a JOIN w ON w.period = a.period JOIN l b ON b.period = w.before AND b.id = a.id GROUP BY ALL),
o AS (SELECT s.*, s.shared / (n.members + m.members - s.shared) AS overlap
      FROM s JOIN n ON n.period = s.period AND n.label = s.label JOIN n m ON m.period = s.before AND m.label = s.prev_label),
best AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY period, label ORDER BY overlap DESC, prev_label) = 1)
SELECT n.period, n.label, n.members, b.prev_label, coalesce(b.shared, 0) AS shared, coalesce(b.overlap, 0) AS overlap
FROM n LEFT JOIN best b ON b.period = n.period AND b.label = n.label
"""


def counted_accounts(led: Ledger) -> DataFrame:
    """Ids of accounts of a known type other than baker (the vertices entity summaries count)."""
    return led.accounts().where(F.col("account_type").isNotNull() & (F.col("account_type") != BAKER)).select("id")


def weekly_collapsed_edges(spark: SparkSession, root: str) -> DataFrame:
    return build.collapse_edges(Ledger(spark, root).fee_edges())


def weekly_vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    return structure.degrees(Ledger(spark, root).fee_graph())


def weekly_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    return structure.degree_histogram(structure.degrees(Ledger(spark, root).fee_graph()))


def weekly_graph_size(spark: SparkSession, root: str) -> DataFrame:
    return structure.graph_size(Ledger(spark, root).fee_graph())


def weekly_scc_membership(spark: SparkSession, root: str) -> DataFrame:
    return components.strong_components(Ledger(spark, root).fee_graph())


def compute_largest_scc(edges: DataFrame, collapsed: bool = False) -> DataFrame:
    return components.largest_component(components.strong_components(edges, collapsed=collapsed))


def refresh_largest_scc(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Append the weeks missing from ``output``; only their edges enter the component search."""
    edges = Ledger(spark, root).fee_graph()
    return resume_weekly(spark, output, edges, lambda todo: compute_largest_scc(for_periods(edges, todo)))


def weekly_largest_scc(spark: SparkSession, root: str) -> DataFrame:
    return refresh_largest_scc(spark, root, storage.fresh_path(spark, "largest_scc"))


def pending_weeks(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Weeks with a fee edge and no row yet in the output table at ``output``."""
    weeks = Ledger(spark, root).fee_edges().select("period").distinct()
    return weeks.join(done_periods(spark, output), "period", "left_anti")


def weekly_entity_labels(spark: SparkSession, root: str) -> DataFrame:
    return communities.label_propagation(Ledger(spark, root).fee_graph(), rounds=5)


def entity_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how many entities (label-propagation communities of the fee graph) have each size."""
    return communities.entity_size_distribution(weekly_entity_labels(spark, root))


def compute_entities(led: Ledger, edges: DataFrame, near: structure.Neighbours | None = None) -> DataFrame:
    labels = communities.label_propagation(edges, rounds=5, near=near)
    counted = labels.join(counted_accounts(led), "id", "left_semi").select("period", "id")
    return communities.entity_summary(labels, counted)


def refresh_entities(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Compute the weeks missing from ``output`` and replace exactly those weeks' folders."""
    led = Ledger(spark, root)
    edges = led.fee_graph()
    return resume_weekly(
        spark, output, edges, lambda todo: compute_entities(led, for_periods(edges, todo)), partitioned=True
    )


def weekly_entities(spark: SparkSession, root: str) -> DataFrame:
    return refresh_entities(spark, root, storage.fresh_path(spark, "entities"))


def refresh_assortativity(spark: SparkSession, root: str, output: str) -> DataFrame:
    edges = Ledger(spark, root).fee_graph_table()
    return resume_weekly(spark, output, edges, lambda todo: structure.degree_assortativity(for_periods(edges, todo)))


def weekly_degree_assortativity(spark: SparkSession, root: str) -> DataFrame:
    return refresh_assortativity(spark, root, storage.fresh_path(spark, "assortativity"))


def weekly_clustering(spark: SparkSession, root: str) -> DataFrame:
    return structure.clustering_baseline(Ledger(spark, root).fee_graph_table(), p="observed")


def weekly_clustering_density_baseline(spark: SparkSession, root: str) -> DataFrame:
    return structure.clustering_baseline(Ledger(spark, root).fee_graph_table(), p="density")


def sampled_weekly_clustering(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mean clustering and its random baseline on a seeded sample of each week's collapsed edges."""
    sample = build.sample_edges(Ledger(spark, root).fee_graph_table(), fraction, seed)
    return structure.clustering_baseline(sample, p="observed")


def weekly_core_membership(spark: SparkSession, root: str) -> DataFrame:
    return structure.core_membership(Ledger(spark, root).fee_graph())


def refresh_core_periphery(spark: SparkSession, root: str, output: str) -> DataFrame:
    edges = Ledger(spark, root).fee_graph()
    return resume_weekly(
        spark, output, edges, lambda todo: structure.core_size(for_periods(edges, todo)), partitioned=True
    )


def weekly_core_periphery(spark: SparkSession, root: str) -> DataFrame:
    return refresh_core_periphery(spark, root, storage.fresh_path(spark, "core_periphery"))


def weekly_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and structure metrics of each week's fee graph side by side."""
    led = Ledger(spark, root)
    edges = led.fee_graph_table()
    scc = compute_largest_scc(edges, collapsed=True)
    near = structure.neighbours(edges)
    entities = compute_entities(led, edges, near).select("period", "total_labels")
    degs = storage.materialize(structure.degrees(edges), "degrees")
    vertices = degs.select("period", "id")
    size = structure.graph_size(edges, degs).select("period", "edges")
    return (
        scc.join(size, "period")
        .join(entities, "period", "left")
        .join(structure.degree_assortativity(edges, degs), "period")
        .join(structure.average_clustering(edges, near, vertices), "period")
        .join(structure.core_size(edges, near, vertices).select("period", "core_count"), "period")
        .select("period", "total_vertices", "edges", "max_count", "total_labels", "assortative_coeff", "avg_cluster", "core_count")
    )


def scc_share_series(spark: SparkSession, root: str) -> DataFrame:
    """Largest component and largest entity as percentages of their tables' vertex counts, per week."""
    led = Ledger(spark, root)
    edges = led.fee_graph_table()
    scc = compute_largest_scc(edges, collapsed=True)
    ent = compute_entities(led, edges, structure.neighbours(edges))
    joined = scc.join(ent.select("period", "max_count_entity", F.col("total_vertices").alias("entity_vertices")), "period")
    return chronological(
        joined.select(
            "period",
            share("max_count", "total_vertices", 100.0).alias("scc_share"),
            share("max_count_entity", "entity_vertices", 100.0).alias("entity_share"),
        )
    )


def core_share_series(spark: SparkSession, root: str) -> DataFrame:
    core = structure.core_size(Ledger(spark, root).fee_graph())
    return chronological(core.select("period", "core_count", "network_size", share("core_count", "network_size").alias("core_share")))


def compare_chains_assortativity(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return compare_chains(
        {"ledger": structure.degree_assortativity(led.fee_graph()), "peer": structure.degree_assortativity(led.peer_graph())}
    )


def compare_chains_clustering(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger(spark, root)
    return compare_chains(
        {"ledger": structure.average_clustering(led.fee_graph()), "peer": structure.average_clustering(led.peer_graph())}
    )


def weekly_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Per week, the PageRank of every account of the fee graph."""
    return rank.page_rank(Ledger(spark, root).fee_graph_table())


def weekly_path_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per week, about how many accounts of the fee graph can reach each other, and over how many hops."""
    return reach.path_lengths(Ledger(spark, root).fee_graph_table())


def weekly_hub_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how far the largest connected part of the fee graph shrinks without its busiest 1 and 5 % of accounts."""
    return resilience.hub_removal(Ledger(spark, root).fee_graph_table())


def track_entities(spark: SparkSession, root: str) -> DataFrame:
    """Per week and entity, the entity of the week before that it continues."""
    return communities.track_entities(weekly_entity_labels(spark, root))
