"""Graph jobs: friendship components, road shortest paths and link-graph paths.

Functions take ``(spark, tables_folder)``; ``*_job`` functions also write
``id<TAB>value`` text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import graph as G
from sparktally.operators.partners import top_partners
from sparktally.plans.links import _SQL_EDGES as _SQL_LINK_EDGES
from sparktally.plans.links import link_edges
from sparktally.session import checkpointed
from sparktally.sources import graphs as graph_source
from sparktally.sources import tables, text_files

DEFAULT_SOURCE = 1
DEFAULT_SUGGESTIONS = 10


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the friendship graph; a lone vertex is one row with NULL ``dst``."""
    return graph_source.vertex_list_edges(tables.friend_lines(spark, folder))


def malformed_friend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship lines that are not a vertex id followed by neighbour ids."""
    return graph_source.malformed_vertex_lists(tables.friend_lines(spark, folder))


def friend_edges_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``out/edges`` and the malformed lines to ``out/quarantine`` as Parquet."""
    lines = tables.friend_lines(spark, folder)
    graph_source.vertex_list_edges(lines).write.mode(mode).parquet(f"{out}/edges")
    graph_source.malformed_vertex_lists(lines).write.mode(mode).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every friendship vertex labelled with the smallest id of its component."""
    return G.connected_components(friend_edges(spark, folder))


def connected_components_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    comps = connected_components(spark, folder)
    text_files.write_kv(comps, "id", "component", out, mode)
    return comps


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return G.component_sizes(connected_components(spark, folder))


def friend_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``degree, vertices``: how many vertices have each number of different friends."""
    friend = F.when(F.col("src") != F.col("dst"), F.col("dst"))
    back = F.struct(F.coalesce("dst", "src").alias("id"), F.when(friend.isNotNull(), F.col("src")).alias("friend"))
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), friend.alias("friend")), back))
    pairs = friend_edges(spark, folder).select(ends.alias("end")).select("end.*").distinct()
    degrees = pairs.groupBy("id").agg(F.count("friend").alias("degree"))
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def friend_suggestions(spark: SparkSession, folder: str, n: int = DEFAULT_SUGGESTIONS) -> DataFrame:
    """``id, pos, candidate, common``: who shares most friends with each vertex without being a friend yet."""
    friends = checkpointed(G.adjacency_rows(friend_edges(spark, folder)).where(F.col("dst").isNotNull()))
    known = friends.select(F.col("src").alias("item"), F.col("dst").alias("partner"))
    best = top_partners(friends.select(F.col("src").alias("group"), F.col("dst").alias("item")), n, excluded=known)
    return best.select(F.col("item").alias("id"), "pos", F.col("partner").alias("candidate"), "common")


def friend_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """``id, triangles, closed``: how many pairs of a vertex's friends are friends themselves, and their share."""
    return G.triangles(checkpointed(G.adjacency_rows(friend_edges(spark, folder))))


def friend_cores(spark: SparkSession, folder: str) -> DataFrame:
    """``id, core``: how deep each vertex lies in the densely connected part of the friendship graph."""
    return G.core_numbers(checkpointed(G.adjacency_rows(friend_edges(spark, folder))))


def road_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """``a, b, weight``: the lightest roads that still join all places that roads join.

    A road counts in both directions, with its least weight.
    """
    edges = road_edges(spark, folder).where(F.col("src") != F.col("dst"))
    ends = F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    return G.spanning_forest(edges.groupBy(*ends).agg(F.min("weight").alias("weight")))


def link_strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """``id, component``: pages that can all reach one another, named by the smallest."""
    return G.strong_components(link_edges(spark, folder))


def link_strong_components_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``id<TAB>component`` lines to ``out``."""
    groups = checkpointed(link_strong_components(spark, folder))
    text_files.write_kv(groups, "id", "component", out, mode)
    return groups


def road_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted edges of the road graph from its JSON vertex lines."""
    return graph_source.weighted_edges(tables.road_lines(spark, folder))


def malformed_road_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Road lines that are not ``[id, value, [[dst, weight], ...]]`` with weights of at least 0."""
    return graph_source.malformed_weighted_lines(tables.road_lines(spark, folder))


def road_edges_job(
    spark: SparkSession, folder: str, out: str, mode: str = "errorifexists", fail_on_malformed: bool = False
) -> DataFrame:
    """Write ``out/edges`` and ``out/quarantine``; optionally fail on the first bad line."""
    lines = tables.road_lines(spark, folder)
    bad = graph_source.malformed_weighted_lines(lines)
    if fail_on_malformed:
        first = bad.orderBy("line_id").limit(1).collect()
        if first:
            raise ValueError(f"malformed road line {first[0].line_id}")
    graph_source.weighted_edges(lines).write.mode(mode).parquet(f"{out}/edges")
    bad.write.mode(mode).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def shortest_weighted_paths(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Least total weight from ``source`` to every road vertex (NULL if unreachable)."""
    return G.shortest_paths(road_edges(spark, folder), source, F.col("weight"), dist_type="double")


def shortest_hops(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Fewest directed links from ``source`` to every page."""
    return G.shortest_paths(link_edges(spark, folder), source)


def shortest_vertex_cost(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Cheapest directed path from ``source`` when entering a page costs its id."""
    return G.shortest_paths(link_edges(spark, folder), source, F.col("dst"))


def hop_distance_histogram(spark: SparkSession, folder: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    return G.distance_histogram(shortest_hops(spark, folder, source))


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of the link graph."""
    return G.connected_components(link_edges(spark, folder))


def distances_job(dist: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``id<TAB>dist`` lines; unreachable vertices get an empty value."""
    text_files.write_lines(dist, F.concat_ws("\t", F.col("id").cast("string"), F.col("dist").cast("string")), out, mode)
    return dist


_SQL_FRIENDS = r"""
fr AS (SELECT line_id, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS tl FROM friend_lines),
fshaped AS (
  SELECT line_id, list_transform(regexp_split_to_array(tl, '[ \t]+'),
                                 lambda x: TRY_CAST(x AS BIGINT)) AS ids
  FROM fr WHERE regexp_full_match(tl, '[0-9][0-9 \t]*')),
fvalid AS (SELECT * FROM fshaped WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0),
gedges AS (
  SELECT line_id, ids[1] AS src,
         unnest(CASE WHEN len(ids) = 1 THEN [NULL::BIGINT] ELSE ids[2:] END) AS dst
  FROM fvalid)
"""

_SQL_ROADS = r"""
rl AS (SELECT line_id, trim(line) AS tl FROM road_lines WHERE json_valid(trim(line))),
rj AS (
  SELECT line_id, tl::JSON AS j FROM rl
  WHERE json_type(tl::JSON) = 'ARRAY' AND json_array_length(tl::JSON) = 3
    AND json_type(tl::JSON, '$[0]') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(tl::JSON->>'$[0]' AS BIGINT) IS NOT NULL
    AND json_type(tl::JSON, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(tl::JSON, '$[2]') = 'ARRAY'),
rp AS (
  SELECT line_id, (j->>'$[0]')::BIGINT AS src, (j->>'$[1]')::DOUBLE AS value,
         json_extract(j, '$[2][*]') AS pairs FROM rj),
rvalid AS (
  SELECT * FROM rp WHERE len(list_filter(pairs, lambda p:
      NOT (json_type(p) = 'ARRAY' AND json_array_length(p) = 2
           AND json_type(p, '$[0]') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(p->>'$[0]' AS BIGINT) IS NOT NULL
           AND json_type(p, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND (p->>'$[1]')::DOUBLE >= 0))) = 0),
redges AS (
  SELECT line_id, src, value,
         (CASE WHEN p IS NULL THEN NULL ELSE (p->>'$[0]')::BIGINT END) AS dst,
         (CASE WHEN p IS NULL THEN NULL ELSE (p->>'$[1]')::DOUBLE END) AS weight
  FROM (SELECT line_id, src, value,
               unnest(CASE WHEN len(pairs) = 0 THEN [NULL::JSON] ELSE pairs END) AS p FROM rvalid))
"""


def _components_sql(edge_cte: str, edges: str) -> str:
    return (
        "WITH RECURSIVE" + edge_cte + f""",
sym AS (SELECT src, dst FROM {edges} WHERE dst IS NOT NULL
        UNION SELECT dst, src FROM {edges} WHERE dst IS NOT NULL),
verts AS (SELECT src AS id FROM {edges} UNION SELECT dst FROM {edges} WHERE dst IS NOT NULL),
r(id, comp) USING KEY (id) AS (
  SELECT id, id FROM verts
  UNION ALL
  SELECT e.dst, min(r.comp) FROM r JOIN sym e ON e.src = r.id
  LEFT JOIN recurring.r best ON best.id = e.dst
  WHERE r.comp < best.comp GROUP BY e.dst)
"""
    )


def _paths_sql(edge_cte: str, edges: str, weight: str, dist_type: str) -> str:
    return (
        "WITH RECURSIVE" + edge_cte + f""",
glinks AS (SELECT src, dst, ({weight})::{dist_type} AS w FROM {edges} WHERE dst IS NOT NULL),
verts AS (SELECT src AS id FROM {edges} UNION SELECT dst FROM {edges} WHERE dst IS NOT NULL),
r(id, dist) USING KEY (id) AS (
  SELECT id, 0::{dist_type} FROM verts WHERE id = {DEFAULT_SOURCE}
  UNION ALL
  SELECT e.dst, min(r.dist + e.w) FROM r JOIN glinks e ON e.src = r.id
  LEFT JOIN recurring.r best ON best.id = e.dst
  WHERE best.dist IS NULL OR r.dist + e.w < best.dist GROUP BY e.dst),
paths AS (SELECT id, dist FROM verts LEFT JOIN r USING (id))
"""
    )


FRIEND_EDGES_SQL = "WITH" + _SQL_FRIENDS + "SELECT line_id, src, dst FROM gedges"
_SQL_FRIENDSHIPS = _SQL_FRIENDS + """,
friends AS (SELECT src AS a, dst AS b FROM gedges WHERE src <> dst UNION SELECT dst, src FROM gedges WHERE src <> dst)
"""
FRIEND_SUGGESTIONS_SQL = "WITH" + _SQL_FRIENDSHIPS + f""",
shared AS (SELECT x.b AS id, y.b AS candidate, count(*)::BIGINT AS common
           FROM friends x JOIN friends y ON x.a = y.a AND x.b <> y.b GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY common DESC, candidate))::INT AS pos, candidate, common
FROM shared ANTI JOIN friends ON a = id AND b = candidate QUALIFY pos <= {DEFAULT_SUGGESTIONS}"""
FRIEND_TRIANGLES_SQL = "WITH" + _SQL_FRIENDSHIPS + """,
degrees AS (SELECT id, (SELECT count(*) FROM friends WHERE a = id) AS d
            FROM (SELECT src AS id FROM gedges UNION SELECT dst FROM gedges WHERE dst IS NOT NULL)),
found AS (SELECT x.a AS id, count(*) AS t FROM friends x JOIN friends y ON x.a = y.a AND x.b < y.b
          JOIN friends z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(t, 0)::BIGINT AS triangles, CASE WHEN d > 1 THEN coalesce(t, 0) * 2.0::DOUBLE / (d * (d - 1)) END AS closed
FROM degrees LEFT JOIN found USING (id)"""
MALFORMED_FRIEND_LINES_SQL = (
    "WITH" + _SQL_FRIENDS + "SELECT line_id, line FROM friend_lines WHERE line_id NOT IN (SELECT line_id FROM gedges)"
)
CONNECTED_COMPONENTS_SQL = _components_sql(_SQL_FRIENDS, "gedges") + "SELECT id, comp AS component FROM r"
COMPONENT_SIZES_SQL = (
    _components_sql(_SQL_FRIENDS, "gedges")
    + "SELECT comp AS component, count(*)::BIGINT AS size FROM r GROUP BY comp"
)
LINK_COMPONENTS_SQL = _components_sql(_SQL_LINK_EDGES, "edges") + "SELECT id, comp AS component FROM r"
MALFORMED_ROAD_LINES_SQL = (
    "WITH" + _SQL_ROADS + "SELECT line_id, line FROM road_lines WHERE line_id NOT IN (SELECT line_id FROM redges)"
)
ROAD_EDGES_SQL = "WITH" + _SQL_ROADS + "SELECT line_id, src, value, dst, weight FROM redges"
SHORTEST_WEIGHTED_PATHS_SQL = _paths_sql(_SQL_ROADS, "redges", "weight", "DOUBLE") + "SELECT id, dist FROM paths"
SHORTEST_HOPS_SQL = _paths_sql(_SQL_LINK_EDGES, "edges", "1", "BIGINT") + "SELECT id, dist FROM paths"
SHORTEST_VERTEX_COST_SQL = _paths_sql(_SQL_LINK_EDGES, "edges", "dst", "BIGINT") + "SELECT id, dist FROM paths"
HOP_DISTANCE_HISTOGRAM_SQL = (
    _paths_sql(_SQL_LINK_EDGES, "edges", "1", "BIGINT")
    + "SELECT dist, count(*)::BIGINT AS pages FROM paths WHERE dist IS NOT NULL GROUP BY dist"
)
