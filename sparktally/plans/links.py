"""Link-graph jobs: parsing, in-degree, orphans, most-linked pages and the league.

Functions take ``(spark, tables_folder)`` and read ``link_lines`` (and the
``league`` side list). ``*_job`` functions also write their text outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import links as L
from sparktally.operators.graph import page_rank
from sparktally.sources import links as link_source
from sparktally.sources import side_lists, tables, text_files

DEFAULT_TOP_N = 10


class MalformedInputError(ValueError):
    """Raised when a job is asked to fail on the first malformed line."""


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table ``line_id, src, dst`` of all valid link lines."""
    return link_source.link_edges(tables.link_lines(spark, folder))


def malformed_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Link lines that do not parse, with file name and line number."""
    return link_source.malformed_link_lines(tables.link_lines(spark, folder))


def link_edges_job(
    spark: SparkSession,
    folder: str,
    out: str,
    mode: str = "errorifexists",
    fail_on_malformed: bool = False,
) -> DataFrame:
    """Write ``out/edges`` and ``out/quarantine`` (malformed lines) as Parquet.

    With ``fail_on_malformed`` the job raises before writing if any line is
    malformed, naming the first one by line id.
    """
    lines = tables.link_lines(spark, folder)
    parsed = link_source.parse_link_lines(lines)
    bad = parsed.where(~F.col("valid")).select(*lines.columns)
    if fail_on_malformed:
        first = bad.orderBy("line_id").limit(1).collect()
        if first:
            row = first[0]
            raise MalformedInputError(f"malformed link line {row.line_id} ({row.file_name}:{row.line_no})")
    edges = parsed.where("valid").select("line_id", "src", F.explode_outer("dsts").alias("dst"))
    edges.write.mode(mode).parquet(f"{out}/edges")
    bad.write.mode(mode).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def page_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return L.in_degree(link_edges(spark, folder))


def link_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """``page, cnt``: links on all lines of every page that heads one, 0 without targets."""
    edges = link_edges(spark, folder)
    return edges.groupBy(F.col("src").alias("page")).agg(F.count("dst").alias("cnt"))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page, cnt``: linked pages that head no valid line, with the links to them."""
    edges = link_edges(spark, folder)
    ends = F.explode(F.array(F.struct(F.col("src").alias("page"), F.lit(0).alias("linked")), F.struct(F.col("dst").alias("page"), F.lit(1).alias("linked"))))
    pages = edges.select(ends.alias("end")).select("end.*").where("page is not null").groupBy("page")
    counted = pages.agg(F.sum("linked").alias("cnt"), F.min("linked").alias("heads_none"))
    return counted.where("heads_none = 1").select("page", "cnt")


def missing_pages_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``page<TAB>count`` lines of the missing pages to ``out``."""
    text_files.write_kv(missing_pages(spark, folder), "page", "cnt", out, mode)
    return text_files.read_id_values(spark, out).select(F.col("id").alias("page"), F.col("value").alias("cnt"))


def in_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return L.degree_distribution(page_in_degree(spark, folder))


def orphan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return L.orphans(link_edges(spark, folder))


def orphan_pages_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write one orphan page id per line to ``out``."""
    pages = orphan_pages(spark, folder)
    text_files.write_lines(pages, F.col("page").cast("string"), out, mode)
    return pages


def top_popular_links(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return L.top_linked(page_in_degree(spark, folder), n)


def top_popular_links_job(
    spark: SparkSession, folder: str, out: str, n: int = DEFAULT_TOP_N, mode: str = "errorifexists"
) -> DataFrame:
    """Write in-degree counts to ``out/counts`` and the top ``n`` (smallest first) to ``out/top``."""
    counts = page_in_degree(spark, folder)
    text_files.write_kv(counts, "page", "cnt", f"{out}/counts", mode)
    counts = text_files.read_id_values(spark, f"{out}/counts").select(
        F.col("id").alias("page"), F.col("value").alias("cnt")
    )
    top = L.top_linked(counts, n)
    text_files.write_kv(top.orderBy(F.col("pos").desc()).coalesce(1), "page", "cnt", f"{out}/top", mode)
    return top


def link_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """``page, rank``: every page's importance by the pages that link to it."""
    return page_rank(link_edges(spark, folder), damping).select(F.col("id").alias("page"), "rank")


def link_pagerank_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``page<TAB>rank`` lines to ``out``."""
    ranks = link_pagerank(spark, folder)
    text_files.write_kv(ranks, "page", "rank", out, mode)
    return ranks


def league_pages(spark: SparkSession, folder: str) -> DataFrame:
    return side_lists.league_pages(tables.side_lists(spark, folder))


def league_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.league_links(link_edges(spark, folder), league_pages(spark, folder))


def league_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return L.league_in_degree(link_edges(spark, folder), league_pages(spark, folder))


def popularity_league(spark: SparkSession, folder: str) -> DataFrame:
    """League pages ranked by how many league pages have strictly fewer links."""
    return L.rank_below(league_in_degree(spark, folder))


def popularity_league_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    ranks = popularity_league(spark, folder)
    text_files.write_kv(ranks, "page", "rnk", out, mode)
    return ranks


def league_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based place of each linked league page by links, then id as text."""
    linked = L.in_league(page_in_degree(spark, folder), "page", league_pages(spark, folder))
    return L.positions(linked)


def league_positions_job(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> DataFrame:
    pos = league_positions(spark, folder)
    text_files.write_kv(pos, "page", "pos", out, mode)
    return pos


def top_league_pages(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    linked = L.in_league(page_in_degree(spark, folder), "page", league_pages(spark, folder))
    return L.top_linked(linked, n)


_SQL_EDGES = r"""
trimmed AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS tl FROM link_lines),
shaped AS (
  SELECT *, TRY_CAST(split_part(tl, ':', 1) AS BIGINT) AS src,
         list_transform(regexp_extract_all(substr(tl, strpos(tl, ':') + 1), '[0-9]+'),
                        lambda x: TRY_CAST(x AS BIGINT)) AS ids
  FROM trimmed WHERE regexp_full_match(tl, '[0-9]+:[ \t0-9]*')),
valid AS (
  SELECT * FROM shaped WHERE src IS NOT NULL AND len(list_filter(ids, lambda x: x IS NULL)) = 0),
edges AS (
  SELECT line_id, src, unnest(CASE WHEN len(ids) = 0 THEN [NULL::BIGINT] ELSE ids END) AS dst
  FROM valid),
links AS (SELECT * FROM edges WHERE dst IS NOT NULL),
indeg AS (SELECT dst AS page, count(*)::BIGINT AS cnt FROM links GROUP BY dst),
league AS (
  SELECT DISTINCT TRY_CAST(t AS BIGINT) AS page
  FROM (SELECT regexp_replace(entry, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM side_lists
        WHERE list_name = 'league')
  WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
league_deg AS (
  SELECT page, sum(one)::BIGINT AS cnt FROM (
    SELECT src AS page, 0 AS one FROM edges UNION ALL SELECT dst, 1 FROM links)
  WHERE page IN (SELECT page FROM league) GROUP BY page)
"""


def _with(select: str) -> str:
    return "WITH" + _SQL_EDGES + select


LINK_EDGES_SQL = _with("SELECT line_id, src, dst FROM edges")
MALFORMED_LINK_LINES_SQL = _with(
    "SELECT line_id, file_name, line_no, line FROM link_lines "
    "WHERE line_id NOT IN (SELECT line_id FROM valid)"
)
PAGE_IN_DEGREE_SQL = _with("SELECT page, cnt FROM indeg")
IN_DEGREE_DISTRIBUTION_SQL = _with("SELECT cnt AS in_degree, count(*)::BIGINT AS pages FROM indeg GROUP BY cnt")
ORPHAN_PAGES_SQL = _with("SELECT DISTINCT src AS page FROM edges EXCEPT SELECT dst FROM links")
TOP_POPULAR_LINKS_SQL = _with(
    "SELECT (row_number() OVER (ORDER BY cnt DESC, page::VARCHAR DESC))::INT AS pos, page, cnt "
    "FROM indeg ORDER BY cnt DESC, page::VARCHAR DESC LIMIT 10"
)
LEAGUE_PAGES_SQL = _with("SELECT page FROM league")
LEAGUE_LINKS_SQL = _with("SELECT line_id, src, dst FROM links WHERE dst IN (SELECT page FROM league)")
LEAGUE_IN_DEGREE_SQL = _with("SELECT page, cnt FROM league_deg")
POPULARITY_LEAGUE_SQL = _with("SELECT page, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS rnk FROM league_deg")
LEAGUE_POSITIONS_SQL = _with(
    "SELECT page, (row_number() OVER (ORDER BY cnt, page::VARCHAR) - 1)::BIGINT AS pos "
    "FROM indeg WHERE page IN (SELECT page FROM league)"
)
TOP_LEAGUE_PAGES_SQL = _with(
    "SELECT (row_number() OVER (ORDER BY cnt DESC, page::VARCHAR DESC))::INT AS pos, page, cnt "
    "FROM indeg WHERE page IN (SELECT page FROM league) "
    "ORDER BY cnt DESC, page::VARCHAR DESC LIMIT 10"
)

LINK_OUT_DEGREE_SQL = "WITH" + _SQL_EDGES + "SELECT src AS page, count(dst)::BIGINT AS cnt FROM edges GROUP BY src"
MISSING_PAGES_SQL = (
    "WITH" + _SQL_EDGES + "SELECT dst AS page, count(*)::BIGINT AS cnt FROM edges WHERE dst IS NOT NULL "
    "AND dst NOT IN (SELECT src FROM edges) GROUP BY dst"
)
