"""Operators over a link table ``edges(src, dst)`` (NULL ``dst``: a page without links).

Links form a multigraph: repeated links and self-links each count. Every
count here is a grouped aggregate with map-side partial aggregation, so a
page that receives a third of all links costs one partial sum per task,
not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.operators.sampling import number_rows
from sparktally.operators.text import top_n
from sparktally.session import broadcast_if_small, checkpointed


def links_only(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("dst").isNotNull())


def in_degree(edges: DataFrame) -> DataFrame:
    """``page, cnt``: inbound links of every page that has at least one."""
    return (
        links_only(edges)
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )


def _roles(edges: DataFrame) -> DataFrame:
    """``page, target``: one row per edge end from a single scan of ``edges``.

    Each edge row gives its head (``target`` 0) and, when it has one, its
    target (``target`` 1), so callers that need both roles read the edge
    table once instead of once per role.
    """
    ends = F.array(
        F.struct(F.col("src").alias("page"), F.lit(0).alias("target")),
        F.struct(F.col("dst").alias("page"), F.lit(1).alias("target")),
    )
    return edges.select(F.explode(ends).alias("e")).select("e.page", "e.target").where(F.col("page").isNotNull())


def orphans(edges: DataFrame) -> DataFrame:
    """Pages that head a line but are never a link target.

    One grouped aggregate over both roles of every page, combined map-side,
    so a page heading a third of all lines costs one partial row per task.
    """
    roles = _roles(edges).groupBy("page").agg(
        F.min("target").alias("first"), F.max("target").alias("last")
    )
    return roles.where((F.col("first") == 0) & (F.col("last") == 0)).select("page")


def page_text_order(page: str = "page"):
    """Pages compared as their decimal text, as the ranking jobs require."""
    return F.col(page).cast("string")


def top_linked(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most linked pages; ties to the larger id compared as text."""
    return top_n(counts, n, [F.col("cnt").desc(), page_text_order().desc()])


def in_league(df: DataFrame, column: str, league: DataFrame) -> DataFrame:
    """Rows whose ``column`` is a league page (semi join, broadcast when small)."""
    side = broadcast_if_small(league.select(F.col("page").alias(column)))
    return df.join(side, column, "left_semi").select(*df.columns)


def league_links(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Links whose target is a league page, with multiplicity."""
    return in_league(links_only(edges), "dst", league)


def league_in_degree(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Inbound links of league pages seen in the graph; 0 for members only heading lines."""
    members = in_league(_roles(edges), "page", league)
    return members.groupBy("page").agg(F.sum("target").cast("bigint").alias("cnt"))


def rank_below(counts: DataFrame) -> DataFrame:
    """``page, rnk``: how many rows have a strictly smaller ``cnt``.

    Ties share a rank and leave gaps. Rather than sorting every page in one
    task, pages are counted per distinct ``cnt``; a running sum over that
    much smaller table gives each count's rank, joined back by ``cnt``.
    ``counts`` is read twice, so it is checkpointed first rather than
    computed twice from its source.
    """
    counts = checkpointed(counts.select("page", "cnt"))
    per_count = counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("n"))
    below = per_count.select(
        "cnt",
        F.coalesce(
            F.sum("n").over(Window.orderBy("cnt").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("bigint").alias("rnk"),
    )
    return counts.join(broadcast_if_small(below), "cnt").select("page", "rnk")


def positions(counts: DataFrame) -> DataFrame:
    """``page, pos``: zero-based place by ``cnt`` ascending, then page id as text."""
    numbered = number_rows(
        counts.select("page", "cnt"), [F.col("cnt"), page_text_order()], out="pos"
    )
    return numbered.select("page", "pos")


def degree_distribution(counts: DataFrame) -> DataFrame:
    """``in_degree, pages``: how many pages have each inbound-link count."""
    return counts.groupBy(F.col("cnt").alias("in_degree")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pages")
    )
