"""Crawled adjacency lines ``src: d1 d2 ...`` to an edge table.

A line is valid when, trimmed of spaces and tabs, it is a decimal page id, a
colon and then only digits and blanks, with every id fitting in bigint. Each
target is one link (repeats and self-links included); a valid line without
targets is one row with a NULL ``dst``. Other lines are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Shape of a valid trimmed line. Only single-character classes are repeated,
# so very long lines match in linear time without deep regex recursion.
LINK_LINE_SHAPE = r"^[0-9]+:[ \t0-9]*\z"
# A run of 19 or more significant digits might not fit in a bigint.
LONG_ID = r"[1-9][0-9]{18}"


def parse_link_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``src``, ``dsts`` (array of bigint) and ``valid`` to every line.

    The shape check already guarantees every token is digits, so the
    per-token range check only runs on the rare lines holding a very long id.
    """
    trimmed = F.trim(F.col(line), F.lit(" \t"))
    shape = F.coalesce(trimmed.rlike(LINK_LINE_SHAPE), F.lit(False))
    head = F.substring_index(trimmed, ":", 1)
    # Valid lines hold one colon, so the text after the last colon is the targets.
    rest = F.substring_index(trimmed, ":", -1)
    dsts = F.transform(F.regexp_extract_all(rest, F.lit("[0-9]+"), 0), lambda t: t.try_cast("bigint"))
    fits = ~trimmed.rlike(LONG_ID) | (
        head.try_cast("bigint").isNotNull() & F.forall(dsts, lambda d: d.isNotNull())
    )
    valid = shape & fits
    return lines.select(
        "*",
        F.when(valid, head.try_cast("bigint")).alias("src"),
        F.when(valid, dsts).alias("dsts"),
        valid.alias("valid"),
    )


def link_edges(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """``line_id, src, dst`` for every link on a valid line."""
    parsed = parse_link_lines(lines).where("valid")
    return parsed.select(key, "src", F.explode_outer("dsts").alias("dst"))


def malformed_link_lines(lines: DataFrame) -> DataFrame:
    """The input rows that are not valid link lines, as stored."""
    parsed = parse_link_lines(lines)
    return parsed.where(~F.col("valid")).select(*lines.columns)


def edges_and_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return link_edges(lines), malformed_link_lines(lines)
