"""Small lookup lists: stop words, league page ids and the delimiter set.

A side-list table has ``list_name`` and ``entry`` columns. The lists are
cleaned here once; joins against them decide between broadcast and shuffle
by their checked size (:func:`sparktally.session.broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.ids import parse_id
from sparktally.functions.text import DEFAULT_DELIMITERS, normalize_word, trim_blanks


def entries(side: DataFrame, list_name: str) -> DataFrame:
    return side.where(F.col("list_name") == list_name).select("entry")


def stop_words(side: DataFrame, list_name: str = "stopwords") -> DataFrame:
    """Distinct stop words: trimmed of controls and spaces, lower-cased, non-empty."""
    words = entries(side, list_name).select(normalize_word(F.col("entry")).alias("word"))
    return words.where(F.col("word") != "").distinct()


def league_pages(side: DataFrame, list_name: str = "league") -> DataFrame:
    """Distinct league page ids; entries that are not decimal ids are skipped."""
    pages = entries(side, list_name).select(parse_id(trim_blanks(F.col("entry"))).alias("page"))
    return pages.where(F.col("page").isNotNull()).distinct()


def delimiter_set(side: DataFrame, list_name: str = "delimiters") -> str:
    """All distinct characters of the delimiter entries, sorted.

    The set is gathered by an aggregate and becomes a regular-expression
    literal. Falls back to the default set when
    the list is absent.
    """
    chars = entries(side, list_name).select(F.explode(F.split(F.col("entry"), "")).alias("c")).where(F.col("c") != "")
    # There are no more distinct characters than Unicode has.
    found = chars.agg(F.array_join(F.sort_array(F.collect_set("c")), "")).first()[0]
    return found or DEFAULT_DELIMITERS
