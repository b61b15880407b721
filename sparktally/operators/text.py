"""Tokenizing, normalising, stop-word filtering, counting and top-k of words.

The whole chain is one Spark plan: scan, generate, filter, partial
aggregate, exchange, final aggregate and, for top-k, a bounded
``TakeOrderedAndProject``. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.text import (
    DEFAULT_DELIMITERS,
    delimiter_tokens,
    normalize_word,
    sentence_words,
)
from sparktally.session import broadcast_if_small


def tokenize(
    lines: DataFrame,
    key: str,
    text: str = "line",
    delimiters: str = DEFAULT_DELIMITERS,
    out: str = "token",
) -> DataFrame:
    """One row per token: ``key``, ``tok_pos`` (0-based within its line), token."""
    return lines.select(
        key, F.posexplode(delimiter_tokens(F.col(text), delimiters)).alias("tok_pos", out)
    )


def split_sentences(events: DataFrame, key: str, text: str = "sentence", out: str = "word") -> DataFrame:
    """One row per sentence word, case kept: ``key``, ``tok_pos``, word."""
    return events.select(key, F.posexplode(sentence_words(F.col(text))).alias("tok_pos", out))


def normalize(tokens: DataFrame, token: str = "token", out: str = "word") -> DataFrame:
    """Trim, lower-case and drop tokens that become empty; other columns kept."""
    cols = [c for c in tokens.columns if c != token]
    normalized = tokens.select(*cols, normalize_word(F.col(token)).alias(out))
    return normalized.where(F.col(out) != "")


def drop_stopwords(words: DataFrame, stop: DataFrame, word: str = "word") -> DataFrame:
    """Anti join against the stop list, broadcast when the list is small."""
    stop_side = broadcast_if_small(stop.select(F.col("word").alias(word)))
    return words.join(stop_side, on=word, how="left_anti").select(*words.columns)


def count_words(words: DataFrame, word: str = "word") -> DataFrame:
    """``word, cnt`` per distinct word (partial aggregation happens map-side)."""
    return words.groupBy(word).agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def top_n(counts: DataFrame, n: int, order: list[Column], pos_order: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows by ``order`` with ``pos`` 1..n.

    The limit runs before numbering, so the planner keeps a per-task bounded
    top-k (``TakeOrderedAndProject``) and only ``n`` rows reach the final task.
    """
    kept = counts.orderBy(*order).limit(n)
    numbered = kept.withColumn("pos", F.row_number().over(Window.orderBy(*(pos_order or order))))
    return numbered.select(F.col("pos").cast("int").alias("pos"), *[c for c in counts.columns])


def top_words(counts: DataFrame, n: int = 10, later_wins: bool = True) -> DataFrame:
    """The ``n`` most frequent words; ties go to the later (or earlier) word."""
    tie = F.col("word").desc() if later_wins else F.col("word").asc()
    return top_n(counts, n, [F.col("cnt").desc(), tie])


STAT_NAMES = ("Mean", "Sum", "Min", "Max", "Var")


def integer_stats(counts: DataFrame, value: str = "cnt") -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of a column, one ``(stat, value)`` row each.

    ``Mean = Sum div n`` and ``Var = sum((x - Mean)^2) div n`` around the
    truncated mean, computed in one pass as
    ``(sumsq - 2*Mean*Sum + n*Mean^2) div n`` in 38-digit decimals so no
    square overflows. No input rows gives no output rows.
    """
    x = F.col(value).cast("decimal(38,0)")
    agg = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("s"),
        F.sum(x * x).alias("sq"),
        F.min(value).alias("mn"),
        F.max(value).alias("mx"),
    ).where(F.col("n") > 0)
    mean = F.expr("s div n").cast("decimal(38,0)")
    with_mean = agg.withColumn("mean", mean)
    var = F.expr("(sq - 2 * mean * s + n * mean * mean) div n")
    stats = with_mean.select(
        F.col("mean").cast("bigint").alias("Mean"),
        F.col("s").cast("bigint").alias("Sum"),
        F.col("mn").cast("bigint").alias("Min"),
        F.col("mx").cast("bigint").alias("Max"),
        var.cast("bigint").alias("Var"),
    )
    return stats.unpivot([], list(STAT_NAMES), "stat", "value")
