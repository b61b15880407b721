"""Comma-separated vector lines: ``name,f1,...,fn`` and ``f1,...,fn,label``.

There is no header and no quoting. A malformed line (wrong field count, a
non-numeric feature, an empty name) gives no row and is quarantined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.ids import parse_number

CAR_FEATURES = 6
SAMPLE_FEATURES = 8


def _numbers(fields, start: int, count: int):
    """Parsed doubles of ``count`` fields from 1-based ``start``, trimmed of spaces."""
    part = F.slice(fields, start, count)
    return F.transform(part, lambda f: parse_number(F.trim(f)))


def parse_named_vectors(lines: DataFrame, width: int = CAR_FEATURES) -> DataFrame:
    """Add ``name``, ``features`` and ``valid`` to ``name,f1,...,f<width>`` lines."""
    fields = F.split(F.col("line"), ",")
    parsed = lines.select("*", fields.alias("_f"))
    parsed = parsed.select(
        "*",
        F.get("_f", 0).alias("name"),
        _numbers(F.col("_f"), 2, width).alias("features"),
    )
    valid = (
        (F.size("_f") == width + 1)
        & (F.col("name") != "")
        & F.forall("features", lambda x: x.isNotNull())
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")


def named_vectors(lines: DataFrame, width: int = CAR_FEATURES) -> DataFrame:
    """``line_id, name, features`` of every valid line."""
    return parse_named_vectors(lines, width).where("valid").select("line_id", "name", "features")


def malformed_named_vectors(lines: DataFrame, width: int = CAR_FEATURES) -> DataFrame:
    return parse_named_vectors(lines, width).where(~F.col("valid")).select(*lines.columns)


def parse_labeled_vectors(lines: DataFrame, width: int = SAMPLE_FEATURES) -> DataFrame:
    """Add ``features``, ``label`` and ``valid`` to ``f1,...,f<width>,last`` lines.

    Training lines (``split = 'train'``) need a last field of 0 or 1, the label;
    for other splits the last field is ignored and the label is NULL.
    """
    fields = F.split(F.col("line"), ",")
    parsed = lines.select("*", fields.alias("_f"))
    last = F.trim(F.get("_f", width))
    is_train = F.col("split") == "train"
    parsed = parsed.select(
        "*",
        _numbers(F.col("_f"), 1, width).alias("features"),
        F.when(is_train & last.isin("0", "1"), last.cast("double")).alias("label"),
    )
    valid = (
        (F.size("_f") == width + 1)
        & F.forall("features", lambda x: x.isNotNull())
        & (~is_train | F.col("label").isNotNull())
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")


def labeled_vectors(lines: DataFrame, width: int = SAMPLE_FEATURES) -> DataFrame:
    """``line_id, split, features, label`` of every valid line."""
    return parse_labeled_vectors(lines, width).where("valid").select("line_id", "split", "features", "label")


def malformed_labeled_vectors(lines: DataFrame, width: int = SAMPLE_FEATURES) -> DataFrame:
    return parse_labeled_vectors(lines, width).where(~F.col("valid")).select(*lines.columns)
