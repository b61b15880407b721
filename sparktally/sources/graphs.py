"""Graph line formats: whitespace vertex lists and weighted JSON vertex lines.

* ``id n1 n2 ...``: a vertex then its neighbours, separated by spaces or tabs.
* ``[id, value, [[dst, weight], ...]]``: a vertex, its value and weighted
  out-edges; weights must be non-negative.

Both readers return one edge row per neighbour (NULL ``dst`` for a vertex
without edges) and a quarantine of the lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.ids import parse_id
from sparktally.functions.text import trim_blanks

# A trimmed vertex-list line holds only digits and blanks and starts with a digit.
VERTEX_LIST_SHAPE = r"^[0-9][0-9 \t]*\z"
JSON_INTEGER = r"^-?[0-9]+\z"
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A weighted line is made of nothing but numbers, brackets, commas and blanks.
WEIGHTED_SHAPE = r"^[-+0-9.eE,\[\] \t]*\z"


def parse_vertex_lists(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ids`` (array of bigint: vertex then neighbours) and ``valid``."""
    trimmed = trim_blanks(F.col(line))
    ids = F.transform(F.split(trimmed, r"[ \t]+"), lambda t: parse_id(t))
    parsed = lines.withColumn("_shape", F.coalesce(trimmed.rlike(VERTEX_LIST_SHAPE), F.lit(False)))
    parsed = parsed.withColumn("ids", F.when(F.col("_shape"), ids))
    valid = F.col("_shape") & F.coalesce(F.forall("ids", lambda i: i.isNotNull()), F.lit(False))
    return parsed.withColumn("valid", valid).drop("_shape")


def vertex_list_edges(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """``line_id, src, dst`` per neighbour token of every valid line."""
    parsed = parse_vertex_lists(lines).where("valid")
    return parsed.select(
        key,
        F.get("ids", 0).alias("src"),
        F.explode_outer(F.slice("ids", 2, F.size("ids"))).alias("dst"),
    )


def malformed_vertex_lists(lines: DataFrame) -> DataFrame:
    return parse_vertex_lists(lines).where(~F.col("valid")).select(*lines.columns)


def _json_int(text: Column) -> Column:
    return F.when(text.rlike(JSON_INTEGER), text.try_cast("bigint"))


def _json_number(text: Column) -> Column:
    return F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def parse_weighted_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``src``, ``value``, ``pairs`` (array of struct dst, weight) and ``valid``."""
    # The JSON reader stops at the end of the first value, so a line is read as
    # one element of a longer array: text after it then breaks the array.
    whole = F.from_json(F.concat(F.lit("["), F.col(line), F.lit(",7]")), "array<string>")
    sound = F.col(line).rlike(WEIGHTED_SHAPE) & (F.size("_whole") == 2) & (F.get("_whole", 1) == "7")
    parsed = lines.withColumn("_whole", whole)
    parsed = parsed.withColumn("_top", F.when(sound, F.from_json(F.get("_whole", 0), "array<string>"))).drop("_whole")
    parsed = parsed.withColumn("_raw_pairs", F.from_json(F.get("_top", 2), "array<array<string>>"))
    parsed = parsed.select(
        "*",
        _json_int(F.get("_top", 0)).alias("src"),
        _json_number(F.get("_top", 1)).alias("value"),
        F.transform(
            "_raw_pairs",
            lambda p: F.struct(
                F.when(F.size(p) == 2, _json_int(F.get(p, 0))).alias("dst"),
                F.when(F.size(p) == 2, _json_number(F.get(p, 1))).alias("weight"),
            ),
        ).alias("pairs"),
    )
    valid = (
        (F.size("_top") == 3)
        & F.col("src").isNotNull()
        & F.col("value").isNotNull()
        & F.col("_raw_pairs").isNotNull()
        & F.forall(
            "pairs",
            lambda p: p["dst"].isNotNull() & p["weight"].isNotNull() & (p["weight"] >= 0),
        )
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_top", "_raw_pairs")


def weighted_edges(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """``line_id, src, value, dst, weight`` per pair of every valid line."""
    parsed = parse_weighted_lines(lines).where("valid")
    exploded = parsed.select(key, "src", "value", F.explode_outer("pairs").alias("p"))
    return exploded.select(key, "src", "value", F.col("p.dst").alias("dst"), F.col("p.weight").alias("weight"))


def malformed_weighted_lines(lines: DataFrame) -> DataFrame:
    return parse_weighted_lines(lines).where(~F.col("valid")).select(*lines.columns)
