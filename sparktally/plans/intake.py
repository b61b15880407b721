"""Intake check: how many lines of each parsed input are valid."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.plans.links import MalformedInputError
from sparktally.sources import graphs, links, tables, vectors

PARSERS = {
    "link_lines": links.parse_link_lines,
    "friend_lines": graphs.parse_vertex_lists,
    "road_lines": graphs.parse_weighted_lines,
    "car_lines": vectors.parse_named_vectors,
    "sample_lines": vectors.parse_labeled_vectors,
}


def input_audit(spark: SparkSession, folder: str, fail_on: Collection[str] = ()) -> DataFrame:
    """``input, lines, valid, malformed`` of every parsed input table.

    Malformed lines are skipped by the jobs. For inputs named in ``fail_on``
    they raise :class:`MalformedInputError` instead, with the first one's id.
    """
    unknown = sorted(set(fail_on) - set(PARSERS))
    if unknown:
        raise ValueError(f"unknown inputs: {', '.join(unknown)}")
    parsed = {name: parse(tables.read_table(spark, folder, name)) for name, parse in PARSERS.items()}
    for name in fail_on:
        first = parsed[name].where(~F.col("valid")).agg(F.min("line_id")).first()[0]
        if first is not None:
            raise MalformedInputError(f"malformed line {first} in {name}")
    counts = [
        lines.agg(
            F.lit(name).alias("input"), F.count(F.lit(1)).alias("lines"),
            F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("malformed"),
        )
        for name, lines in parsed.items()
    ]
    return reduce(DataFrame.unionByName, counts)
