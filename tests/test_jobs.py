"""Strict line parsers, jobs that write their results, and repeatable models."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sparktally.functions.text import java_trim
from sparktally.operators import graph as G
from sparktally.operators import ml
from sparktally.operators.cells import plain_text
from sparktally.plans import cells, graphs, links, vectors
from sparktally.sources import graphs as graph_source
from sparktally.sources import links as link_source
from sparktally.sources import vectors as vector_source


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_a_carriage_return_makes_a_line_malformed(spark):
    assert link_source.malformed_link_lines(_lines(spark, ["1: 2 3\r", "1: 2 3"])).count() == 1
    assert graph_source.malformed_vertex_lists(_lines(spark, ["1 2 3\r", "1 2 3\n", "1 2"])).count() == 2
    car = "a car,1,2,3,4,5,6"
    assert vector_source.malformed_named_vectors(_lines(spark, [car + "\r", car])).count() == 1
    trimmed = spark.createDataFrame([(" \x01word\x02 ",)], "w string").select(java_trim(F.col("w")).alias("w"))
    assert trimmed.first().w == "word\x02 "


def test_weighted_lines_are_exactly_one_array_of_numbers(spark):
    bad = ['["1",0,[["2","3"]]]', "['1',0,[]]", '[1,0,"[[2,3]]"]', "[1,0,[[2,1]]] junk", "[1,0,[[2,1]]]]", "[1,0,[]],[2,0,[]]", "[1,0]"]
    good = ["[1,0,[[2,1]]]", " [1, 0.0, [[2, 1.5e1], [3, 0]]]", "[-1,0,[]]"]
    found = graph_source.malformed_weighted_lines(_lines(spark, bad + good)).collect()
    assert sorted(r.line_id for r in found) == list(range(len(bad)))


def test_a_vertex_heading_most_edges_is_spread(spark):
    edges = spark.range(20_000).select(F.when(F.col("id") % 5 < 2, 7).otherwise(F.col("id")).alias("src"), (F.col("id") + 50_000).alias("dst"))
    pairs = G.adjacency_rows(edges)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.index("Exchange hashpartitioning(src") :]
    assert "HashAggregate" in before
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    sizes = G.adjacency_rows(edges).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    spark.conf.unset("spark.sql.adaptive.enabled")
    assert sizes.max() < 2 * sizes.mean()
    labels = G.connected_components(edges).where("id = 50000 or id = 7").collect()
    assert {r.component for r in labels} == {7}


def test_writing_jobs_return_what_they_wrote(spark, odd, work_dir):
    for name, job, plain in [
        ("orphans", links.orphan_pages_job, links.orphan_pages),
        ("missing", links.missing_pages_job, links.missing_pages),
        ("league", links.popularity_league_job, links.popularity_league),
        ("positions", links.league_positions_job, links.league_positions),
        ("friends", graphs.friend_edges_job, graphs.friend_edges),
        ("components", graphs.connected_components_job, graphs.connected_components),
    ]:
        got = job(spark, odd, f"{work_dir}/{name}")
        assert sorted(map(str, got.collect())) == sorted(map(str, plain(spark, odd).collect())), name
        with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
            job(spark, odd, f"{work_dir}/{name}")


def test_degrees_add_up(spark, odd):
    rows = graphs.friend_degree_distribution(spark, odd).collect()
    assert sum(r.vertices for r in rows) == graphs.connected_components(spark, odd).count()
    assert sum(r.vertices * r.degree for r in rows) % 2 == 0


def test_put_history_agrees_with_current_values(spark, odd):
    history = cells.cell_put_history(spark, odd)
    key = ["row_key", "family", "qualifier", "value"]
    newest = history.where("pos = 1 and value is not null").select(*key)
    assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, cells.cell_current_values(spark, odd).select(*key).collect()))
    assert history.where("late is null or repeated is null").count() == 0


def test_bulk_load_of_a_wide_table(spark, work_dir):
    wide = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    rows = [(1, "Ann ", 3, -44.0, None), (2, "", None, 123456789.5, "X")]
    spark.createDataFrame(rows, wide).write.parquet(f"{work_dir}/customer.parquet")
    got = {tuple(r) for r in cells.bulk_load_cells(spark, work_dir, f"{work_dir}/table").collect()}
    assert got == {
        ("row1", "personal", "name", "Ann "), ("row1", "personal", "nation", "3"), ("row1", "professional", "balance", "-44.0"),
        ("row2", "personal", "name", ""), ("row2", "professional", "balance", "123456789.5"), ("row2", "professional", "segment", "X"),
    }
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        cells.bulk_load_cells(spark, work_dir, f"{work_dir}/table")
    with pytest.raises(ValueError, match="undeclared"):
        cells.bulk_load_cells(spark, work_dir, f"{work_dir}/other", {"c_name": ("misc", "name")})


def test_doubles_become_plain_decimals(spark):
    numbers = [1.5e21, 1e-19, -2.5e-7, 1e7, 123456789.5, -9.87654321e15, 5e-324, 1.7976931348623157e308, 0.0, 12.5, 1.25e8]
    frame = spark.createDataFrame([(x,) for x in numbers], "x double")
    texts = [r["t"] for r in frame.select(plain_text(frame, "x").alias("t")).collect()]
    assert [float(t) for t in texts] == numbers
    assert all(re.fullmatch(r"-?[0-9]+\.[0-9]+", t) for t in texts) and texts[:4] == ["1500000000000000000000.0", "0." + "0" * 18 + "1", "-0.00000025", "10000000.0"]


def test_models_do_not_depend_on_the_session(spark, odd):
    cars, samples = vectors.car_vectors(spark, odd), vectors.sample_vectors(spark, odd).where("label is not null")
    found = set()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in (5, 8, 16):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        forest = ml.fit_forest(samples).model
        found.add((str(ml.fit_kmeans(cars).centroids), forest.toDebugString.split("\n", 1)[1]))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 1


def test_model_and_road_jobs_write_their_results(spark, odd, work_dir):
    def lines(folder):
        return sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{work_dir}/{folder}").collect())

    vectors.kmeans_job(spark, odd, f"{work_dir}/cars")
    assert lines("cars/clusters") == sorted(r.line for r in vectors.cluster_output_lines(spark, odd).collect())
    centroids = spark.read.parquet(f"{work_dir}/cars/centroids").collect()
    assert len(centroids) == len(lines("cars/clusters")) and all(len(r.features) == 6 for r in centroids)

    vectors.forest_job(spark, odd, f"{work_dir}/samples")
    assert lines("samples") == sorted(r.line for r in vectors.prediction_output_lines(spark, odd).collect())

    edges = graphs.road_edges_job(spark, odd, f"{work_dir}/roads")
    assert edges.exceptAll(graphs.road_edges(spark, odd)).isEmpty() and edges.count() == graphs.road_edges(spark, odd).count()
    bad = spark.read.parquet(f"{work_dir}/roads/quarantine")
    assert bad.count() == graphs.malformed_road_lines(spark, odd).count() > 0
    with pytest.raises(ValueError, match="malformed road line"):
        graphs.road_edges_job(spark, odd, f"{work_dir}/strict", fail_on_malformed=True)

    graphs.distances_job(spark.createDataFrame([(1, 0.0), (2, 1.5), (3, None)], "id long, dist double"), f"{work_dir}/paths")
    assert [x.rstrip("\t") for x in lines("paths")] == ["1\t0.0", "2\t1.5", "3"]


def test_long_rows_are_not_broadcast(spark, monkeypatch):
    from sparktally import session

    few = spark.createDataFrame([("x" * 500,), (None,)], "word string")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(session.broadcast_if_small(few)) and hinted(session.broadcast_if_small(few.limit(0)))
    assert not hinted(session.broadcast_if_small(few, 1))
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 400)
    assert not hinted(session.broadcast_if_small(few))
