"""Rounds over graphs too large for broadcasts: same results, and edges stay in place."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparktally.operators import graph


@pytest.fixture
def edges(spark):
    rng = random.Random(8)
    # Vertex 1 heads a third of all edges.
    rows = [(1, k) for k in range(2, 300)] + [(rng.randrange(1, 400), rng.randrange(1, 400)) for _ in range(600)]
    return spark.createDataFrame([*rows, (900, None), (901, 902)], "src bigint, dst bigint")


def results(edges):
    ranks = graph.page_rank(edges).select("id", F.round("rank", 9)).collect()
    return [sorted(map(tuple, rows)) for rows in (graph.connected_components(edges).collect(), graph.shortest_paths(edges, 5).collect(), ranks)]


def test_large_graphs_give_the_same_results(spark, monkeypatch, edges):
    small = results(edges)
    monkeypatch.setattr(graph, "BROADCAST_ROW_LIMIT", 10)
    assert results(edges) == small


def test_a_large_frontier_moves_to_the_edges(spark, monkeypatch, edges):
    monkeypatch.setattr(graph, "BROADCAST_ROW_LIMIT", 0)
    placed = graph._Edges(edges.where("dst is not null"), 400)
    sizes = [r["n"] for r in placed.edges.where("src = 1").groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) > 2 and max(sizes) < 200
    frontier = edges.select(F.col("src").alias("id")).distinct()
    joined = placed.meet(frontier, False)
    assert joined.count() == edges.where("dst is not null").count()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "Scan ExistingRDD" in line and "slice#" in line)
    above = []  # the steps between the edges and their join, from the scan up
    depth = lines[scan].index("Scan")
    for line in reversed(lines[:scan]):
        place = len(line) - len(line.lstrip(" :+-"))
        if place < depth:
            above.append(line)
            depth = place
            if "SortMergeJoin" in line:
                break
    assert "SortMergeJoin" in above[-1] and not any("Exchange" in line for line in above), plan


def test_labels_pass_along_few_edges(spark, monkeypatch):
    passed = []

    class Counted(graph._Edges):
        def __init__(self, edges, vertex_count):
            passed.append(edges.count())
            super().__init__(edges, vertex_count)

    monkeypatch.setattr(graph, "_Edges", Counted)
    # Two groups in which all know each other, joined by one edge.
    pairs = [(a + k, b + k) for k in (0, 100) for a in range(1, 40) for b in range(1, a)] + [(30, 130), (200, None)]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()))
    assert got == {v: 200 if v == 200 else 1 for pair in pairs for v in pair if v is not None}
    assert sum(passed) < 4 * len(got)


def test_contracted_groups_are_the_components(spark, edges):
    pairs = edges.where("dst is not null and src % 7 < 2 and dst % 5 < 2").select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst"))
    want = {r for r in map(tuple, graph.connected_components(pairs).collect())}
    lone = {(r["src"], r["src"]) for r in pairs.where("src = dst").collect()}
    got = list(map(tuple, graph.contracted_components(pairs).collect()))
    assert len(got) == len(set(got)) and want - lone <= set(got) <= want
    assert graph.contracted_components(pairs.limit(0)).count() == 0


def test_ranks_caught_by_a_page_settle_in_few_rounds(spark):
    # Page 1 links only to itself; plain rounds would shrink what it passes on by 15 % each.
    rows = [(1, 1)] + [(k, 1) for k in range(2, 59)]
    ranks = dict(map(tuple, graph.page_rank(spark.createDataFrame(rows, "src bigint, dst bigint"), max_rounds=8).collect()))
    own = 0.15 / 58
    want = {1: own * (1 + 57 * 0.85) / 0.15} | dict.fromkeys(range(2, 59), own)
    assert ranks.keys() == want.keys() and all(abs(ranks[k] - want[k]) <= 1e-3 * want[k] for k in want)
