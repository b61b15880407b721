"""Groups, cores and backbones of graphs, compared with plain algorithms on small random graphs."""

from __future__ import annotations

import os
import random

import pytest

from sparktally.operators import graph
from sparktally.plans import graphs


def reachable(targets, start):
    seen, open_ = {start}, [start]
    while open_:
        new = targets.get(open_.pop(), set()) - seen
        seen |= new
        open_ += new
    return seen


def strong(edges, ids):
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    reach = {v: reachable(out, v) for v in ids}
    return sorted((v, min(u for u in reach[v] if v in reach[u])) for v in ids)


def cores(edges, ids):
    friends = {v: set() for v in ids}
    for a, b in edges:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    core, k = {}, 0
    while friends:
        v = min(friends, key=lambda u: len(friends[u]))
        core[v] = k = max(k, len(friends[v]))
        for u in friends.pop(v):
            friends[u].discard(v)
    return sorted(core.items())


def forest(roads):
    label = {v: v for a, b, _ in roads for v in (a, b)}

    def find(v):
        while label[v] != v:
            v = label[v]
        return v

    kept = []
    for w, a, b in sorted((w, a, b) for a, b, w in roads):
        if find(a) != find(b):
            label[find(a)] = find(b)
            kept.append((a, b, w))
    return sorted(kept)


@pytest.mark.parametrize("n", [0, 90, 160])
def test_results_equal_plain_algorithms(spark, n):
    rng = random.Random(n)
    # Rings joined by one-way edges, a chain, a dense part and a lone vertex.
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(n)]
    edges += [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(300 + k, 301 + k) for k in range(12)] + [(204, 300), (5, 200)]
    edges += [(a, b) for a in range(400, 408) for b in range(400, a)]
    ids = {v for edge in edges for v in edge} | {999}
    frame = spark.createDataFrame([*edges, *edges[:5], (999, None)], "src bigint, dst bigint").repartition(3)
    assert sorted(map(tuple, graph.strong_components(frame).collect())) == strong(edges, ids)
    assert sorted(map(tuple, graph.core_numbers(graph.adjacency_rows(frame)).collect())) == cores(edges, ids)
    roads = {(min(e), max(e)): float(rng.randrange(4)) for e in edges if e[0] != e[1]}
    roads = [(a, b, w) for (a, b), w in roads.items()]
    got = graph.spanning_forest(spark.createDataFrame(roads, "a bigint, b bigint, weight double"))
    assert sorted(map(tuple, got.collect())) == forest(roads)


def test_round_limits_raise(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(20, 0)], "src bigint, dst bigint")
    with pytest.raises(graph.NoConvergenceError):
        graph.strong_components(chain, max_rounds=2)
    path = graph.adjacency_rows(chain.where("src < 20"))
    with pytest.raises(graph.NoConvergenceError):
        graph.core_numbers(path, max_rounds=2)


def test_jobs_on_dirty_tables(spark, odd, work_dir):
    edges = graphs.link_edges(spark, odd).select("src", "dst").collect()
    ids = {v for e in edges for v in e if v is not None}
    got = graphs.link_strong_components_job(spark, odd, os.path.join(work_dir, "groups"))
    groups = dict(map(tuple, got.collect()))
    assert set(groups) == ids and all(groups[c] == c <= v for v, c in groups.items())
    lines = spark.read.text(os.path.join(work_dir, "groups")).collect()
    assert {r["value"] for r in lines} == {f"{v}\t{c}" for v, c in groups.items()}
    roads = {}
    for r in graphs.road_edges(spark, odd).where("dst is not null and src <> dst").collect():
        ends = min(r["src"], r["dst"]), max(r["src"], r["dst"])
        roads[ends] = min(r["weight"], roads.get(ends, r["weight"]))
    assert sorted(map(tuple, graphs.road_backbone(spark, odd).collect())) == forest([(*e, w) for e, w in roads.items()])
    assert graphs.friend_cores(spark, odd).where("core < 0").isEmpty()
