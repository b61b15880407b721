"""Small hand-checked cases for each operator family, built inside the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktally.functions.text import DEFAULT_DELIMITERS
from sparktally.operators import cells as C
from sparktally.operators import graph as G
from sparktally.operators import links as L
from sparktally.operators import ml, text
from sparktally.sources import graphs as graph_source
from sparktally.sources import links as link_source
from sparktally.sources import side_lists

TITLES = ["The_Red_River", "Red_Sea_(river)", "red-river,RED", "A_Zoo", "Ant"]
LINKS = ["1: 2 9 10", "2: 9 10 2", "3: 2 2", "4: 4", "5:"]

def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture
def title_counts(spark):
    stop = spark.createDataFrame([("a",), ("the",)], "word string")
    tokens = text.tokenize(_lines(spark, TITLES), "line_id", "line", DEFAULT_DELIMITERS)
    return text.count_words(text.drop_stopwords(text.normalize(tokens), stop))


def test_title_word_counts(title_counts):
    assert _as_dict(title_counts, "word", "cnt") == {"red": 4, "river": 3, "ant": 1, "sea": 1, "zoo": 1}


def test_top_words_tie_rules(title_counts):
    later = text.top_words(title_counts, 3, later_wins=True).orderBy("pos").collect()
    earlier = text.top_words(title_counts, 3, later_wins=False).orderBy("pos").collect()
    assert [r.word for r in later] == ["red", "river", "zoo"]
    assert [r.word for r in earlier] == ["red", "river", "ant"]
    assert [r.pos for r in later] == [1, 2, 3]


def test_integer_statistics(title_counts):
    stats = text.integer_stats(text.top_words(title_counts, 3))
    assert _as_dict(stats, "stat", "value") == {"Mean": 2, "Sum": 8, "Min": 1, "Max": 4, "Var": 2}


def test_statistics_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "word string, cnt long")
    assert text.integer_stats(empty).count() == 0


@pytest.mark.parametrize(
    "line, words",
    [("well-known", ["well-known"]), ("a1b", ["a", "b"]), (" lead", ["lead"]), ("end.", ["end"]),
     ("", []), ("...", []), ("x|y İz", ["x|y", "İz"])],
)
def test_sentence_words(spark, line, words):
    df = spark.createDataFrame([(1, line)], "event_id long, sentence string")
    got = text.split_sentences(df, "event_id").orderBy("tok_pos").collect()
    assert [r.word for r in got] == words


def test_normalize_is_unicode_and_idempotent(spark):
    # Made-up tokens exercising controls, dotted capital I and final sigma.
    df = spark.createDataFrame([(1, 0, "\t İSTANBUL "), (1, 1, " \x01 "), (1, 2, "ΟΔΟΣ")], "line_id long, tok_pos int, token string")
    once = text.normalize(df)
    twice = text.normalize(once.withColumnRenamed("word", "token"))
    assert sorted(r.word for r in once.collect()) == ["i̇stanbul", "οδος"]
    assert sorted(r.word for r in twice.collect()) == sorted(r.word for r in once.collect())


def test_side_lists_are_cleaned(spark):
    side = spark.createDataFrame(
        [("stopwords", " The"), ("stopwords", "the"), ("stopwords", " "), ("league", " 42"), ("league", "0042"),
         ("league", "7x"), ("league", ""), ("league", "99999999999999999999"), ("delimiters", " ,")],
        "list_name string, entry string",
    )
    assert [r.word for r in side_lists.stop_words(side).collect()] == ["the"]
    assert [r.page for r in side_lists.league_pages(side).collect()] == [42]
    assert set(side_lists.delimiter_set(side)) == {" ", ","}


@pytest.fixture
def link_graph(spark):
    return link_source.link_edges(_lines(spark, LINKS))


@pytest.fixture
def league(spark):
    return spark.createDataFrame([(p,) for p in [1, 2, 9, 10, 77]], "page long")


def test_in_degree_and_orphans(link_graph):
    assert _as_dict(L.in_degree(link_graph), "page", "cnt") == {2: 4, 4: 1, 9: 2, 10: 2}
    assert sorted(r.page for r in L.orphans(link_graph).collect()) == [1, 3, 5]


def test_top_linked_compares_ids_as_text(link_graph):
    top = L.top_linked(L.in_degree(link_graph), 2).orderBy("pos").collect()
    assert [r.page for r in top] == [2, 9]


def test_league(link_graph, league):
    deg = L.league_in_degree(link_graph, league)
    assert _as_dict(deg, "page", "cnt") == {1: 0, 2: 4, 9: 2, 10: 2}
    assert _as_dict(L.rank_below(deg), "page", "rnk") == {1: 0, 9: 1, 10: 1, 2: 3}
    linked = L.in_league(L.in_degree(link_graph), "page", league)
    assert _as_dict(L.positions(linked), "page", "pos") == {10: 0, 9: 1, 2: 2}


def test_malformed_link_lines(spark):
    # Made-up dirty lines: blank, missing colon, letter, overflow, tabs.
    lines = [" 1:\t2  3 ", "", None, "7 8", "7: 8x", "7: 99999999999999999999", "0042:0007", "5:"]
    df = _lines(spark, lines)
    edges = link_source.link_edges(df).collect()
    assert sorted((r.src, r.dst) for r in edges if r.dst is not None) == [(1, 2), (1, 3), (42, 7)]
    assert [r.src for r in edges if r.dst is None] == [5]
    bad = sorted(r.line_id for r in link_source.malformed_link_lines(df).collect())
    assert bad == [1, 2, 3, 4, 5]


def test_components_and_hops(link_graph):
    comps = _as_dict(G.connected_components(link_graph), "id", "component")
    assert comps == {1: 1, 2: 1, 3: 1, 9: 1, 10: 1, 4: 4, 5: 5}
    hops = _as_dict(G.shortest_paths(link_graph, 1), "id", "dist")
    assert hops == {1: 0, 2: 1, 9: 1, 10: 1, 3: None, 4: None, 5: None}


def _union_find_components(pairs: list[tuple[int, int | None]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for src, dst in pairs:
        for v in (src, dst):
            if v is not None:
                parent.setdefault(v, v)
        if dst is not None:
            a, b = find(src), find(dst)
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def test_components_of_a_long_chain_match_union_find(spark, monkeypatch):
    import random

    rng = random.Random(7)
    # A 600-vertex chain numbered so the smallest id sits in the middle, edges
    # in both directions, plus repeats, self-loops, a lone vertex and a second
    # component joined at random.
    order = list(range(1000, 1300)) + [3] + list(range(2000, 2300))
    pairs: list[tuple[int, int | None]] = []
    for a, b in zip(order, order[1:]):
        pairs.append((a, b) if rng.random() < 0.5 else (b, a))
    pairs += [pairs[5], pairs[5], (1100, 1100), (77, None), (500, 501), (502, 500), (501, 501)]
    rng.shuffle(pairs)
    rounds = []
    advance = G._State.advance

    def counted(self, merged, max_rounds, what):
        advance(self, merged, max_rounds, what)
        rounds.append(self.rounds)

    monkeypatch.setattr(G._State, "advance", counted)
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = _as_dict(G.connected_components(edges), "id", "component")
    assert got == _union_find_components(pairs)
    assert len(rounds) < 40


def test_missing_source_leaves_everything_unreachable(link_graph):
    assert {r.dist for r in G.shortest_paths(link_graph, 77).collect()} == {None}


def test_three_costs_prefer_three_routes(spark):
    # A one-way ring of ten-numbered stops, each a quarter away from the next, and
    # a direct but dear road from the first stop to the last.
    stops = list(range(10, 90, 10))
    ring = {a: [(b, 0.25)] for a, b in zip(stops, stops[1:])}
    ring[10].append((80, 9.5))
    ring[80] = []
    lines = _lines(spark, [f"[{v},0,{[list(e) for e in out]}]" for v, out in ring.items()])
    assert graph_source.malformed_weighted_lines(lines).count() == 0
    edges = graph_source.weighted_edges(lines)
    hops = _as_dict(G.shortest_paths(edges, 10), "id", "dist")
    weight = _as_dict(G.shortest_paths(edges, 10, F.col("weight"), dist_type="double"), "id", "dist")
    entered = _as_dict(G.shortest_paths(edges, 10, F.col("dst")), "id", "dist")
    assert (hops[80], weight[80], entered[80]) == (1, 0.25 * 7, 80)
    assert (hops[70], weight[70], entered[70]) == (6, 0.25 * 6, sum(range(20, 80, 10)))


def test_negative_weights_are_malformed(spark):
    lines = _lines(spark, ["[1,0,[[2,-1]]]", "[1,0,[[2,1e2]]]", "[1.5,0,[]]", "[1,0,[[2,1]],5]", "[1,0,[]]"])
    assert sorted(r.line_id for r in graph_source.malformed_weighted_lines(lines).collect()) == [0, 2, 3]
    rows = graph_source.weighted_edges(lines).orderBy("line_id").collect()
    assert [(r.dst, r.weight) for r in rows] == [(2, 100.0), (None, None)]


def test_vertex_lists(spark):
    lines = _lines(spark, ["1 2 3", "4", "\t5 6 ", "7 x", "", None, "8  9  9"])
    edges = graph_source.vertex_list_edges(lines).collect()
    assert sorted((r.src, r.dst) for r in edges if r.dst is not None) == [(1, 2), (1, 3), (5, 6), (8, 9), (8, 9)]
    assert [r.src for r in edges if r.dst is None] == [4]


def test_later_batches_replace_cells_of_a_stored_table(spark, work_dir):
    # A made-up stock list: every batch counts the shelves of one aisle again.
    schema = "put_id long, batch_no long, row_key string, family string, qualifier string, value string"
    count = lambda batch, aisle, n: [
        (100 * batch + shelf, batch, f"shelf{shelf}", "stock", aisle, str(n + shelf)) for shelf in range(5)
    ]
    table = C.CellTable.create(spark, f"{work_dir}/stock", ["stock", "price"])
    with pytest.raises(Exception):
        C.CellTable.create(spark, f"{work_dir}/stock", ["stock"])
    table.put(spark.createDataFrame(count(1, "left", 10) + count(1, "right", 20), schema))
    table.put(spark.createDataFrame([*count(2, "left", 30), (999, 2, "shelf0", "colour", "left", "red")], schema))
    got = {r.row_key: (r.left, r.right) for r in table.scan({"left": ("stock", "left"), "right": ("stock", "right")}).collect()}
    assert got == {f"shelf{s}": (str(30 + s), str(20 + s)) for s in range(5)}
    assert [r.put_id for r in table.rejected().collect()] == [999]
    assert {r.row_key: r.cells for r in table.family("stock").collect()}["shelf4"] == {"left": "34", "right": "24"}
    assert table.family("price").count() == 0


def test_cell_winner_ties_and_nulls(spark):
    schema = "put_id long, batch_no long, row_key string, family string, qualifier string, value string"
    puts = spark.createDataFrame(
        [(1, 2, "r", "personal", "hero", "old"), (2, 2, "r", "personal", "hero", "new"),
         (3, 1, "r", "personal", "hero", "stale"), (4, 3, "r", "personal", "city", None),
         (5, 1, "r", "personal", "city", "x")],
        schema,
    )
    cells = C.current_cells(puts).collect()
    assert [(r.qualifier, r.value, r.batch_no) for r in cells] == [("hero", "new", 2)]


def test_kmeans_separates_blobs(spark):
    points = spark.createDataFrame(
        [(1, "a", [0.0, 0.0]), (2, "b", [0.0, 1.0]), (3, "c", [10.0, 10.0]), (4, "d", [10.0, 11.0])],
        "line_id long, name string, features array<double>",
    )
    fit = ml.fit_kmeans(points, k=2, seed=0)
    groups = {tuple(r.members) for r in ml.cluster_members(ml.assign(points, fit.centroids)).collect()}
    assert groups == {("a", "b"), ("c", "d")}
    assert sorted(map(tuple, fit.centroids)) == [(0.0, 0.5), (10.0, 10.5)]


def test_nearest_centroid_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([([1.0],)], "features array<double>")
    got = df.select(ml.nearest_centroid(F.col("features"), [[2.0], [0.0]]).alias("c")).collect()
    assert got[0].c == 0


def _dijkstra(pairs: list[tuple[int, int, float]], source: int) -> dict[int, float | None]:
    import heapq

    adj: dict[int, list[tuple[int, float]]] = {}
    verts = set()
    for a, b, w in pairs:
        adj.setdefault(a, []).append((b, w))
        verts |= {a, b}
    dist: dict[int, float] = {}
    heap = [(0.0, source)] if source in verts else []
    while heap:
        d, v = heapq.heappop(heap)
        if v in dist:
            continue
        dist[v] = d
        for u, w in adj.get(v, []):
            if u not in dist:
                heapq.heappush(heap, (d + w, u))
    return {v: dist.get(v) for v in verts}


@pytest.mark.parametrize("limit", [1_000_000, 3])
def test_shortest_paths_match_dijkstra_with_and_without_broadcast(spark, monkeypatch, limit):
    import random

    rng = random.Random(11)
    # A random directed graph with repeated edges, zero weights and self-loops.
    pairs = [(rng.randrange(40), rng.randrange(40), float(rng.choice([0, 1, 2, 5, 0.5]))) for _ in range(160)]
    pairs += [pairs[0], (3, 3, 1.0)]
    monkeypatch.setattr(G, "BROADCAST_ROW_LIMIT", limit)
    edges = spark.createDataFrame(pairs, "src long, dst long, weight double")
    got = _as_dict(G.shortest_paths(edges, 0, F.col("weight"), dist_type="double"), "id", "dist")
    want = _dijkstra(pairs, 0)
    assert got.keys() == want.keys()
    for v, d in want.items():
        assert (got[v] is None and d is None) or abs(got[v] - d) < 1e-9


def test_components_match_union_find_when_offers_are_shuffled(spark, monkeypatch):
    import random

    rng = random.Random(5)
    pairs: list[tuple[int, int | None]] = [(rng.randrange(60), rng.randrange(60)) for _ in range(50)]
    pairs += [(70, None), (71, 71)]
    monkeypatch.setattr(G, "BROADCAST_ROW_LIMIT", 3)
    got = _as_dict(G.connected_components(spark.createDataFrame(pairs, "src long, dst long")), "id", "component")
    assert got == _union_find_components([(a, None if b == a else b) for a, b in pairs])
