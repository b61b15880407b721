"""Iterative graph algorithms as loops of joins and aggregates.

Each round joins only the *frontier* (vertices whose value changed in the
previous round) to the edges, takes the best candidate per target with a
grouped ``min`` (partially aggregated map-side, so a vertex with a huge
in-degree does not make a hot reducer), and merges the candidates into the
vertex state in one join that also flags what changed. Only the number of
changed vertices reaches the driver.

The state of each round is cached, counted and then copied to the shared
checkpoint folder, which cuts the lineage: a lost executor costs at most one
round of recomputation. A round limit raises instead of
returning a partial answer.

When the frontier is small (its size is the count already taken) it is
broadcast, so the edge table is scanned in place with no shuffle and a
high-degree vertex costs no more than any other. A graph whose frontier may be
larger has its edges partitioned once, by source and slice, so that those of a
hot vertex lie in many partitions; in each round, only the frontier moves to them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpointed, checkpointed_as_dealt, shuffle_partitions

# Rounds between reliable checkpoints of the vertex state. Each round reads
# the previous state several times, so an uncut plan grows geometrically;
# copying the cached state out every round keeps plans flat and costs one
# write of the vertex table.
CHECKPOINT_EVERY = 1
# Edges of one vertex are cut up so that a partition holds about this many slices.
SLICES_PER_PARTITION = 8


class NoConvergenceError(RuntimeError):
    """An iteration did not settle within its round limit."""


class _State:
    """Vertex state ``id, value, changed`` carried from round to round."""

    def __init__(self, df: DataFrame):
        self.rounds = 0
        self.df, self.changed = self._keep(df, cut=True)

    @staticmethod
    def _keep(df: DataFrame, cut: bool) -> tuple[DataFrame, int]:
        """Cache ``df``, count its changed rows and, when ``cut``, checkpoint it.

        The count fills the cache, so the checkpoint only copies cached rows
        to the shared folder instead of evaluating the round again.
        """
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        changed = kept.where("changed").count()
        if cut:
            out = checkpointed(kept)
            kept.unpersist()
            kept = out
        return kept, changed

    def frontier(self) -> DataFrame:
        return self.df.where("changed").select("id", "value")

    def advance(self, merged: DataFrame, max_rounds: int, what: str) -> None:
        self.rounds += 1
        if self.rounds > max_rounds:
            raise NoConvergenceError(f"{what} did not settle within {max_rounds} rounds")
        old = self.df
        self.df, self.changed = self._keep(merged, cut=self.rounds % CHECKPOINT_EVERY == 0)
        old.unpersist()


class _Edges:
    """Edges ``src, dst, ...`` that every round reads where they lie."""

    def __init__(self, edges: DataFrame, vertex_count: int):
        self.edges, self.hot = edges, None
        if vertex_count <= BROADCAST_ROW_LIMIT:
            return  # every frontier is small
        parts = shuffle_partitions(edges.sparkSession)
        share = edges.count() // (SLICES_PER_PARTITION * parts) + 1
        degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("edges")).where(F.col("edges") > share)
        hot = degrees.select("src", F.ceil(F.col("edges") / share).alias("slices"))
        self.hot = F.broadcast(checkpointed(hot))  # at most SLICES_PER_PARTITION * parts rows
        piece = F.pmod(F.xxhash64("dst"), F.coalesce("slices", F.lit(1).cast("bigint"))).alias("slice")
        dealt = edges.join(self.hot, "src", "left").select(*edges.columns, piece).repartition(parts, "src", "slice")
        if edges.columns == ["src", "dst"]:  # a slice is one row, far smaller than a row for each edge
            dealt = dealt.groupBy("src", "slice").agg(F.collect_list("dst").alias("dsts"))
        self.edges = checkpointed_as_dealt(dealt)

    def meet(self, frontier: DataFrame, small: bool) -> DataFrame:
        """The edges that leave the vertices ``id`` of ``frontier``, with its columns."""
        if small or self.hot is None:
            side = F.broadcast(frontier)
            met = self.edges.join(side, self.edges["src"] == side["id"])
        else:
            slices = F.sequence(F.lit(0).cast("bigint"), F.coalesce("slices", F.lit(1).cast("bigint")) - 1)
            hot = self.hot.select(F.col("src").alias("id"), "slices")
            side = frontier.join(hot, "id", "left").withColumn("part", F.explode(slices)).drop("slices")
            met = self.edges.join(side.hint("merge"), (self.edges["src"] == side["id"]) & (self.edges["slice"] == side["part"]))
        return met.withColumn("dst", F.explode("dsts")).drop("dsts") if "dsts" in met.columns else met


def _offers(state: _State, edges: _Edges, value: Column) -> DataFrame:
    """Best candidate value per edge target, from the frontier only."""
    joined = edges.meet(state.frontier(), state.changed <= BROADCAST_ROW_LIMIT)
    return joined.groupBy(F.col("dst").alias("id")).agg(F.min(value).alias("offer"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every id that heads an edge row or is a target."""
    heads = edges.select(F.col("src").alias("id"))
    targets = edges.where(F.col("dst").isNotNull()).select(F.col("dst").alias("id"))
    return heads.unionByName(targets).distinct()


def adjacency_rows(edges: DataFrame) -> DataFrame:
    """``src, dst`` in both directions, each once; a lone vertex has a NULL ``dst``.

    Repeats go within each task first and rows are spread by both ends, so a
    vertex that heads a large share of all edges does not meet in one task.
    """
    other = F.when(F.col("dst") != F.col("src"), F.col("dst"))
    pairs = edges.select("src", other.alias("dst")).select(
        F.explode(
            F.array(
                F.struct("src", "dst"),
                F.struct(F.coalesce("dst", "src").alias("src"), F.when(F.col("dst").isNotNull(), F.col("src")).alias("dst")),
            )
        ).alias("pair")
    ).select("pair.src", "pair.dst")
    return pairs.distinct()


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, component``: the smallest id reachable ignoring edge direction.

    Every vertex is first joined to its smallest neighbour alone, one edge each. In most
    graphs nearly all vertices then share one label. So only the labels of the others
    are looked up for all edges, and the few edges between different labels join those.
    """
    ends = edges.select("src", F.coalesce("dst", "src").alias("dst")).persist(StorageLevel.MEMORY_AND_DISK)
    ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    nearest = F.min(F.when(F.col("dst") != F.col("src"), F.col("dst"))).alias("dst")
    links = ends.select(ways.alias("way")).select("way.*").groupBy("src").agg(nearest)
    groups = checkpointed(_spread_labels(links, max_rounds))
    largest = groups.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    if largest is not None:
        others = broadcast_if_small(groups.where(F.col("component") != largest.component))
        between = ends
        for end in ("src", "dst"):
            between = between.join(others.withColumnRenamed("id", end), end, "left")
            between = between.withColumn(end, F.coalesce("component", F.lit(largest.component))).drop("component")
        between = checkpointed(between.where(F.col("src") != F.col("dst")).distinct())
        if not between.isEmpty():
            joined = _spread_labels(between, max_rounds).select(F.col("id").alias("component"), F.col("component").alias("least"))
            groups = groups.join(broadcast_if_small(checkpointed(joined)), "component", "left")
            groups = groups.select("id", F.coalesce("least", "component").alias("component"))
    ends.unpersist()
    return groups


def _spread_labels(edges: DataFrame, max_rounds: int | None) -> DataFrame:
    """``id, component`` of :func:`connected_components`, by passing labels along all edges.

    One pass over ``edges`` builds the symmetric adjacency and drops repeats,
    first within each task, so a vertex that heads a large share of all edges
    is spread by its neighbours (self-loops and lone vertices keep a row
    with NULL ``dst``, so every vertex is present). Round zero starts every
    vertex at ``least(id, smallest neighbour)``; later rounds push changed
    labels and jump pointers.
    """
    adjacency = checkpointed(adjacency_rows(edges))
    sym = adjacency.where(F.col("dst").isNotNull())
    start = (
        adjacency.groupBy("src")
        .agg(F.min("dst").alias("m"))
        .select(F.col("src").alias("id"), F.least(F.col("src"), F.coalesce(F.col("m"), F.col("src"))).alias("value"))
        .withColumn("changed", F.col("value") < F.col("id"))
    )
    state = _State(start)
    vertex_count = state.df.count()
    few_vertices = vertex_count <= BROADCAST_ROW_LIMIT
    sym = _Edges(sym, vertex_count)
    # Neither labels nor paths need more rounds than there are vertices.
    max_rounds = vertex_count + 1 if max_rounds is None else max_rounds
    while state.changed > 0:
        side, cached = _small_side(_hook(_offers(state, sym, F.col("value")), state.df), few_vertices)
        jumps, looked_up = _small_side(_jumps(state.df), few_vertices)
        value = F.least("value", "offer", "grand")
        pushed = state.df.join(side, "id", "left").join(jumps, "value", "left")
        state.advance(pushed.select("id", value.alias("value"), (value < F.col("value")).alias("changed")), max_rounds, "components")
        _release(cached)
        _release(looked_up)
    return state.df.select("id", F.col("value").alias("component"))


def contracted_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of :func:`connected_components`, for ids in no order, such as hashes.

    ``edges`` has two ends in every row; a vertex whose only edge is to itself is left out.
    Each round replaces every vertex by the smallest one beside it, and that by the smallest
    beside it in turn, and drops edges that have become loops, until none is left. That takes
    few rounds of two shuffles each. Where ids rise along a long path, it takes many.
    """
    groups = None
    rest = checkpointed(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    while groups is None or not rest.isEmpty():
        ways = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
        nearest = rest.select(ways.alias("way")).select("way.*").groupBy("src").agg(F.least("src", F.min("dst")).alias("near"))
        further = nearest.select(F.col("src").alias("near"), F.col("near").alias("new"))
        moves = broadcast_if_small(checkpointed(nearest.join(further, "near").select(F.col("src").alias("old"), "new")))
        for end in ("src", "dst"):
            rest = rest.join(moves.withColumnRenamed("old", end), end).drop(end).withColumnRenamed("new", end)
        rest = checkpointed(rest.where(F.col("src") != F.col("dst")).distinct())
        if groups is None:
            groups = moves.select(F.col("old").alias("id"), F.col("new").alias("component"))
        else:
            groups = groups.join(moves, F.col("component") == F.col("old"), "left").select("id", F.coalesce("new", "component").alias("component"))
    return groups


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, max_rounds: int = 1000) -> DataFrame:
    """``id, rank``: the importance of every vertex, passed on along its links.

    Repeated links and self-links each count; vertices without outbound links share
    their rank among all. That only scales all ranks alike, so the rounds solve
    ``score = 1 + damping * (sum of score / links of the vertices linking here)`` and
    the scores are divided by their sum at the end.

    A vertex passes on only what it received since it last did (``rest``), and only if that
    matters. With no ``rest`` above a limit, every score is proven to be that close to the
    solution, relative to its size. Vertices without outbound links take part only at the end.
    When ``rest`` shrinks by a steady factor, all further rounds are added up at once.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    links = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    ends = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").isNotNull().cast("bigint").alias("leaving")),
        F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("leaving")),
    )).alias("end")).select("end.*")
    pages = checkpointed(ends.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("leaving").alias("leaving")))
    n = pages.count()
    graph = _Edges(links.where(F.col("dst").isNotNull()), n)
    few = n <= BROADCAST_ROW_LIMIT
    keep = checkpointed if few else checkpointed_as_dealt

    def passed(given: DataFrame) -> DataFrame:
        """``dst, got``: what arrives of the column ``given`` of vertices with ``leaving`` links."""
        share = given.select("id", (damping * F.col("given") / F.col("leaving")).alias("share"))
        return graph.meet(share, few).groupBy("dst").agg(F.sum("share").alias("got"))

    # Scores off by this share at most, and so their sum, leave ranks within the tolerance.
    limit = tolerance / (2 + tolerance)
    sent = F.when(F.abs("rest") > limit / 2, F.col("rest")).otherwise(0.0)
    state = pages.where("leaving > 0").select("id", "leaving", F.lit(0.0).alias("score"), F.lit(1.0).alias("rest"))
    most, size, factor, steady = (1.0 if state.limit(1).count() else 0.0), None, None, True
    rounds = 0
    while most > limit:
        rounds += 1
        if rounds > max_rounds:
            raise NoConvergenceError(f"page ranks did not settle within {max_rounds} rounds")
        received = passed(state.withColumn("given", sent).where("given != 0"))
        state = keep(state.join(received, F.col("id") == F.col("dst"), "left").select("id", "leaving", "score", "rest", F.coalesce("got", F.lit(0.0)).alias("got")))

        def after(times: float) -> list:
            return [(F.col("score") + times * sent).alias("score"), (F.col("rest") + times * (F.col("got") - sent)).alias("rest")]

        rest = after(1.0)[1]
        total, got, size, most = state.agg(F.sum(F.abs(sent)), F.sum(F.abs("got")), F.sum(F.abs(rest)), F.max(F.abs(rest))).first()
        before, factor = factor, min(got / total, damping)
        times = 1.0
        if most > limit and steady and before is not None and abs(factor - before) < 0.1:
            ahead = 1 / (1 - factor)
            rest = after(ahead)[1]
            new_size, new_most = state.agg(F.sum(F.abs(rest)), F.max(F.abs(rest))).first()
            # Where it does not help, plain rounds go on: they always settle.
            steady = new_size < size
            if steady:
                times, most, factor = ahead, new_most, None
        state = state.select("id", "leaving", *after(times))
    scores = pages.join(passed(state.withColumn("given", F.col("score") + F.col("rest"))), F.col("id") == F.col("dst"), "left")
    scores = checkpointed(scores.select("id", (1 + F.coalesce("got", F.lit(0.0))).alias("score")))
    links.unpersist()
    return scores.select("id", (F.col("score") / F.lit(scores.agg(F.sum("score")).first()[0])).alias("rank"))


def _small_side(offers: DataFrame, few_vertices: bool) -> tuple[DataFrame, DataFrame | None]:
    """``offers`` hinted for broadcast when it is provably small, and its cache.

    Offers hold one row per vertex at most, so with few vertices they are
    small without counting; otherwise they are cached and counted, and the
    caller releases the cache once the round is kept.
    """
    if few_vertices:
        return F.broadcast(offers), None
    kept = offers.persist(StorageLevel.MEMORY_AND_DISK)
    return (F.broadcast(kept) if kept.count() <= BROADCAST_ROW_LIMIT else kept), kept


def _release(cached: DataFrame | None) -> None:
    if cached is not None:
        cached.unpersist()


def _hook(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """Offers plus the same offers sent on to the receiver's current label.

    A vertex offered a smaller label hands it to the vertex it points to as
    well, so the whole tree under that vertex can jump to it next round.
    Without this a label that points away from the smallest id (towards a
    local minimum) would only move one hop per round. Only the offers, a
    frontier-sized table, are joined to the labels.
    """
    received = offers.join(labels.select("id", "value"), "id")
    hooked = received.where(F.col("offer") < F.col("value")).select(F.col("value").alias("id"), "offer")
    both = offers.unionByName(hooked)
    return both.groupBy("id").agg(F.min("offer").alias("offer"))


def _jumps(labels: DataFrame) -> DataFrame:
    """``value, grand``: the labels in use that have a smaller label of their own (pointer jumping).

    A label is always a vertex of the same component, so its label is too;
    adopting the smaller of the two keeps the answer and roughly halves the
    remaining distance to the component's smallest id each round, so the
    rounds grow with the log of the graph's width instead of the width.
    Every label is looked up once, however many vertices share it, and roots
    (labelled by themselves) are left out. Soon few labels remain, and the
    vertices stay where they are.
    """
    parents = labels.where(F.col("value") < F.col("id")).select(F.col("id").alias("value"), F.col("value").alias("grand"))
    return parents.join(labels.select("value").distinct(), "value", "left_semi")


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))


def shortest_paths(
    edges: DataFrame,
    source: int,
    weight: Column | None = None,
    max_rounds: int | None = None,
    dist_type: str = "bigint",
) -> DataFrame:
    """``id, dist``: least total weight of a directed path from ``source``.

    ``weight`` is evaluated per edge (default 1, so ``dist`` counts hops).
    Parallel edges collapse to their lightest copy first, in the one pass
    over ``edges`` that also keeps the lone vertices (NULL ``dst``), so the
    weight check, the vertex list and the rounds all read that table.
    Unreachable vertices, and every vertex when ``source`` is not a vertex,
    get NULL. Negative weights are rejected.
    """
    w = F.when(F.col("dst").isNotNull(), (weight if weight is not None else F.lit(1)).cast(dist_type))
    table = checkpointed(edges.select("src", "dst", w.alias("w")).groupBy("src", "dst").agg(F.min("w").alias("w")))
    if table.where(F.col("w") < 0).limit(1).count():
        raise ValueError("shortest paths need non-negative edge weights")
    graph = table.where(F.col("dst").isNotNull())
    # Every vertex is in the state from the start (NULL: not reached yet), so
    # a round merges its offers with a left join. Offers hold one row per
    # target, so they are never more than the vertices; when even that bound
    # is too large to broadcast they are counted each round. Small offers are
    # broadcast, leaving the vertex state where it is instead of shuffling it
    # every round.
    start = vertices(table).select(
        "id",
        F.when(F.col("id") == F.lit(source), F.lit(0).cast(dist_type)).alias("value"),
        (F.col("id") == F.lit(source)).alias("changed"),
    )
    settled = _settle(start, graph, F.col("value") + F.col("w"), max_rounds, "shortest paths")
    return settled.select("id", F.col("value").cast(dist_type).alias("dist"))


def _settle(start: DataFrame, edges: DataFrame, value: Column, max_rounds: int | None, what: str) -> DataFrame:
    """``id, value`` once no edge offers its target a smaller ``value`` than it has.

    ``start`` holds every vertex as ``id, value, changed``; a NULL value takes any offer.
    """
    state = _State(start.repartition(shuffle_partitions(start.sparkSession), "id"))
    vertex_count = state.df.count()
    few_vertices = vertex_count <= BROADCAST_ROW_LIMIT
    graph = _Edges(edges, vertex_count)
    # Neither labels nor paths need more rounds than there are vertices.
    max_rounds = vertex_count + 1 if max_rounds is None else max_rounds
    while state.changed > 0:
        side, cached = _small_side(_offers(state, graph, value), few_vertices)
        merged = state.df.join(side, "id", "left").select(
            "id",
            F.least("value", "offer").alias("value"),
            F.coalesce(F.col("offer") < F.col("value"), F.col("value").isNull() & F.col("offer").isNotNull()).alias(
                "changed"
            ),
        )
        state.advance(merged, max_rounds, what)
        _release(cached)
    return state.df.select("id", "value")


def strong_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, component``: the smallest id among the vertices that reach ``id`` and are reached from it.

    Vertices without an edge in or out are groups of their own and go first, as do
    those left without one. Then every vertex takes the smallest id that reaches it.
    The vertices of one such id that lead back to it are its group. They go too,
    with all edges between different ids, until no edge is left.
    """
    pages = checkpointed(vertices(edges))
    rest = checkpointed(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    groups = pages.select("id", F.col("id").alias("component")).limit(0)
    limit = pages.count() + 1 if max_rounds is None else max_rounds
    left, rounds = rest.count(), 0
    while left:
        rounds += 1
        if rounds > limit:
            raise NoConvergenceError(f"strong components did not settle within {limit} rounds")
        inner = rest.join(rest.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        inner = checkpointed(inner.join(rest.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        before, left = left, inner.count()
        rest = inner
        if left < 0.9 * before:
            continue  # worth trimming again
        here = vertices(rest)
        marks = _settle(here.select("id", F.col("id").alias("value"), F.lit(True).alias("changed")), rest, F.col("value"), max_rounds, "strong components")
        marks = checkpointed(marks)
        ends = [marks.select(F.col("id").alias(end), F.col("value").alias(f"{end}_mark")) for end in ("src", "dst")]
        rest = rest.join(ends[0], "src").join(ends[1], "dst").where(F.col("src_mark") == F.col("dst_mark"))
        rest = checkpointed(rest.select("src", "dst"))
        root = F.col("id") == F.col("value")
        back = rest.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        found = _settle(marks.select("id", F.when(root, F.col("value")).alias("value"), root.alias("changed")), back, F.col("value"), max_rounds, "strong components")
        found = checkpointed(found.where(F.col("value").isNotNull()).select("id", F.col("value").alias("component")))
        groups = checkpointed(groups.unionByName(found))
        gone = found.select(F.col("id").alias("src"))
        rest = rest.join(gone, "src", "left_anti").join(gone.withColumnRenamed("src", "dst"), "dst", "left_anti")
        rest = checkpointed(rest.select("src", "dst"))
        left = rest.count()
    return pages.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def triangles(adjacency: DataFrame) -> DataFrame:
    """``id, triangles, closed``: pairs of a vertex's neighbours that are neighbours too.

    ``adjacency`` is that of :func:`adjacency_rows`. ``closed`` is their share of all pairs
    of neighbours. Every edge points to its end with more neighbours; at most the square root of
    twice the edges then leave a vertex, so even the pairs of a hot one stay few.
    """
    degrees = checkpointed(adjacency.groupBy("src").agg(F.count("dst").alias("degree")))
    place = F.struct("degree", F.col("src").alias("id"))
    places = broadcast_if_small(degrees.select("src", place.alias("place")))
    up = adjacency.join(places, "src").join(places.select(F.col("src").alias("dst"), F.col("place").alias("to")), "dst")
    up = checkpointed(up.where(F.col("place") < F.col("to")).select("src", "to"))
    wedges = up.join(up.select("src", F.col("to").alias("far")), "src").where(F.col("to") < F.col("far"))
    closing = up.select(F.col("src").alias("near"), F.col("to").alias("far"))
    found = wedges.select("src", F.col("to.id").alias("near"), "far").join(closing, ["near", "far"])
    corners = found.select(F.explode(F.array("src", "near", "far.id")).alias("src"))
    counts = corners.groupBy("src").agg(F.count(F.lit(1)).alias("triangles"))
    number = F.coalesce("triangles", F.lit(0))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    closed = F.when(F.col("degree") > 1, number / pairs).alias("closed")
    return degrees.join(counts, "src", "left").select(F.col("src").alias("id"), number.alias("triangles"), closed)


def core_numbers(adjacency: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, core``: the largest k such that a vertex has k neighbours or more in a group where all do.

    ``adjacency`` is that of :func:`adjacency_rows`. A vertex starts with its number of neighbours and
    then takes the largest k for which k neighbours have k or more, until nothing changes.
    """
    state = checkpointed(adjacency.groupBy("src").agg(F.count("dst").alias("core")).withColumnRenamed("src", "id"))
    vertex_count = state.count()
    edges = _Edges(adjacency.where(F.col("dst").isNotNull()), vertex_count)
    limit = vertex_count + 1 if max_rounds is None else max_rounds
    for _ in range(limit):
        told = edges.meet(state, vertex_count <= BROADCAST_ROW_LIMIT)
        # Neighbours are counted by core first, so a hot vertex has few rows to look through.
        told = told.groupBy("dst", "core").agg(F.count(F.lit(1)).alias("times"))
        least = Window.partitionBy("dst").orderBy(F.col("core").desc())
        held = told.select("dst", F.least("core", F.sum("times").over(least)).alias("held")).groupBy("dst").agg(F.max("held").alias("held"))
        core = F.least("core", F.coalesce("held", "core"))
        state = checkpointed(state.join(held, F.col("id") == F.col("dst"), "left").select("id", core.alias("core"), (core < F.col("core")).alias("changed")))
        if state.where("changed").isEmpty():
            return state.select("id", "core")
        state = state.drop("changed")
    raise NoConvergenceError(f"core numbers did not settle within {limit} rounds")


def spanning_forest(roads: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``a, b, weight``: the lightest edges that join all vertices that ``roads`` join.

    ``roads`` has one row ``a, b, weight`` per pair, ``a`` below ``b``; equal weights are ordered
    by ``a``, then ``b``. In each round every group of joined vertices takes its first edge to
    another group, which at least halves the groups.
    """
    edge = F.struct("weight", "a", "b")
    rest = checkpointed(roads.select(F.col("a").alias("src"), F.col("b").alias("dst"), edge.alias("edge")))
    forest = rest.select("edge").limit(0)
    for _ in range(max_rounds):
        if rest.isEmpty():
            return forest.select("edge.a", "edge.b", "edge.weight")
        choice = F.struct("edge", "src", "dst")
        ends = rest.select(F.explode(F.array("src", "dst")).alias("end"), choice.alias("choice"))
        taken = checkpointed(ends.groupBy("end").agg(F.min("choice").alias("choice")).select("choice.*").distinct())
        forest = checkpointed(forest.unionByName(taken.select("edge")))
        groups = broadcast_if_small(checkpointed(connected_components(taken.select("src", "dst"))))
        for end in ("src", "dst"):
            rest = rest.join(groups.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("component", end)
        rest = rest.where(F.col("src") != F.col("dst"))
        rest = rest.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.min("edge").alias("edge"))
        rest = checkpointed(rest)
    raise NoConvergenceError(f"the spanning forest did not settle within {max_rounds} rounds")


def distance_histogram(dist: DataFrame) -> DataFrame:
    """``dist, pages``: how many vertices lie at each reachable distance."""
    return (
        dist.where(F.col("dist").isNotNull())
        .groupBy("dist")
        .agg(F.count(F.lit(1)).cast("bigint").alias("pages"))
    )
