"""Near-duplicate groups: an exact size-aware join on shingle sets.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; a document's group is everything reachable by
links. The join is exact and runs in four steps.

1. *Partners at all?* A document can only link if the threshold's share of its
   shingles occurs in another document too. Every shingle is sent once per run
   of texts, as a packed 32-bit key, to the task that counts its bucket, and
   the counts go back to the run. A shingle in a third of all documents costs
   one key per run, not one per document.
2. *Lists.* The documents left, one per distinct set, are split by size.
   **Light** sets are joined by enumerating their fixed-size subsets: sets that
   overlap enough share one. **Heavy** sets are joined by scanning inverted
   lists over their rarest shingles, as many as a partner cannot miss. The
   boundary is the size up to which subsets cost less than scanning.
3. *Stars.* In every list each document is compared with one pivot only, so a
   group of thousands of near copies falls together in linear work.
4. *Rest.* The sets of a list that are still in different groups are compared
   inside the task that holds the list, in blocks, which makes the result exact.
   Every set carries a short parity sketch from which the least possible
   difference of two sets follows. A block first hands on a pair only if it would
   join two groups, so at most one for each of its sets. Once those pairs have
   been settled, few are left that sketches cannot rule out, and all are looked at.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import tables
from sparktally.llm.words import Words, mix, text_words, windows
from sparktally.operators.graph import contracted_components
from sparktally.session import broadcast_if_small, checkpointed, checkpointed_as_dealt, shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: No set above this size is ever light: subsets grow exponentially.
LARGEST_LIGHT = 12
#: Each star must leave at most this share of the open pairs, else all are compared.
STAR_GAIN = 0.5
#: Sets of one list that are compared at once; longer lists are cut into blocks.
BLOCK_SETS = 2048
SKETCH_LONGS = 16
SKETCH = [f"s{k}" for k in range(SKETCH_LONGS)]

_DOC_BITS = np.uint64(16)
_MANY = np.uint32(0xFFFFFFFF)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as ``(text index, 48-bit hash)``, sorted.

    A text of fewer than ``size`` words has its whole sequence as one shingle,
    a text without words none.
    """
    keys, whole = windows(words, size)
    owner = words.doc[: len(keys)][whole]
    keys = keys[whole]
    first = words.first()
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    if len(short):
        extra = [int(_sequence(words.hash[first[d] : first[d + 1]])) for d in short]
        keys = np.concatenate([keys, np.array(extra, np.uint64)])
        owner = np.concatenate([owner, short])
    # One sortable number per shingle; runs of over 2^16 texts are cut up.
    out_doc, out_key = [], []
    order = np.argsort(owner, kind="stable") if len(short) else slice(None)
    owner, keys = owner[order], keys[order]
    for low in range(0, words.texts, 1 << 16):
        a, b = np.searchsorted(owner, [low, low + (1 << 16)])
        tagged = np.sort(((owner[a:b] - low).astype(np.uint64) << np.uint64(48)) | (keys[a:b] >> _DOC_BITS))
        if len(tagged):
            tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])]
        out_doc.append((tagged >> np.uint64(48)).astype(np.int64) + low)
        out_key.append(tagged & np.uint64((1 << 48) - 1))
    return np.concatenate(out_doc), np.concatenate(out_key)


def _sequence(hashes: np.ndarray) -> np.uint64:
    total = np.array([len(hashes)], np.uint64)
    for h in hashes:
        total = mix(total ^ h)
    return total[0]


def _per_text(texts: int, doc: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and digest of each text's set; equal sets have equal digests."""
    ends = np.searchsorted(doc, np.arange(texts + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(1)), dtype=np.uint64)])
    size = np.diff(ends)
    return size, mix((sums[ends[1:]] - sums[ends[:-1]]) ^ size.astype(np.uint64)).view(np.int64)


_PACKED = pa.schema([
    ("bucket", pa.int32()), ("run", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()),
    ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("digests", pa.list_(pa.int64())),
    ("shared", pa.list_(pa.int64())),
])
_PACKED_DDL = (
    "bucket int, run bigint, keys binary, owners binary, ids array<bigint>, sizes array<bigint>, "
    "digests array<bigint>, shared array<bigint>"
)


def _pack(buckets: int):
    """Map side: one row of set facts per run of texts, and its keys by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, stop, words in text_words(batch.column(1), lower=True):
                doc, keys = shingle_sets(words)
                size, digest = _per_text(words.texts, doc, keys)
                order = np.argsort(keys, kind="stable")
                ordered = keys[order]
                new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, bool)
                starts = np.flatnonzero(new)
                times = np.diff(np.append(starts, len(keys)))
                often = np.repeat(times > 1, times)
                shared = np.bincount(doc[order][often], minlength=words.texts)
                owners = np.where(times > 1, _MANY, doc[order][starts].astype(np.uint32)).astype(np.uint32)
                sent = mix(ordered[starts])
                bucket = ((sent >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                by = np.lexsort((owners, bucket))
                cuts = np.searchsorted(bucket[by], np.arange(buckets + 1))
                low, owners = sent[by].astype(np.uint32), owners[by]
                rows = [{
                    "bucket": int(number % buckets), "run": number, "ids": batch.column(0)[row:stop].to_pylist(),
                    "sizes": size, "digests": digest, "shared": shared,
                }]
                rows += [
                    {"bucket": b, "run": number, "keys": low[a:z].tobytes(), "owners": owners[a:z].tobytes()}
                    for b, (a, z) in enumerate(itertools.pairwise(cuts)) if z > a
                ]
                number += 1
                yield pa.RecordBatch.from_pylist(rows, schema=_PACKED)

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket side: tell each run which of its keys another run has too."""
    held = []
    for batch in batches:
        facts = batch.filter(batch["ids"].is_valid())
        if facts.num_rows:
            yield facts
        asked = batch.filter(batch["keys"].is_valid())
        held += zip(*(asked[c].to_pylist() for c in ("bucket", "run", "keys", "owners")), strict=True)
    if not held:
        return
    lengths = [len(x[2]) // 4 for x in held]
    keys = np.concatenate([np.frombuffer(x[2], np.uint32) for x in held]).astype(np.uint64)
    keys |= np.repeat(np.array([x[0] for x in held], np.uint64), lengths) << np.uint64(32)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    place = 0
    for (bucket, run, _, owners), n in zip(held, lengths, strict=True):
        mine = keys[place : place + n]
        place += n
        at = np.searchsorted(repeated, mine)
        hit = at < len(repeated)
        hit[hit] = repeated[at[hit]] == mine[hit]
        told = np.frombuffer(owners, np.uint32)[hit]
        yield pa.RecordBatch.from_pylist(
            [{"bucket": bucket, "run": run, "owners": told[told != _MANY].tobytes()}], schema=_PACKED
        )


def _gather(rows: pa.Table) -> pa.Table:
    """Per run: one row per document with how many of its shingles are shared."""
    facts = rows.filter(rows["ids"].is_valid())
    ids, sizes, digests = (facts[c].combine_chunks().flatten() for c in ("ids", "sizes", "digests"))
    shared = facts["shared"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    for owners in rows["owners"].to_pylist():
        if owners:
            shared += np.bincount(np.frombuffer(owners, np.uint32), minlength=len(shared))
    return pa.table({"doc_id": ids, "n_shingles": sizes, "digest": digests, "shared": shared})


def set_facts(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, shared`` of every row of ``documents``.

    ``shared`` counts the shingles that occur in another document as well. It
    may be a few too high, as keys are hashed, but is never too low.
    """
    parts = shuffle_partitions(documents.sparkSession)
    packed = documents.select("doc_id", "text").mapInArrow(_pack(parts), _PACKED_DDL)
    counted = packed.repartitionById(parts, F.col("bucket")).mapInArrow(_count, _PACKED_DDL)
    return counted.groupBy("run").applyInArrow(_gather, "doc_id bigint, n_shingles bigint, digest bigint, shared bigint")


def _sketches(texts: int, doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Per text, the parity of its keys in each of ``64 * SKETCH_LONGS`` cells.

    Cells in which two sketches differ are never more than the keys in which
    the two sets differ.
    """
    cells = 64 * SKETCH_LONGS
    cell = (mix(keys) % np.uint64(cells)).astype(np.int64)
    out = []
    for low in range(0, texts, 1024):
        a, b = np.searchsorted(doc, [low, low + 1024])
        n = min(1024, texts - low)
        odd = np.bincount((doc[a:b] - low) * cells + cell[a:b], minlength=n * cells) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, SKETCH_LONGS))
    return np.concatenate(out)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in text_words(batch.column(0), lower=True):
            doc, keys = shingle_sets(words)
            size, digest = _per_text(words.texts, doc, keys)
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.astype(np.int64)))
            sketch = np.ascontiguousarray(_sketches(words.texts, doc, keys).T)
            yield pa.record_batch({
                "node": pa.array(digest), "n": pa.array(size.astype(np.int64)), "keys": lists, **dict(zip(SKETCH, map(pa.array, sketch), strict=True)),
            })


def least_overlap(n: int, percent: int = THRESHOLD_PERCENT) -> int:
    """Shingles that a set of ``n`` shares at least with any partner."""
    return -(-percent * n // 100)


def subset_count(n: int, percent: int = THRESHOLD_PERCENT) -> int:
    """Subsets that a light set of ``n`` shingles is listed under."""
    return sum(comb(n, least_overlap(t, percent)) for t in range(n, 100 * n // percent + 1))


def _subsets(percent: int):
    """List a light set under its subsets, once for each size a larger partner may have.

    Sets of ``s <= t`` shingles that link share ``least_overlap(t)`` of them, so
    both have a subset of that many in common, listed for size ``t``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_key, out_node, out_n = [], [], []
            for node, n, keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                marks = [int(x) for x in mix(np.array(keys, np.int64).view(np.uint64))]
                for t in range(n, 100 * n // percent + 1):
                    for subset in itertools.combinations(marks, least_overlap(t, percent)):
                        out_key.append((sum(subset) * 2 * t + t) & (2**64 - 1))
                        out_node.append(node)
                        out_n.append(n)
            key = mix(np.array(out_key, np.uint64)).view(np.int64)
            yield pa.record_batch({"key": pa.array(key), "node": pa.array(out_node, pa.int64()), "n": pa.array(out_n, pa.int64())})

    return run


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """``key, node, n``: every pair of linked sets shares at least one key."""
    rows = sets.select("node", "n", F.explode("keys").alias("key"))
    common = rows.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # A set's rarest shingles come first: those of its own, then by frequency.
    # A partner shares one of the first n - least_overlap(n) + 1.
    ranked = (
        rows.join(common, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("df", "key"))).alias("k"))
        .withColumn("take", F.expr(f"size(k) - int(ceil({percent} * n / 100)) + 1")).where("take > 0")
        .select("node", "n", F.explode(F.expr("slice(k, 1, take)")).alias("k")).select("k.key", "node", "n", "k.df")
    )
    ranked = checkpointed(ranked)
    scan = {r["n"]: r["cost"] for r in ranked.where(F.col("n") <= LARGEST_LIGHT).groupBy("n").agg(F.sum("df").alias("cost")).collect()}
    count = {r["n"]: r["sets"] for r in sets.where(F.col("n") <= LARGEST_LIGHT).groupBy("n").agg(F.count(F.lit(1)).alias("sets")).collect()}
    light = best = gain = 0
    for n in range(1, LARGEST_LIGHT + 1):
        gain += scan.get(n, 0) - count.get(n, 0) * subset_count(n, percent)
        if gain >= best:
            light, best = n, gain
    # Light sets that a heavy one may link with stay in the inverted lists too.
    heavy = ranked.where(F.col("n") >= least_overlap(light + 1, percent)).select("key", "node", "n")
    subsets = sets.where(F.col("n") <= light).select("node", "n", "keys").mapInArrow(_subsets(percent), "key bigint, node bigint, n bigint")
    return heavy.unionByName(subsets)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("keys").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("keys").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * both >= percent * (F.size("left") + F.size("right") - both))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _may_link(percent: int) -> Column:
    """Whether sizes ``n, m`` and the sketches of two sets leave room for a link."""
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other.{c}"))) for c in SKETCH), F.lit(0))
    n, m = F.col("n"), F.col("other.n")
    sized = (n * 100 >= m * percent) & (m * 100 >= n * percent)
    return sized & (differ * (100 + percent) <= (n + m) * (100 - percent))


def _candidates(percent: int, joining: bool):
    """Pairs ``a, b`` of different groups that may link, out of every block.

    With ``joining``, sets that a pair has joined count as one group from then on.
    """

    def pairs(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node, n, grp, side = (block[c].to_numpy() for c in ("node", "n", "grp", "side"))
        sketch = np.stack([block[c].to_numpy().view(np.uint64) for c in SKETCH], axis=1)
        grp = np.unique(grp, return_inverse=True)[1]
        # A block of two parts compares sets of one with those of the other.
        two = side.min() != side.max()
        for k in range(len(node) - 1):
            others = np.flatnonzero(grp[k + 1 :] != grp[k]) + k + 1
            if two:
                others = others[side[others] != side[k]]
            others = others[(n[others] * 100 >= n[k] * percent) & (n[k] * 100 >= n[others] * percent)]
            if not len(others):
                continue
            differ = np.bitwise_count(sketch[others] ^ sketch[k]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (n[others] + n[k]) * (100 - percent)
            others, differ = others[near], differ[near]
            if joining and len(others):
                # The closest set of each group.
                order = np.argsort(differ, kind="stable")
                joined, first = np.unique(grp[others[order]], return_index=True)
                others = others[order[first]]
                grp[np.isin(grp, joined)] = grp[k]
            yield np.full(len(others), node[k]), node[others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            key, block = rows["key"].to_numpy(), rows["block"].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
            cuts = np.concatenate([[0], cuts, [len(key)] if last else []]).astype(int)
            found = [pair for a, z in itertools.pairwise(cuts) for pair in pairs(rows.slice(a, z - a).combine_chunks())]
            held[:] = rows.slice(cuts[-1]).to_batches()
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

        for batch in batches:
            if batch.num_rows:
                yield from compare(pa.Table.from_batches([*held, batch]), False)
        if held:
            yield from compare(pa.Table.from_batches(held), True)

    return run


def _compared(rows: DataFrame, percent: int, joining: bool) -> DataFrame:
    """Distinct pairs of :func:`_candidates` among rows ``key, members, node, n, grp`` and sketch."""
    parts = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # Every two parts of a list meet in one block, numbered by both.
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(k, "own") * F.col("parts") + F.greatest(k, "own"))
    rows = rows.withColumn("parts", parts).withColumn("own", own).withColumn("block", F.explode(blocks))
    rows = rows.select("key", "block", F.col("own").alias("side"), "node", "n", "grp", *SKETCH)
    dealt = rows.repartition("key", "block").sortWithinPartitions("key", "block")
    return dealt.mapInArrow(_candidates(percent, joining), "a bigint, b bigint").distinct()


def linked_groups(sets: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``node, grp``: the smallest node reachable by links from each linked node.

    ``sets`` holds ``node, n, keys`` and the sketch, one row per distinct set.
    Nodes without a link have no row.
    """
    lists = _lists(sets, percent)
    lists = lists.join(lists.groupBy("key").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("key"), "key")
    # Every step looks at whole lists, so they are dealt by key once and stay where they are.
    lists = checkpointed_as_dealt(lists.join(sets.select("node", *SKETCH), "node").repartition("key"))
    groups = None
    before, step = float("inf"), "stars"
    while step != "done":
        grp = F.coalesce("grp", "node") if groups else F.col("node")
        tagged = (lists.join(groups, "node", "left") if groups else lists).withColumn("grp", grp)
        sizes = tagged.groupBy("key", "grp").agg(F.count(F.lit(1)).alias("c"))
        c, cc = F.sum("c"), F.sum(F.col("c") * F.col("c"))
        mixed = sizes.groupBy("key").agg(((c * c - cc) / 2).alias("open"), c.alias("members")).where("open > 0")
        mixed = checkpointed_as_dealt(mixed)
        left = mixed.agg(F.sum("open")).first()[0]
        if not left:
            break
        if step == "stars" and left > STAR_GAIN * before:
            step = "joining pairs"
        before = left
        tagged = tagged.join(mixed.select("key", "members"), "key")
        if step == "stars":
            other = F.struct("n", "grp", *SKETCH, "node")
            others = tagged.groupBy("key").agg(F.min_by(other, F.xxhash64("node", F.lit(left))).alias("other"))
            pairs = tagged.join(others, "key").where((F.col("grp") != F.col("other.grp")) & _may_link(percent))
            pairs = pairs.select(F.col("node").alias("a"), F.col("other.node").alias("b")).distinct()
        else:
            pairs = _compared(tagged, percent, step == "joining pairs")
            step = "all pairs" if step == "joining pairs" else "done"
        found = _links(pairs, sets, percent)
        # One edge from each node to its group stands for all links found before.
        edges = found.unionByName(groups.select(F.col("node").alias("src"), F.col("grp").alias("dst"))) if groups else found
        groups = contracted_components(edges).select(F.col("id").alias("node"), F.col("component").alias("grp"))
        groups = broadcast_if_small(checkpointed(groups))
    return groups if groups else sets.select("node", F.col("node").alias("grp")).limit(0)


def near_duplicates(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's
    own included. A text that is NULL or has no words has an empty set and
    links with nothing; a row without an id has none either. Rows that share
    an id are separate documents under one name.
    """
    facts = checkpointed(set_facts(documents))
    named = facts.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    copies = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("shared").alias("shared"), F.max("n_shingles").alias("n"))
    hopeful = copies.where(F.col("shared") * 100 >= F.col("n") * percent).select(F.col("first_id").alias("doc_id"), F.col("digest").alias("node"))
    # Few ids are sent to the texts; only many make the texts move.
    wanted = broadcast_if_small(hopeful.select("doc_id").distinct())
    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("text")
    columns = ", ".join(f"{c} bigint" for c in SKETCH)
    sets = texts.mapInArrow(_full_sets, f"node bigint, n bigint, keys array<bigint>, {columns}")
    sets = checkpointed_as_dealt(sets.join(hopeful.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    groups = linked_groups(sets, percent)
    classes = copies.join(groups, copies["digest"] == groups["node"], "left").select(
        "digest", "first_id", F.coalesce("grp", "digest").alias("grp")
    )
    smallest = classes.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    linked = classes.join(smallest, "grp").select("digest", "component_id")
    rest = facts.where(F.col("doc_id").isNull() | (F.col("n_shingles") == 0))
    return named.join(linked, "digest").select("doc_id", "n_shingles", "component_id").unionByName(
        rest.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, less all but one row of each group.

    The row of smallest id stays; rows without an id come last. Rows are told
    apart by their place, not their id, so ``documents`` must give them in the
    same order whenever it is read, as files do.
    """
    row = tables.free_name(documents, "row")
    placed = documents.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicates(placed.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    members = checkpointed(groups.join(placed.select(row, "doc_id"), row))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    dropped = broadcast_if_small(checkpointed(members.select(row).join(kept, row, "left_anti")))
    return placed.join(dropped, row, "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(tables.read(spark, folder, "documents"))
