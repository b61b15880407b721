import random

import numpy as np
import pyarrow as pa
import pytest

from sparktally.llm import jaccard_join as jj


def brute_force(rows):
    """Smallest reachable id by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
    return words


@pytest.mark.parametrize(("seed", "block"), [(1, 2048), (2, 2048), (3, 5)])
def test_groups_equal_a_comparison_of_all_pairs(documents, monkeypatch, seed, block):
    monkeypatch.setattr(jj, "BLOCK_SETS", block)
    rng = random.Random(seed)
    common = [f"common{k}" for k in range(60)]
    texts = [None, "", " \n\t", "one two", "One  two", "one two three", "a b c d e", "a b c d e f", "x " * 500]
    for size in (6, 9, 12, 14, 16, 40, 130):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        texts += [" ".join(changed(rng, base, rng.randrange(4))) for _ in range(14)]
    texts += [" ".join(common + [f"own{k}-{j}" for j in range(70)]) for k in range(12)]
    chain = [f"chain{k}" for k in range(120)]
    texts += [" ".join(chain[k : k + 80]) for k in range(0, 40, 4)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jj.near_duplicates(documents(texts)).collect()}
    assert got == brute_force(rows)


def test_odd_rows(documents, spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(None, text), (7, text), (7, text), (3, text), (9, None)]
    got = sorted(map(tuple, jj.near_duplicates(documents(rows)).collect()), key=str)
    assert got == sorted([(None, 46, None), (7, 46, 3), (7, 46, 3), (3, 46, 3), (9, 0, 9)], key=str)
    assert jj.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string, n int, digest int")).count() == 0


def test_light_sets_that_link_share_a_subset():
    for n in range(1, jj.LARGEST_LIGHT + 1):
        assert jj.subset_count(n) >= 1
        for t in range(n, 100 * n // 75 + 1):
            assert jj.least_overlap(t) <= n


def test_blocks_hand_on_few_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 48, 200)
    sets = [np.unique(np.concatenate([base[rng.random(200) > 0.02], rng.integers(0, 1 << 48, 3)])) for _ in range(60)]
    doc, keys = np.repeat(np.arange(60), list(map(len, sets))), np.concatenate(sets).astype(np.uint64)
    sketch = dict(zip(jj.SKETCH, jj._sketches(60, doc, keys).T, strict=True))
    node = np.arange(60)
    rows = {"key": node * 0, "block": node * 0, "side": node * 0, "node": node, "n": np.array(list(map(len, sets))), "grp": node, **sketch}
    batch = pa.record_batch({c: np.ascontiguousarray(v) for c, v in rows.items()})
    halves = batch.slice(0, 25), batch.slice(25)
    assert sum(b.num_rows for b in jj._candidates(75, True)(iter(halves))) == 59
    assert sum(b.num_rows for b in jj._candidates(75, False)(iter(halves))) == 60 * 59 // 2


def test_groups_grow_with_few_shuffles(documents, spark):
    rng = random.Random(6)
    bases = [[f"w{rng.randrange(4000)}" for _ in range(90)] for _ in range(8)]
    docs = documents([" ".join(changed(rng, base, 1)) for base in bases for _ in range(12)])
    number = spark.sparkContext._jsc.sc().newShuffleId
    before = number()
    groups = {r["component_id"] for r in jj.near_duplicates(docs).collect()}
    assert len(groups) < 40
    assert number() - before < 50


def test_other_columns_may_have_any_name(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(77, 1, text, "a"), (78, 2, text, "b"), (79, 3, "other", "c")]
    docs = spark.createDataFrame(rows, "row bigint, doc_id bigint, text string, ROW_ string")
    assert sorted(map(tuple, jj.drop_near_duplicates(docs).collect())) == [rows[0], rows[2]]


def test_one_row_of_each_group_stays(documents):
    copy, other = (" ".join(f"{c}{k}" for k in range(50)) for c in "wv")
    # Copies share an id or have none, and another text has the id of a dropped copy.
    rows = [(7, copy), (3, copy), (3, copy), (None, copy), (7, other), (None, other), (None, None), (None, None)]
    got = sorted(map(tuple, jj.drop_near_duplicates(documents(rows)).collect()), key=str)
    assert got == sorted([(3, copy), (7, other), (None, None), (None, None)], key=str)
