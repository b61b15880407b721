import math
from collections import Counter

import pytest

from sparktally.llm import domain_scores as ds


def plain_loss(text, texts, kinds):
    """Mean loss of one text under a plain model of word pairs."""
    texts, ring = list(texts), lambda t: ["", *t.split(), ""]
    pairs = Counter(p for t in texts for p in zip(ring(t), ring(t)[1:]))
    words = Counter(w for t in texts for w in ring(t)[1:])
    total = 0.0
    for before, word in zip(ring(text), ring(text)[1:]):
        chance = (words[word] + 4 / kinds) / (words.total() + 4)
        total -= math.log((pairs[before, word] + 4 * chance) / (words[before] + 4))
    return total / (len(text.split()) + 1)


@pytest.mark.parametrize(("table", "slices"), [(100, 5), (0, 5), (0, 20_000)])
def test_losses_equal_a_plain_model(documents, monkeypatch, table, slices):
    monkeypatch.setattr(ds, "LARGEST_TABLE", table)
    monkeypatch.setattr(ds, "SLICES", slices)
    rows = ["the cat sat on the mat", "the end", "the the the the", "Ünder the mat"] * 3
    target = ["the cat ran", "a mat"]
    # Words that the target lacks are one unknown word.
    known = {w for t in target for w in t.split()}
    kinds = len(known) + 2
    fold = lambda text: " ".join(w if w in known else "?" for w in text.split())
    got = ds.score_domain(documents(rows), documents(target)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(12))
    for r in got:
        text = rows[r["doc_id"]]
        assert r["n_tokens"] == len(text.split())
        assert r["target_loss"] == pytest.approx(plain_loss(fold(text), target, kinds))
        assert r["background_loss"] == pytest.approx(plain_loss(fold(text), map(fold, rows[:r["doc_id"]] + rows[r["doc_id"] + 1 :]), kinds))


def test_words_of_the_same_letter_kinds_differ(documents):
    # Both words fold to the same letters when bytes from 128 up share 26 kinds.
    same = "а", "ъ"
    got = {r["doc_id"]: r["score"] for r in ds.score_domain(documents([*same, "Word", "word"]), documents([same[0], "word"])).collect()}
    assert got[0] < got[1] and got[3] < got[2]


def test_target_like_texts_score_lower(spark, documents):
    target = documents(["numbers 12 34 56 and 78"] * 20)
    rows = [*(["plain words go on and on here"] * 30), "numbers 56 and 12", None, "", "x" * 50_000]
    got = {r["doc_id"]: r["score"] for r in ds.score_domain(documents(rows), target).collect()}
    assert got[30] < 0 < got[0] and got[31] == got[32] == 0 and len(got) == 34
    assert ds.score_domain(spark.createDataFrame([], "doc_id bigint, text string, n int"), target).count() == 0
