import random
from collections import Counter

import pytest

from sparktally.llm import spelling as sp


def one_edit(u, v):
    """Whether exactly one inserted, deleted or replaced character makes ``v`` of ``u``."""
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    return len(v) == len(u) + 1 and any(v[:k] + v[k + 1 :] == u for k in range(len(v)))


def brute_force(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def variants(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    random.Random(0).shuffle(rows)
    return [tuple(r) for r in sp.spelling_variants(spark.createDataFrame(rows, "word string")).collect()]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_acceptor_pairs_equal_a_comparison_of_all_words(letters):
    rng = random.Random(len(letters))
    words = sorted({"".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(400)})
    acceptor = sp.Acceptor(words)
    got = Counter(tuple(sorted(p)) for p in acceptor.near_pairs())
    assert got == Counter((a, b) for a, u in enumerate(words) for b, v in enumerate(words) if a < b and one_edit(u, v))
    # Equal endings share their states.
    assert len(acceptor.arcs) < len({w[:k] for w in words for k in range(len(w) + 1)})


@pytest.mark.parametrize("share", [3, 40, 2_000])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, share):
    monkeypatch.setattr(sp, "SHARE_WORDS", share)
    rng = random.Random(share)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices("abcß", k=rng.randrange(4, 11)))
        counts[word] += rng.choice([3, 5, 30, 200])
        for _ in range(6):
            k = rng.randrange(len(word) + 1)
            counts[word[:k] + rng.choice(["", "a", "b", "ü"]) + word[k + rng.randrange(2) :]] += rng.choice([1, 5, 6, 31])
    counts |= Counter({"a" * k: 5**(k - 5) for k in range(6, 10)}) | Counter({"z" * 3000: 5, "z" * 3001: 30})
    got = variants(spark, counts)
    assert len(got) == len(set(got)) and set(got) == brute_force(counts)


def test_words_of_odd_texts(spark, documents):
    text = "ÉCOLE École's İxy Kelvin 日本 don't A1b"
    got = sp.words_of_texts(documents([None, "", text])).collect()
    assert [tuple(r) for r in got] == [(2, w) for w in ("École", "École", "s", "xy", "kelvin", "don", "t", "a", "b")]
    assert sp.spelling_variants(spark.createDataFrame([], "word string, n int, key int")).count() == 0
    assert sp.spelling_variants(spark.createDataFrame([(None,)] * 9, "word string")).count() == 0
