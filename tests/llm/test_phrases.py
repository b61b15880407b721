import random
import re
from collections import Counter

import numpy as np
import pytest

from sparktally.llm import phrases as ph


def brute_force(rows, top):
    """The top phrases of each language from plain counts of all sequences."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= 30}
    covered = set()
    for (lang, *words), a in found.items():
        inner = {(lang, *words[i : i + k]) for k in range(2, len(words)) for i in range(len(words) - k + 1)}
        covered |= {p for p in inner if 100 * a >= 80 * found[p]}
    out = []
    for lang in totals:
        scored = []
        for p, a in found.items():
            if p[0] == lang and p not in covered:
                cuts = [(counts[lang, *p[1 : k + 1]], counts[lang, *p[k + 1 :]]) for k in range(1, len(p) - 1)]
                score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p[1:]).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def make_rows(seed, n=400):
    rng = random.Random(seed)
    phrases = ["New York city", "ad hoc", "à la carte menu", "one two three four five", "Xx xx xx", "a a a a a a"]
    fill = [f"w{k}" for k in range(30)] + ["the", "the", "of"]
    rows = []
    for _ in range(n):
        words = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(fill) for _ in range(rng.randrange(30))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "en", "en", "fr", None]), text))
    return [*rows, ("en", None), ("de", ""), (None, " \t"), ("en", "tail " * 5000)]


@pytest.mark.parametrize(("largest", "top"), [(1 << 26, 2000), (0, 2000), (1 << 26, 7)])
def test_phrases_equal_plain_counts(spark, monkeypatch, largest, top):
    monkeypatch.setattr(ph, "LARGEST_MARKS", largest)
    rows = make_rows(top + largest % 7)
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in ph.top_phrases(frame, top).collect())
    assert got == brute_force(rows, top) and len(got) > 10


def test_colliding_fingerprints_are_told_apart_by_words():
    text = b"one two. Three  four. one two. ONE\ttwo. five six"
    found = ph.Sequences(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.zeros(1, np.uint64))
    at, prints = found.of(2)
    for same in (prints, np.zeros_like(prints), np.array([1, 1, 2, 2, 2], np.uint64)):
        counts = Counter()
        for phrase, n in zip(found.text(*(found.distinct(at, same, 2)[:1]), 2).to_pylist(), found.distinct(at, same, 2)[1], strict=True):
            counts[phrase] += int(n)
        assert +counts == {"one two": 3, "three four": 1, "five six": 1}


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "text string, lang string, size int, phrase string")
    assert ph.top_phrases(empty).count() == 0
    rows = [(None, None, 1, "x"), ("a b", "en", None, None)] * 30
    got = ph.top_phrases(spark.createDataFrame(rows, empty.schema)).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", 30, 30, 30, 60, 1_000_000)]
