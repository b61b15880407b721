import random

import numpy as np

from sparktally.llm import quality_rules as qr
from sparktally.llm.words import string_buffer, words_of


def expected(text):
    text = text or ""
    words = text.encode().split()
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and i + k < n and j + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    cover = lambda least: {p for i in range(n) if longest[i] >= least for p in range(i, i + longest[i])}
    lines = [x for x in text.encode().split(b"\n") if x.split()]
    again, passages, most = len(cover(3)), len(cover(qr.PASSAGE_WORDS)), max(longest, default=0)
    failed = n < 50 or 100 * again > 50 * n
    pasted = 100 * passages > qr.MAX_COVERED_PERCENT * n or (most >= qr.PASSAGE_WORDS and 100 * most > qr.MAX_LONGEST_PERCENT * n)
    chars = sum(len(w.decode()) for w in words)
    return (n, chars, sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), again, failed, not failed and not pasted, passages, most)


def texts():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "né", "the", "x|y", "Z", "<p>", "あ"])
    made = [None, "", " ", "\n\n", "a", "a a a a", "a\na\na", "a a\n a a\n\na a", "    x", "x " * 150]
    made += ["".join(word() + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randrange(90))) for _ in range(60)]
    clean = " ".join(f"w{k}" for k in range(100))
    passage = " ".join(f"p{k}" for k in range(40))
    return made + [clean, f"{passage} {clean} {passage}", f"{passage} w1 {passage} w2", f"{passage}\n{clean}"]


def test_counts_and_verdicts_equal_a_plain_version(documents):
    made = texts()
    got = {r[0]: tuple(r[1:]) for r in qr.measure_repetition(documents(made)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(made)}


def test_repeats_do_not_cross_texts():
    import pyarrow as pa

    words = words_of(*string_buffer(pa.array(["a b c d", "a b c d", "d a b", "a b"])))
    assert not np.any(qr.longest_repeats(words))


def test_null_ids_repeated_rows_and_empty_tables(documents, spark):
    got = qr.measure_repetition(documents([(None, "a"), (1, "a"), (1, "a")])).collect()
    assert len(got) == 3 and all(r["n_words"] == 1 and not r["kept"] for r in got)
    assert qr.measure_repetition(spark.createDataFrame([], "doc_id bigint, text string, kept int")).count() == 0
