import random

import numpy as np
import pyarrow as pa
import pytest

from sparktally.llm import pieces
from sparktally.llm.words import string_buffer


def small_model():
    """A made-up model: some pieces, and ids 0 to 255 for the bytes."""
    names = [b" ", b"a", b"b", b"ab", b"ba", b"aba", b" a", b"bab", "é".encode(), b"  "]
    scores = [-3.0, -2.5, -2.0, -3.1, -3.9, -5.5, -4.0, -4.9, -1.0, -5.0]
    return pieces.Pieces([None] * 256 + names, [0.0] * 256 + scores, list(range(256))), dict(zip(names, scores, strict=True))


def best_score(text, scores, byte_score):
    best = [0.0] + [-1e9] * len(text)
    for e in range(1, len(text) + 1):
        best[e] = best[e - 1] + byte_score
        for p, s in scores.items():
            if text[:e].endswith(p):
                best[e] = max(best[e], best[e - len(p)] + s)
    return best[-1]


def test_search_finds_the_best_score_and_round_trips():
    model, scores = small_model()
    rng = random.Random(4)
    texts = ["", " ", "a", "é", "xéx"] + ["".join(rng.choice("aabbé  x\n") for _ in range(rng.randrange(30))) for _ in range(300)]
    data, bounds = string_buffer(pa.array(texts))
    ids, offsets = model.encode(data, bounds)
    back, back_bounds = model.decode(ids, offsets)
    assert back.tobytes() == data.tobytes() and np.array_equal(back_bounds, bounds)
    for k, text in enumerate(texts):
        own = ids[offsets[k] : offsets[k + 1]]
        score = sum(model.byte_score if i < 256 else model.score[i] for i in own)
        assert score == pytest.approx(best_score(b" " + text.encode(), scores, model.byte_score) if text else 0)


def test_documents_round_trip(spark, documents):
    texts = [None, "", "Hello  world\n x▁y ", "あ\U0001f600\t", "word " * 20_000, "x" * 3000]
    model = pieces.read_model()
    encoded = pieces.encode(documents([*texts, "again", "again"]), model)
    assert all(r["exact"] for r in encoded.collect())
    back = {r["doc_id"]: r["text"] for r in pieces.decode(encoded, model).collect()}
    assert [back[i] for i in range(len(texts))] == [t or "" for t in texts]
    assert pieces.encode(spark.createDataFrame([], "doc_id bigint, text string, pieces int"), model).count() == 0
