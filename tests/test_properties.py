"""Tokenizers against a plain Python split of random text, odd characters included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktally.functions.text import (
    ASCII_WHITESPACE,
    DEFAULT_DELIMITERS,
    LINE_BREAKS,
    SENTENCE_PUNCTUATION,
    delimiter_tokens,
    normalize_word,
    sentence_words,
)

# Letters, every separator class, digits, a hyphen and bar (which are word
# characters in sentences), accented and dotted capitals, a character outside
# the Basic Multilingual Plane and a few controls.
ALPHABET = "abZéİ|-'09 \t\n\r\x0b\f,;.?!:@[](){}_*/~#$%^&+=<>\"\\\U0001F600\x00\x1f "


def _split(text: str, separators: str) -> list[str]:
    pieces, current = [], []
    for ch in text:
        if ch in separators:
            if current:
                pieces.append("".join(current))
            current = []
        else:
            current.append(ch)
    if current:
        pieces.append("".join(current))
    return pieces


TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=60)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(texts=TEXTS)
def test_delimiter_tokens_match_a_plain_split(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, line string")
    got = {r.i: list(r.t) for r in df.select("i", delimiter_tokens(F.col("line")).alias("t")).collect()}
    separators = DEFAULT_DELIMITERS + LINE_BREAKS
    assert got == {i: ([] if t is None else _split(t, separators)) for i, t in enumerate(texts)}


@SLOW
@given(texts=TEXTS)
def test_sentence_words_match_a_plain_split(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, line string")
    got = {r.i: list(r.t) for r in df.select("i", sentence_words(F.col("line")).alias("t")).collect()}
    separators = ASCII_WHITESPACE + SENTENCE_PUNCTUATION + "0123456789"
    assert got == {i: ([] if t is None else _split(t, separators)) for i, t in enumerate(texts)}


@SLOW
@given(texts=TEXTS)
def test_normalize_matches_strip_and_lower(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, token string")
    got = {r.i: r.w for r in df.select("i", normalize_word(F.col("token")).alias("w")).collect()}
    controls = "".join(chr(c) for c in range(0x21))
    assert got == {i: (None if t is None else t.strip(controls).lower()) for i, t in enumerate(texts)}
