"""Quality rules: reject texts that mostly repeat themselves.

A suffix array over the words of each text puts equal passages side by side.
The common prefix of neighbours gives, for every word, the longest passage
that starts there and occurs again in the text: the maximal repeated
substrings. The union of their spans is the share of the text that is
repetition, the longest of them the largest pasted block. Both are limited.

The array is built by prefix doubling over a run of texts at once, in numpy,
and only words whose order is still open are sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparktally.llm import tables
from sparktally.llm.words import BLANK, Words, text_words

MIN_WORDS = 50
#: Most percent of the words that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Shortest repeat, in words, that counts as a pasted passage.
PASSAGE_WORDS = 8
#: Most percent of the words that repeated passages may cover.
MAX_COVERED_PERCENT = 45
#: Most words of the text, in percent, that its longest repeat may have.
MAX_LONGEST_PERCENT = 25

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the words of the longest passage from it that its text has elsewhere too."""
    n = len(words.hash)
    if n == 0:
        return np.zeros(0, np.int64)
    # Order by text and first word; a rank is the place of the first of its equals.
    order = np.lexsort((words.hash, words.doc))
    new = np.concatenate([[True], (np.diff(words.doc[order]) != 0) | (words.hash[order][1:] != words.hash[order][:-1])])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, step = [rank.copy()], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            break
        after = np.minimum(open_ + step, n - 1)
        # A suffix that ends with its text comes before those that go on.
        follows = np.where((open_ + step < n) & (words.doc[after] == words.doc[open_]), rank[after] + 1, 0)
        by = np.lexsort((follows, rank[open_]))
        place, follows = open_[by], follows[by]
        old = rank[place]
        head = np.concatenate([[True], old[1:] != old[:-1]])
        new = head | np.concatenate([[True], follows[1:] != follows[:-1]])
        index = np.arange(len(place))
        within = index - np.maximum.accumulate(np.where(head, index, 0))
        rank[place] = old + np.maximum.accumulate(np.where(new, index, 0)) - index + within
        levels.append(rank.copy())
        step *= 2
    array = np.empty(n, np.int64)
    array[rank] = np.arange(n)
    # Common prefix of neighbours in the array, by the largest equal powers of two.
    a, b = array[:-1].copy(), array[1:].copy()
    common = np.zeros(max(0, n - 1), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < n) & (b < n)
        level = levels[k]
        same = inside & (level[np.minimum(a, n - 1)] == level[np.minimum(b, n - 1)])
        common += same * (1 << k)
        a += same * (1 << k)
        b += same * (1 << k)
    edge = np.zeros(1, np.int64)
    longest = np.empty(n, np.int64)
    longest[array] = np.maximum(np.concatenate([edge, common]), np.concatenate([common, edge]))
    return longest


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    at = np.arange(len(repeats))
    return np.maximum.accumulate(np.where(repeats >= least, at + repeats, 0)) > at if len(at) else at > 0


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(words.data == 10)
    cuts = np.union1d(words.bounds[:-1], np.append(breaks + 1, len(words.data)))
    cuts = cuts[cuts <= len(words.data)]
    start, end = cuts[:-1], cuts[1:]
    end = np.where(words.data[end - 1] == 10, end - 1, end) if len(end) else end
    held = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[held], end[held]
    doc = np.searchsorted(words.bounds, start, side="right") - 1
    lines = words.span_hash(start, end)
    order = np.lexsort((lines, doc))
    lines, doc = lines[order], doc[order]
    again = (lines[1:] == lines[:-1]) & (doc[1:] == doc[:-1])
    return np.bincount(doc[1:][again], minlength=words.texts)


_DDL = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, covered_words bigint, longest_repeat bigint"
)


def verdicts(words: Words) -> list[np.ndarray]:
    """The columns of :func:`measure_repetition` after ``doc_id``, for a run of texts."""
    per_text = lambda marks: np.bincount(words.doc[marks], minlength=words.texts)
    n = per_text(slice(None))
    repeats = longest_repeats(words)
    again, passages = per_text(covered(repeats, 3)), per_text(covered(repeats, PASSAGE_WORDS))
    longest = np.zeros(words.texts, np.int64)
    np.maximum.at(longest, words.doc, repeats)
    failed = (n < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * n)
    pasted = (100 * passages > MAX_COVERED_PERCENT * n) | ((longest >= PASSAGE_WORDS) & (100 * longest > MAX_LONGEST_PERCENT * n))
    chars = words.per_text(~BLANK[words.data] & ((words.data & 0xC0) != 0x80))
    symbols = words.per_text(_SYMBOLS[words.data])
    return [n, chars, symbols, repeated_lines(words), again, failed, ~failed & ~pasted, passages, longest]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _DDL.split(", ")]
    for batch in batches:
        for row, stop, words in text_words(batch.column(1)):
            yield pa.record_batch([batch.column(0).slice(row, stop - row), *map(pa.array, verdicts(words))], names=names)


def measure_repetition(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (``doc_id, text``) with its counts and verdict.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words and those whose
    repeated three-word windows cover over ``MAX_REPEATED_PERCENT`` of the
    words. ``kept`` also needs repeated passages to stay within the limits on
    covered share and longest repeat. A NULL text counts as empty.
    """
    return documents.select("doc_id", "text").mapInArrow(_measure, _DDL)


def drop_repetitive(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, whose text is kept by :func:`measure_repetition`."""
    kept = lambda column: np.concatenate([verdicts(w)[6] for _, _, w in text_words(column)])
    return tables.filter_texts(documents, kept)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of the whole ``documents`` table."""
    return measure_repetition(tables.read(spark, folder, "documents"))
