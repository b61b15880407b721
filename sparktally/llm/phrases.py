"""Phrase mining: word sequences that occur together more than their parts suggest.

Phrases of two to four words are counted by Rabin-Karp fingerprints. Prefix sums
of a polynomial over the words of a text give the fingerprint of any sequence by
one subtraction, so a text costs the same few array operations for each length.

1. Fingerprints of all words and pairs are counted by a shuffle. A sequence is
   never more frequent than the pairs in it, so those of three and four words are
   only counted where all their pairs are frequent.
2. Frequent fingerprints are marked in a bit table that every task gets. Each
   task then points to an occurrence of every marked fingerprint in its texts and
   writes out the words found there. Counting these phrases by their text
   settles collisions of fingerprints: the counts are exact.

Only frequent phrases are ever written as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm import tables
from sparktally.llm.words import Words, chunks, mix, words_of
from sparktally.session import broadcast_if_small, checkpointed

MIN_COUNT, MAX_WORDS, TOP = 30, 4, 2000
#: A phrase goes if a longer one that holds it has this share of its occurrences, in percent.
COVERED_PERCENT = 80
#: Score of a phrase whose parts never occur without each other.
SCALE = 1_000_000
#: A larger table of frequent fingerprints is not sent to the tasks; longer phrases are then all counted.
LARGEST_MARKS = 64 << 20
#: Bytes of the bit table that one task builds.
_BLOCK = 1 << 16
#: Parts of a language that are ranked on their own first.
_SLICES = 32

_BASE = 0x9E3779B97F4A7C15
#: A to Z in lower case; signs that end a piece of text as line breaks.
_SIGNS = np.arange(256, dtype=np.uint8)
_SIGNS[65:91] += 32
_SIGNS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


class Sequences:
    """The words of a run of texts, with fingerprints of every sequence of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, marks: np.ndarray):
        """``marks`` holds a number for each text; equal words of texts with other numbers differ."""
        data = _SIGNS[data]
        self.words: Words = words_of(data, bounds)
        n = len(self.words.hash)
        up, down = (np.full(n + 1, base & (2**64 - 1), np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))
        up[0] = down[0] = 1
        up, self._down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words.hash * up[:n])])
        self.marks = marks[self.words.doc]
        self._piece = np.cumsum(data == 0x0A)[self.words.start] if n else np.zeros(0, np.int64)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every sequence of ``size`` words in one piece of text."""
        n = max(len(self._piece) - size + 1, 0)
        last = slice(size - 1, size - 1 + n)
        doc = self.words.doc
        at = np.flatnonzero((self._piece[:n] == self._piece[last]) & (doc[:n] == doc[last]))
        raw = (self._sums[at + size] - self._sums[at]) * self._down[at]
        return at, mix(raw + self.marks[at] + np.uint64(size))

    def text(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each of ``at`` on, joined by single spaces."""
        start, length = (a[at[:, None] + np.arange(size)].ravel() for a in (self.words.start, self.words.end - self.words.start))
        # Every word brings the blank before it, which the first one of a phrase drops.
        ends = np.cumsum(length + 1)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length + 1)
        data = self.words.data[place]
        data[ends - length - 1] = 0x20
        data = np.delete(data, (ends - length - 1)[::size])
        offsets = np.concatenate([[0], ends[size - 1 :: size] - np.arange(1, len(at) + 1)])
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())

    def distinct(self, at: np.ndarray, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of different sequences, and how many of the sequences from ``at`` on equal each.

        Sequences are grouped by their fingerprints. One that differs from the first of
        its group, word by word, stands on its own.
        """
        _, first, which, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        other = np.zeros(len(at), bool)
        for k in range(size):
            other |= self.words.hash[at + k] != self.words.hash[first[which] + k]
        n -= np.bincount(which[other], minlength=len(n))
        return np.append(first, at[other]), np.append(n, np.ones(other.sum(), n.dtype))


def _sequences(batch: pa.RecordBatch) -> Iterator[tuple[int, Sequences]]:
    """First row and sequences of every run of texts of a batch of ``lang, text``."""
    langs = batch.column(0).dictionary_encode()
    marks = np.array([int.from_bytes(lang.encode(), "little") % (2**61 - 1) for lang in langs.dictionary.to_pylist()], np.uint64)
    marks = mix(marks + np.uint64(1))[langs.indices.to_numpy()]
    for row, stop, data, bounds in chunks(batch.column(1)):
        yield row, Sequences(data, bounds, marks[row:stop])


def marked(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint has its bit in ``table``, whose size is a power of two."""
    slot = prints >> np.uint64(64 - int(len(table) * 8).bit_length() + 1)
    return (table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def mark_table(prints: DataFrame) -> np.ndarray | None:
    """A bit table of all fingerprints in ``print``, or None if it would be too large.

    It has 16 bits or more for each, so about one in 16 others looks frequent as well.
    """
    bits = max((16 * prints.count()).bit_length(), 10)
    if 1 << bits > 8 * LARGEST_MARKS:
        return None
    block = min(8 * _BLOCK, 1 << bits)

    def build(rows: pa.Table) -> pa.Table:
        at = np.zeros(block, np.uint8)
        at[rows["slot"].to_numpy()] = 1
        return pa.table({"block": rows["block"].slice(0, 1), "bits": [np.packbits(at, bitorder="little").tobytes()]})

    slots = prints.select(F.shiftrightunsigned("print", 64 - bits).alias("slot"))
    slots = slots.select(F.floor(F.col("slot") / block).alias("block"), (F.col("slot") % block).alias("slot"))
    table = np.zeros(1 << (bits - 3), np.uint8)
    for row in slots.groupBy("block").applyInArrow(build, "block bigint, bits binary").toLocalIterator():
        place = row["block"] * (block // 8)
        table[place : place + block // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def _frequent(texts: DataFrame, sizes: tuple[int, ...], pairs: np.ndarray | None = None) -> DataFrame:
    """``print``: fingerprints of sequences of ``sizes`` words that occur ``MIN_COUNT`` times.

    With a table of frequent ``pairs``, only sequences made of them are counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in _sequences(batch):
                good = np.ones(len(found.words.hash), bool)
                if shared.value is not None:
                    at, prints = found.of(2)
                    good[:] = False
                    good[at[marked(shared.value, prints)]] = True
                out = []
                for size in sizes:
                    at, prints = found.of(size)
                    for k in range(size - 1 if shared.value is not None else 0):
                        keep = good[at + k]
                        at, prints = at[keep], prints[keep]
                    out.append(prints)
                prints, n = np.unique(np.concatenate(out), return_counts=True)
                yield pa.record_batch({"print": prints.view(np.int64), "n": n})

    counted = texts.mapInArrow(run, "print bigint, n bigint").groupBy("print").agg(F.sum("n").alias("n"))
    return checkpointed(counted.where(F.col("n") >= MIN_COUNT).select("print"))


def _written_out(texts: DataFrame, table: np.ndarray | None) -> DataFrame:
    """``lang, size, phrase, n`` of the sequences whose fingerprint is marked, per run of texts.

    Rows of size 0 count all words. Without a table all sequences are written out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _sequences(batch):
                words = found.words
                for size in range(MAX_WORDS + 1):
                    if size:
                        at, prints = found.of(size)
                        if shared.value is not None:
                            keep = marked(shared.value, prints)
                            at, prints = at[keep], prints[keep]
                    else:
                        at, prints = np.arange(len(words.hash)), found.marks
                    first, n = found.distinct(at, prints, size)
                    if len(first):
                        phrase = found.text(first, size) if size else pa.array([""] * len(first))
                        lang = batch.column(0).take(pa.array(words.doc[first] + row))
                        yield pa.record_batch({"lang": lang, "size": np.full(len(first), size, np.int32), "phrase": phrase, "n": n})

    return texts.mapInArrow(run, "lang string, size int, phrase string, n bigint")


def count_phrases(documents: DataFrame) -> DataFrame:
    """``lang, size, phrase, n`` of every sequence of up to ``MAX_WORDS`` words that is frequent.

    A word is a run of characters other than blank and tab; A to Z count as a to
    z. Sequences do not reach over ``. , ; : ! ?`` or a line break. Overlapping
    occurrences all count, per ``lang`` (NULL: ``und``). The row of size 0 holds the
    number of all words of a language. NULL texts are empty.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = _frequent(texts, (1, 2))
    long = _frequent(texts, tuple(range(3, MAX_WORDS + 1)), mark_table(short))
    found = _written_out(texts, mark_table(short.unionByName(long)))
    counts = found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return checkpointed(counts.where((F.col("n") >= MIN_COUNT) | (F.col("size") == 0)))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of every phrase of ``counts`` that no longer one covers.

    ``a`` counts the phrase. It is cut in two where that gives the lowest score,
    ``2 * SCALE * a / (l + r)`` rounded down, with ``l`` and ``r`` the counts of both
    parts; of equal cuts, the first. A phrase goes if a longer one has
    ``COVERED_PERCENT`` of its occurrences.
    """
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))
    text = lambda low, length: F.array_join(F.slice("words", low, length), " ")

    parts = phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("long"))
    parts = parts.select("lang", "a", "words", "long", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("long") + 1)).alias("low"))
    longer = parts.groupBy("lang", text(F.col("low"), F.col("long")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = 100 * _exact("longer") >= COVERED_PERCENT * _exact("a")
    free = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cuts = free.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    sides = F.array(F.struct(F.lit(True).alias("left"), text(F.lit(1), F.col("k")).alias("part")), F.struct(F.lit(False).alias("left"), text(F.col("k") + 1, F.col("size")).alias("part")))
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(sides).alias("side")).select("lang", "phrase", "a", "k", "side.*")
    # A frequent word is part of many phrases, so its count goes to them where that is possible.
    sides = sides.join(broadcast_if_small(known), ["lang", "part"])
    cuts = sides.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
    score = F.expr(f"(cast({2 * SCALE} as decimal(10,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.cast("bigint").alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(documents: DataFrame, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Phrases of the highest score come first, then the more frequent ones, then
    by their text. ``n`` counts all words of the language. See :func:`count_phrases`
    and :func:`score_phrases`. Languages without a frequent phrase have no rows.
    """
    counts = count_phrases(documents)
    scored = score_phrases(counts)
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    # Each slice of a language keeps its best, so that few phrases are ranked together.
    rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(_SLICES))).orderBy(*order))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the ``documents`` table."""
    return top_phrases(tables.read(spark, folder, "documents"))
