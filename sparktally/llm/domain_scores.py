"""Cross-entropy difference: how much a text reads like a target domain.

Two models of word pairs over one vocabulary, one of the target texts and one
of the whole corpus, give every word of a document a loss each. The mean
difference is low for texts that the target model finds easier than the
background model does. The vocabulary holds the words of the target; all others
count as one unknown word, of which the target model knows nothing.

A text is a ring: one edge sign stands before its first word and after its
last. Every word then comes before another as often as it occurs, so the loss
of a text, the sum of ``log(c(before) + S) - log(c(before, word) + S * p(word))``,
stays the same when each pair takes the first term of its own ``word``. A pair's
loss follows from its count and its word's, and pairs are looked up by one join.

A document is part of the corpus. The background model leaves its own words out
when it scores it; otherwise every rare word would look expected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import tables
from sparktally.llm.words import Words, text_words
from sparktally.session import checkpointed

#: Weight, in words, of the estimate that ignores the word before.
SMOOTHING = 4.0
#: Most words that the vocabulary holds, the commonest ones of the target.
VOCABULARY = 1_000_000
#: Most different pairs that are sent to the texts; with more, the texts' pairs move to them.
LARGEST_TABLE = 2_000_000
#: No task gets more than about one in so many rows for the sake of one key.
SLICES = 20_000
MODELS = ("target", "background")

_EDGE, _UNKNOWN, _FIRST = range(3)


def _vocabulary(target: DataFrame) -> np.ndarray:
    """Hashes of the target's words, ascending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_words(batch.column(0)):
                word, n = np.unique(words.hash, return_counts=True)
                yield pa.record_batch({"word": word.view(np.int64), "n": n})

    counts = target.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    kept = counts.orderBy(F.col("n").desc(), "word").limit(VOCABULARY).select("word")
    return np.sort(kept.toArrow().column(0).to_numpy().view(np.uint64))


def pairs(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, word and pair number of every word and closing edge, in order."""
    place = np.searchsorted(known, words.hash)
    number = np.where(np.append(known, np.uint64(0))[place] == words.hash, place + _FIRST, _UNKNOWN)
    first = words.first()
    filled = np.flatnonzero(np.diff(first))
    word = np.insert(number, first[filled + 1], _EDGE)
    doc = np.insert(words.doc, first[filled + 1], filled)
    return doc, word, np.roll(word, 1) * (len(known) + _FIRST) + word


def _count(known: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_words(batch.column(0)):
                pair, n = np.unique(pairs(words, known.value)[2], return_counts=True)
                yield pa.record_batch({"pair": pair, "n": n})

    return run


def _per_text(known: Broadcast):
    """Each text's different pairs, with how often it has the pair, its word, and words at all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in text_words(batch.column(2)):
                doc, word, pair = pairs(words, known.value)
                kinds = len(known.value) + _FIRST
                _, which, own = np.unique(doc * kinds + word, return_inverse=True, return_counts=True)
                size = np.bincount(doc, minlength=words.texts)
                order = np.lexsort((pair, doc))
                new = np.flatnonzero((np.diff(doc[order], prepend=-1) != 0) | (np.diff(pair[order], prepend=-1) != 0))
                at, n = order[new], np.diff(np.append(new, len(order)))
                # A text without words has one row that counts nothing.
                empty = np.flatnonzero(np.diff(words.first()) == 0)
                none = np.zeros(len(empty), np.int64)
                take = pa.array(np.concatenate([doc[at], empty]) + row)
                yield pa.record_batch({
                    "row": batch.column(0).take(take), "doc_id": batch.column(1).take(take), "pair": np.concatenate([pair[at], none]),
                    "n": np.concatenate([n, none]), "own": np.concatenate([own[which[at]], none]), "size": np.concatenate([size[doc[at]], none]),
                })

    return run


def count_pairs(documents: DataFrame, target: DataFrame, known: Broadcast) -> DataFrame:
    """``pair, target, background``: how often each word pair occurs in either."""
    counted = [
        texts.select("text").mapInArrow(_count(known), "pair bigint, n bigint")
        .select("pair", *((F.col("n") if name == side else F.lit(0).cast("bigint")).alias(name) for name in MODELS))
        for side, texts in zip(MODELS, (target, documents), strict=True)
    ]
    return counted[0].unionByName(counted[1]).groupBy("pair").agg(*(F.sum(m).alias(m) for m in MODELS))


def _spread_join(rows: DataFrame, by: str, facts: DataFrame, key: str, sizes: DataFrame, total: int, how: str = "inner") -> DataFrame:
    """Join ``facts`` to ``rows``; rows of a frequent key are dealt over several tasks by ``by``.

    ``sizes`` has the ``background`` count of every key, out of ``total``.
    """
    copies = F.ceil(F.col("background") * SLICES / F.lit(max(total, SLICES)))
    # At most SLICES keys can be this frequent.
    frequent = F.broadcast(sizes.where(copies > 1).select(key, copies.alias("copies")))
    rows = rows.join(frequent, key, "left").withColumn("slice", F.coalesce(F.pmod(F.xxhash64(by), "copies"), F.lit(0))).drop("copies")
    facts = facts.join(frequent, key, "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("copies", F.lit(1)) - 1)))
    return rows.join(facts.drop("copies"), [key, "slice"], how).drop("slice")


def _loss(pair: Column, word: Column, total: Column, kinds: int) -> Column:
    """A pair's part of its text's loss in nats, from the counts of a model."""
    chance = (word + SMOOTHING / max(kinds, 1)) / (total + SMOOTHING)
    return F.log(word + SMOOTHING) - F.log(pair + SMOOTHING * chance)


def score_domain(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` of every row.

    Both frames need ``text``. ``n_tokens`` counts words. Losses are means per
    word, the end of the text counted as one, and ``score`` is their
    difference: below 0, the text is closer to ``target`` than to
    the other ``documents``. Texts that are NULL or without words score 0.
    """
    vocabulary = _vocabulary(target)
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)  # at most VOCABULARY numbers
    counts = checkpointed(count_pairs(documents, target, known).withColumn("word", F.col("pair") % (len(vocabulary) + _FIRST)))
    words = checkpointed(counts.groupBy("word").agg(*(F.sum(m).alias(m) for m in MODELS)))
    kinds, *totals = words.agg(F.count("*"), *(F.coalesce(F.sum(m), F.lit(0)) for m in MODELS)).first()
    table = counts.join(F.broadcast(words.select("word", *(F.col(m).alias(f"{m}_word") for m in MODELS))), "word")
    target_loss = _loss(F.col("target"), F.col("target_word"), F.lit(totals[0]), kinds)
    table = table.select("pair", target_loss.alias("target_loss"), "background", "background_word")

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.mapInArrow(_per_text(known), "row bigint, doc_id bigint, pair bigint, n bigint, own bigint, size bigint")
    if counts.count() <= LARGEST_TABLE:
        found = rows.join(F.broadcast(table), "pair", "left")
    else:
        found = _spread_join(rows, "row", table, "pair", counts, totals[1], "left")
    others = _loss(F.col("background") - F.col("n"), F.col("background_word") - F.col("own"), totals[1] - F.col("size"), kinds)
    means = [
        (F.coalesce(F.sum(F.col("n") * loss), F.lit(0.0)) / F.greatest(F.max("size"), F.lit(1))).alias(f"{m}_loss")
        for m, loss in zip(MODELS, (F.col("target_loss"), others), strict=True)
    ]
    scored = found.groupBy("row", "doc_id").agg(F.greatest(F.max("size") - 1, F.lit(0)).alias("n_tokens"), *means)
    return scored.select("doc_id", "n_tokens", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))


def document_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How close every text of ``documents`` is to the ``benchmark`` texts."""
    return score_domain(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
