"""Quality classifier learnt from trusted positives and unlabelled text.

Good examples are easy to name, bad ones come in kinds nobody has listed. So
the model never sees a negative label: it learns from texts known to be good
and from unlabelled text, a mixture of which the share of good texts (the
class prior) is estimated. The risk of calling a text bad is then the risk
over the mixture less the part that good texts cause. With a flexible model
that difference can fall below zero, which is overfitting; the non-negative
estimator steps back whenever it does.

A text is described by how often each kind of character follows another, by
its length and by how varied its words are. Language and topic play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import tables
from sparktally.llm.words import text_words

#: Most trusted and most unlabelled texts that the model is fitted on.
MAX_TRAINING_TEXTS = 20_000
KEEP_SCORE = 0.7
STEPS = 600

_KINDS = 10
_KIND = np.full(256, 9, np.uint8)  # anything else: symbols
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"!?", b"'\"()-")):
    _KIND[list(_chars)] = _kind
_KIND[128:] = 8
FEATURES = _KINDS * _KINDS + 6


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """First row, last row + 1 and a ``FEATURES`` wide matrix of a text column."""
    for row, stop, words in text_words(column):
        size = np.diff(words.bounds)
        out = np.zeros((words.texts, FEATURES), np.float64)
        if len(words.data) > 1:
            kind = _KIND[words.data].astype(np.int64)
            doc = np.repeat(np.arange(words.texts), size)
            inside = doc[1:] == doc[:-1]
            cell = (doc[1:] * _KINDS + kind[:-1]) * _KINDS + kind[1:]
            pairs = np.bincount(cell[inside], minlength=words.texts * _KINDS * _KINDS).reshape(words.texts, -1)
            out[:, :-6] = np.sqrt(pairs / np.maximum(size - 1, 1)[:, None])
        n = np.bincount(words.doc, minlength=words.texts)
        keys = np.sort((words.doc.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
        distinct = np.bincount((keys[np.diff(keys, prepend=~keys[:1]) != 0] >> np.uint64(40)).astype(np.int64), minlength=words.texts)
        # A text of n random words has fewer distinct ones as it grows; compare with the square root.
        out[:, -5] = np.log1p(n) / 10
        out[:, -4] = distinct / np.maximum(n, 1)
        out[:, -3] = distinct / np.maximum(np.sqrt(n), 1) / 20
        out[:, -2] = np.minimum(size / np.maximum(n, 1), 40) / 10
        out[:, -1] = n < 5
        again = (words.doc[1:] == words.doc[:-1]) & (words.hash[1:] == words.hash[:-1])
        out[:, -6] = np.sqrt(np.bincount(words.doc[1:][again], minlength=words.texts) / np.maximum(n, 1))
        yield row, stop, out


@dataclass
class QualityModel:
    """A one-layer network on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return _sigmoid(_forward(self.weights, x)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def fit_positive_unlabelled(
    good: np.ndarray, mixed: np.ndarray, prior: float, hidden: int = 24, steps: int = STEPS, seed: int = 7
) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss.

    ``good`` and ``mixed`` hold features of trusted and of unlabelled texts;
    ``prior`` is the share of good texts among the latter. Without any
    ``good`` text every score is the prior.
    """
    width = mixed.shape[1]
    rng = np.random.default_rng(seed)
    mean = mixed.mean(0) if len(mixed) else np.zeros(width)
    scale = mixed.std(0) + 0.01 if len(mixed) else np.ones(width)
    weights = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    prior = min(max(prior, 0.01), 0.99)
    weights[3][0] = np.log(prior / (1 - prior))
    if not len(good) or not len(mixed):
        weights[2][:] = 0
        return QualityModel(mean, scale, weights)
    x = np.clip((np.concatenate([good, mixed]) - mean) / scale, -8, 8)
    p, u = len(good), len(mixed)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h, out = _forward(weights, x)
        s = _sigmoid(out)
        # The loss is the score given to the other class; it is bounded, so a few odd texts can't rule the fit.
        slope = s * (1 - s)
        if s[p:].mean() >= prior * s[:p].mean():
            slope[:p] *= -2 * prior / p
            slope[p:] /= u
        else:
            slope[:p] *= prior / p
            slope[p:] /= -u
        back = np.outer(slope, weights[2]) * (h > 0)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), h.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter, fixed by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, x in text_features(batch.column(1)):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.astype(np.float32).ravel()), FEATURES)
            yield pa.record_batch({"good": batch.column(0).slice(row, stop - row), "x": lists.cast(pa.list_(pa.float32()))})


def train(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_TEXTS) -> QualityModel:
    """Fit the model on at most ``most`` trusted and ``most`` unlabelled texts.

    ``labels`` (``doc_id, quality``) names the trusted texts, quality 1. The
    share of 1 among its rows estimates the class prior. Held-out documents
    are in neither set. Both samples take the documents whose hashed ids come
    first, so they are the same on every run.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    ids = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
    order = F.xxhash64("doc_id")
    sample = lambda rows, good: rows.select("doc_id").distinct().orderBy(order, "doc_id").limit(most).withColumn("good", F.lit(good))
    chosen = sample(known.where("quality = 1"), True).unionByName(sample(ids, False))
    # At most 2 * most ids by construction, so they fit every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    got = rows.mapInArrow(_features, "good boolean, x array<float>").toArrow()
    x = got["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES).astype(np.float64)
    good = got["good"].to_numpy().astype(bool)
    # The order in which tasks deliver rows must not reach the sums.
    sort = lambda m: m[np.lexsort(m.T[::-1])] if len(m) else m
    return fit_positive_unlabelled(sort(x[good]), sort(x[~good]), 0.5 if prior is None else prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, x in text_features(batch.column(2)):
                score = model.scores(x)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, stop - row), "held_out": batch.column(1).slice(row, stop - row),
                    "score": score, "predicted": (score >= KEEP_SCORE).astype(np.int32),
                })

    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int")


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents``, all columns, that score at least ``KEEP_SCORE``."""
    kept = lambda column: np.concatenate([model.scores(x) for _, _, x in text_features(column)]) >= KEEP_SCORE
    return tables.filter_texts(documents, kept)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of the whole ``documents`` table, learnt from ``labels``."""
    documents = tables.read(spark, folder, "documents")
    return score_quality(documents, train(documents, tables.read(spark, folder, "labels")))
