"""Encode texts into the pieces of a SentencePiece model, and decode them.

An Aho-Corasick automaton over all pieces reads a text once. At each byte its
output links name the pieces that end there, and each relaxes the best score
of the text so far: a Viterbi search in a single pass. Bytes that no piece
covers become byte pieces, so every text comes back exactly.

A text falls into segments where no piece holds the two bytes side by side.
Segments are independent, and most occur many times, so each distinct one of a
run of texts is searched once, and all of them at the same time in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparktally.llm import tables
from sparktally.llm.words import chunks, words_of

MODEL_FILE = "piece_bpe_32k.model"


class Pieces:
    """The automaton of a model and its tables."""

    def __init__(self, pieces: list[bytes | None], scores: list[float], byte_ids: list[int]):
        """``pieces`` by id, None for those that stand for no text; ``byte_ids`` of the 256 bytes."""
        self.byte_ids = np.array(byte_ids, np.int32)
        spelled = [p or b"" for p in pieces]
        for byte, i in enumerate(byte_ids):
            spelled[i] = bytes([byte])
        self.length = np.array([len(p) for p in spelled], np.int64)
        self.offset = np.concatenate([[0], np.cumsum(self.length)])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        usable = [(p, i) for i, p in enumerate(pieces) if p]
        self.byte_score = min((scores[i] for _, i in usable), default=0.0) - 10
        self.joined = np.zeros((256, 256), bool)
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for piece, i in usable:
            at = 0
            for a, b in zip(piece, piece[1:], strict=False):
                self.joined[a, b] = True
            for byte in piece:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                at = children[at][byte]
            ends[at] = i
        used = sorted({b for c in children for b in c})
        self.kind = np.full(256, len(used), np.int64)
        self.kind[used] = np.arange(len(used))
        self.next = np.zeros((len(children), len(used) + 1), np.int32)
        fail, self.link = [0] * len(children), np.zeros(len(children), np.int32)
        queue = [0]
        for state in queue:
            if state:
                self.next[state] = self.next[fail[state]]
            for byte, child in children[state].items():
                fail[child] = int(self.next[fail[state], self.kind[byte]]) if state else 0
                self.link[child] = fail[child] if ends[fail[child]] >= 0 else self.link[fail[child]]
                queue.append(child)
            for byte, child in children[state].items():
                self.next[state, self.kind[byte]] = child
        self.piece = np.array(ends, np.int32)
        self.score = np.array(scores)

    def search(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each segment ``data[start:end]``: their ids in a row, and how many each has."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        # Cell w of base is the empty prefix of segment w; the longest come first.
        base = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
        best = np.full(int((size + 1).sum()), -np.inf)
        last = np.zeros(len(best), np.int32)
        best[base] = 0
        state = np.zeros(len(size), np.int32)
        for t in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -t, side="left"))
            byte = data[start[:live] + t]
            cell = base[:live] + t + 1
            best[cell] = best[cell - 1] + self.byte_score
            last[cell] = self.byte_ids[byte]
            state = self.next[state[:live], self.kind[byte]]
            hit = np.where(self.piece[state] >= 0, state, self.link[state])
            open_ = np.flatnonzero(hit)
            while len(open_):
                piece = self.piece[hit[open_]]
                at = cell[open_]
                score = best[at - self.length[piece]] + self.score[piece]
                better = score > best[at]
                best[at[better]] = score[better]
                last[at[better]] = piece[better]
                hit[open_] = self.link[hit[open_]]
                open_ = open_[hit[open_] > 0]
        cell, owner = base + size, np.arange(len(size))
        found, owners = [], []
        while len(cell):
            piece = last[cell]
            found.append(piece)
            owners.append(owner)
            cell = cell - self.length[piece]
            more = cell > base[owner]
            cell, owner = cell[more], owner[more]
        if not found:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, owners = np.concatenate(found[::-1]), np.concatenate(owners[::-1])
        ids = ids[np.argsort(order[owners], kind="stable")]
        return ids, np.bincount(order[owners], minlength=len(size))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the ``n + 1`` offsets of each text's."""
        # A text starts as if after a blank; an empty one has no pieces.
        full = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][full], 32)
        bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) + full)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        cut = np.concatenate([[True], ~self.joined[data[:-1], data[1:]]])
        cut[bounds[bounds < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        _, first, which = np.unique(words_of(data, np.array([0, len(data)])).span_hash(start, end), return_index=True, return_inverse=True)
        ids, count = self.search(data, start[first], end[first])
        place = np.concatenate([[0], np.cumsum(count)])
        n = count[which]
        total = np.concatenate([[0], np.cumsum(n)])
        out = ids[np.arange(total[-1]) - np.repeat(total[:-1] - place[which], n)]
        return out, total[np.searchsorted(start, bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row and their offsets; undoes :meth:`encode`."""
        size = self.length[ids]
        total = np.concatenate([[0], np.cumsum(size)])
        data = self.spelling[np.arange(total[-1]) - np.repeat(total[:-1] - self.offset[ids], size)]
        bounds = total[offsets]
        full = np.diff(bounds) > 0
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][full]] = False
        return data[keep], np.concatenate([[0], np.cumsum(np.diff(bounds) - full)])


def parse_model(model: bytes) -> Pieces:
    """The pieces of a serialised SentencePiece model that has byte pieces."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_proto=model)
    ids = range(m.get_piece_size())
    skip = lambda i: m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i)
    pieces = [None if skip(i) else m.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return Pieces(pieces, [m.get_score(i) for i in ids], [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Pieces:
    return parse_model(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, pieces, n_pieces, exact`` of every row of ``documents`` (``doc_id, text``).

    ``exact`` says that decoding the pieces gave the text back. NULL and empty
    texts have no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a model file: about 0.5 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            for row, stop, data, bounds in chunks(batch.column(1)):
                ids, offsets = coder.encode(data, bounds)
                back, back_bounds = coder.decode(ids, offsets)
                same = np.array_equal(back, data) and np.array_equal(back_bounds, bounds)
                exact = [same or back[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(back_bounds, back_bounds[1:], bounds, bounds[1:], strict=False)]
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, stop - row),
                    "pieces": pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids)),
                    "n_pieces": np.diff(offsets), "exact": pa.array(exact, pa.bool_()),
                })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, pieces array<int>, n_pieces bigint, exact boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, pieces``; NULL pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(shared.value)
        for batch in batches:
            rows = [r or [] for r in batch.column(1).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
            data, bounds = coder.decode(np.array([i for r in rows for i in r], np.int64), offsets)
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id bigint, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` as pieces, each decoded again as a check."""
    return encode(tables.read(spark, folder, "documents"), read_model())
