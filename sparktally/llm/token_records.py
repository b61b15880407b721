"""Token ids as length-delimited binary records with an offset index.

Every text becomes one sequence of token ids, framed as

    length of the data      unsigned 64-bit
    checksum of the length  unsigned 32-bit
    data                    the ids, unsigned 16-bit each, or 32-bit for large vocabularies
    checksum of the data    unsigned 32-bit

all little-endian. Checksums are CRC-32C, rotated and offset ("masked") so that
data which itself holds checksums stays safe. This is the common record format
of training pipelines, so other tools read the files as they are.

An index of Parquet rows beside the files says where each record lies. It is
written last and names only files of tasks that ended well, so a task that is
run again leaves no trace in it. A reader may take index rows in any order, or
only some of them, and fetches just those records.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm import tables
from sparktally.llm.words import chunks, words_of
from sparktally.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Id written after the tokens of every text.
END_ID = 0
#: Bytes read from a file at once, and bytes of a file that one reading task gets together.
READ_BYTES, SPREAD_BYTES = 4 << 20, 16 << 20
#: Distinct words whose ids a worker keeps; beyond them it starts afresh.
CACHED_WORDS = 2_000_000

_POLYNOMIAL, _ONES = np.uint32(0x82F63B78), np.uint32(0xFFFFFFFF)
_MASK_DELTA = np.uint32(0xA282EAD8)
#: 16-bit values before the data of a record, and in all around it: its length and both checksums.
_HEAD, _FRAME = 6, 8


@cache
def _advance_table(level: int) -> np.ndarray:
    """What each byte of a CRC-32C register adds to it after ``2**level`` words of zeros."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if level:
        bits = _advance(_advance(bits, level - 1), level - 1)
    else:
        for _ in range(32):
            bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), _POLYNOMIAL, np.uint32(0))
    set_ = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(bool)
    return np.stack([np.bitwise_xor.reduce(np.where(set_, bits[k : k + 8], np.uint32(0)), axis=1) for k in range(0, 32, 8)])


def _advance(register: np.ndarray, level: int) -> np.ndarray:
    table = _advance_table(level)
    return np.bitwise_xor.reduce([table[k][(register >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])


def _before_start() -> int:
    """The word that takes a register from 0 to its starting value, all ones."""
    register = int(_ONES)
    for _ in range(32):
        register = ((register ^ int(_POLYNOMIAL)) << 1 | 1) if register >> 31 else register << 1
    return register


def masked_checksums(halves: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of runs of 16-bit values, ``counts`` of them each.

    The checksum is linear, so neighbouring words are folded together level by
    level, all runs at once.
    """
    # A leading zero adds nothing and makes each run even.
    odd = counts % 2
    first = np.cumsum(counts + odd + 2) - counts - odd - 2
    data = np.zeros(len(halves) + odd.sum() + 2 * len(counts), np.uint16)
    start = _before_start()
    data[first + odd], data[first + odd + 1] = start & 0xFFFF, start >> 16
    data[np.arange(len(halves)) + np.repeat(first + odd + 2 - np.cumsum(counts) + counts, counts)] = halves
    values, left, level = data.view(np.uint32), (counts + odd) // 2 + 1, 0
    while len(left) and left.max() > 1:
        first = np.cumsum(left) - left
        values = np.insert(values, first[left % 2 == 1], np.uint32(0))
        values = _advance(values[0::2], level) ^ values[1::2]
        left = (left + 1) // 2
        level += 1
    crc = _advance(values, 0) ^ _ONES
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + _MASK_DELTA


def frame(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The records of ``counts`` ids each, one after the other, as 16-bit values.

    ``ids`` are unsigned 16-bit or 32-bit numbers.
    """
    halves, counts = ids.view(np.uint16), counts * (ids.itemsize // 2)
    first = np.cumsum(counts + _FRAME) - counts - _FRAME
    out = np.zeros(len(halves) + _FRAME * len(counts), np.uint16)
    size = (2 * counts).astype(np.uint64).view(np.uint16)
    checks = masked_checksums(size, np.full(len(counts), 4)), masked_checksums(halves, counts)
    for k, part in enumerate([*size.reshape(-1, 4).T, *checks[0].view(np.uint16).reshape(-1, 2).T]):
        out[first + k] = part
    out[np.arange(len(halves)) + np.repeat(_FRAME * np.arange(len(counts)) + _HEAD, counts)] = halves
    for k, part in enumerate(checks[1].view(np.uint16).reshape(-1, 2).T):
        out[first + _HEAD + counts + k] = part
    return out


def unframe(halves: np.ndarray, counts: np.ndarray, kind: type) -> np.ndarray:
    """The ids of adjoining records; undoes :func:`frame` and checks every checksum."""
    per_id = np.dtype(kind).itemsize // 2
    at = np.arange(counts.sum() * per_id) + np.repeat(_FRAME * np.arange(len(counts)) + _HEAD, counts * per_id)
    ids = halves[at].view(kind)
    if not np.array_equal(frame(ids, counts), halves):
        raise ValueError(f"damaged record among {len(counts)} records")
    return ids


class TextEncoder:
    """Token ids of many texts, each distinct word encoded once.

    A byte-level tokenizer splits texts by a fixed pattern before it merges
    bytes, and never merges over a letter followed by another ASCII character
    or a visible character followed by a space. Texts are cut there, and equal
    pieces share their ids. Other tokenizers get their texts whole.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        # The names of special tokens are ordinary text in a text.
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(model)
        split = parts.get("pre_tokenizer") or {}
        self.cuts = not parts.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.kind)

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """First byte of every piece of the texts that ``bounds`` cuts ``data`` into."""
        begins = np.zeros(len(data) + 1, bool)
        begins[bounds] = True
        if self.cuts and len(data):
            before, after = data[:-1], data[1:]
            letter = ((data | 32) >= 97) & ((data | 32) <= 122)
            seen = (before > 32) & (before < 127)
            begins[1:-1] |= (letter[:-1] & ~letter[1:] & (after < 128)) | (seen & (after == 32))
        return np.flatnonzero(begins[:-1])

    def _learn(self, texts: list[str], hashes: np.ndarray) -> None:
        """Encode texts that are not known yet, ``hashes`` ascending."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.kind, size.sum())])
        at = np.searchsorted(self.known, hashes)
        self.known, self.first, self.size = (np.insert(a, at, b) for a, b in ((self.known, hashes), (self.first, first), (self.size, size)))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and how many each has, the end id included."""
        start = self._pieces(data, bounds)
        end = np.append(start[1:], len(data))
        hashes, at, which = np.unique(words_of(data, np.array([0, len(data)])).span_hash(start, end), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS or (not self.cuts and len(self.known)):
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[place] != hashes
        if new.any():
            whole = data.tobytes()
            spans = zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)
            self._learn([whole[a:b].decode() for a, b in spans], hashes[new])
        place = np.searchsorted(self.known, hashes)[which]
        size, first = self.size[place], self.first[place]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], size)]
        ends = total[np.searchsorted(start, bounds)]
        return np.insert(ids, ends[1:], END_ID), np.diff(ends) + 1


@lru_cache(maxsize=1)
def _encoder(model: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return TextEncoder(model)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text, by default ``TOKENIZER_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``folder`` (local, HDFS, S3 or GCS) and the path there."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


_INDEX = "doc_id bigint, part int, file string, place bigint, size bigint, before bigint, n_tokens bigint"


def write_sequences(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``documents`` (``doc_id, text``) and write them in ascending ``doc_id`` order.

    Record files go to ``path/records``, the index to ``path/index``: one row per
    record with its file, byte ``place``, length and the ids ``before`` it in the
    file. File names sort as their records do. NULL and empty texts hold the end
    id alone. Rows without an id come first; equal ids stand in any order.
    """
    model = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a model file: about 1.5 MB
    folder = f"{path}/records"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, out, place, before = TaskContext.get().partitionId(), None, 0, 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        store, base = _open(folder)
        try:
            for batch in batches:
                for row, stop, data, bounds in chunks(batch.column(1)):
                    if out is None:
                        store.create_dir(base, recursive=True)
                        out = store.open_output_stream(f"{base}/{name}")
                    ids, counts = _encoder(model.value).encode(data, bounds)
                    out.write(frame(ids, counts).tobytes())
                    sizes = ids.itemsize * counts + 2 * _FRAME
                    yield pa.record_batch({
                        "doc_id": batch.column(0).slice(row, stop - row),
                        "part": np.full(len(counts), part, np.int32), "file": pa.array([name] * len(counts)),
                        "place": place + np.cumsum(sizes) - sizes, "size": sizes, "before": before + np.cumsum(counts) - counts, "n_tokens": counts,
                    })
                    place += int(sizes.sum())
                    before += int(counts.sum())
        finally:
            if out is not None:
                out.close()

    # The text's hash deals rows that share one id over several files.
    order = "doc_id", F.xxhash64("text")
    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(run, _INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of :func:`write_sequences` with ``start``: the ids of all records before each."""
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))
    return index.join(F.broadcast(files), "file").withColumn("start", F.col("start") + F.col("before"))


def fetch(index: DataFrame, path: str) -> DataFrame:
    """``doc_id, start, ids`` of the records that the rows of ``index`` name.

    ``ids`` is binary: unsigned 32-bit little-endian token ids. Records come in
    the order of the rows. Adjoining records are read together; a damaged one
    raises an error.
    """
    folder = f"{path}/records"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        name = file = None
        for batch in batches:
            place, sizes, counts = (batch.column(c).to_numpy() for c in ("place", "size", "n_tokens"))
            names = batch.column("file").to_pylist()
            row = 0
            while row < len(names):
                stop, total = row + 1, int(sizes[row])
                while stop < len(names) and names[stop] == names[row] and place[stop] == place[row] + total and total < READ_BYTES:
                    total += int(sizes[stop])
                    stop += 1
                if names[row] != name:
                    if file:
                        file.close()
                    name, file = names[row], store.open_input_file(f"{base}/{names[row]}")
                kind = np.uint16 if sizes[row] == 2 * (counts[row] + _FRAME) else np.uint32
                ids = unframe(np.frombuffer(file.read_at(total, int(place[row])), np.uint16), counts[row:stop], kind).astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(4 * counts[row:stop])])
                data = pa.Array.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, stop - row), "start": batch.column("start").slice(row, stop - row), "ids": data.cast(pa.binary()),
                })
                row = stop
        if file:
            file.close()

    return index.select("doc_id", "file", "place", "size", "n_tokens", "start").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every record that :func:`write_sequences` wrote; see :func:`fetch`."""
    # Only index rows move. There are as many tasks as the files have stretches, since few index rows stand for much data.
    index = read_index(spark, path)
    tasks = (index.agg(F.sum("size")).first()[0] or 0) // SPREAD_BYTES + 1
    stretch = F.floor(F.col("place") / SPREAD_BYTES)
    return fetch(index.repartition(tasks, "file", stretch).sortWithinPartitions("file", "place"), path)


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of all ``documents``, from their written records."""
    path = new_work_dir(spark, "token-records")
    write_sequences(tables.read(spark, folder, "documents"), path, read_tokenizer())
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return read_sequences(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
