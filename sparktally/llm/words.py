"""Vectorised words: every word of a batch of texts as numpy arrays.

Words are runs of characters other than the blanks U+0020 and U+0009 to
U+000D. A batch of texts is handled as one buffer of UTF-8 bytes, so a word
costs a few array operations instead of a Python object. Word identities are
64-bit hashes of the bytes; two words are taken as equal when their hashes
are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once: bounds a task's memory, whatever the batch.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of ``texts`` texts in order: their text's index, bytes and hash."""

    texts: int
    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # texts + 1 byte offsets into data
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    doc: np.ndarray  # index of each word's text, ascending
    hash: np.ndarray
    sums: np.ndarray  # running sum over data that span_hash takes differences of

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end."""
        raw = (self.sums[end] - self.sums[start]) * _power(_BASE_INVERSE, len(self.sums), "down")[start]
        return mix(raw + (end - start).astype(np.uint64))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def first(self) -> np.ndarray:
        """``texts + 1`` offsets of each text's first word."""
        return np.searchsorted(self.doc, np.arange(self.texts + 1))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _power(base: np.uint64, size: int, name: str) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < size:
        have = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= CHUNK_BYTES + 1:
            _powers[name] = have
    return have


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``n + 1`` offsets; NULL is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts that ``bounds`` cuts ``data`` into."""
    if lower:
        data = _LOWER[data]
    texts, n = len(bounds) - 1, len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~BLANK[data]
    begins = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    # A text's edge ends a word even where the next text goes on without a blank.
    edges = bounds[(bounds > 0) & (bounds < n)]
    edges = edges[solid[edges] & solid[edges + 1]]
    begins[edges] = True
    ends[edges] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, n, "up")[:n], out=sums[1:])
    doc = np.searchsorted(bounds, start, side="right") - 1
    words = Words(texts, data, bounds, start, end, doc, np.zeros(0, np.uint64), sums)
    words.hash = words.span_hash(start, end)
    return words


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``CHUNK_BYTES``.

    Yields first row, last row + 1, bytes and offsets. A longer text is a run
    of its own, never cut.
    """
    data, bounds = string_buffer(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, stop, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def text_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, run by run; see :func:`chunks`."""
    for row, stop, data, bounds in chunks(column):
        yield row, stop, words_of(data, bounds, lower)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether one text holds them all."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        total = (total ^ words.hash[k : n - size + 1 + k]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    return mix(total), words.doc[: n - size + 1] == words.doc[size - 1 :]
