"""Texts as flat byte arrays inside Arrow tasks.

Python workers get texts in Arrow batches.  These helpers view a batch as one
byte array plus row offsets, so words, rolling hashes and cuts are computed for
all texts of a chunk at once.  A chunk holds whole texts and about
``CHUNK_BYTES`` bytes, which bounds a worker's memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# White space that separates words: tab to carriage return, and space.
IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False


def chunks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about CHUNK_BYTES bytes of ``text`` each (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in one array, and row offsets into it; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray = IS_WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and word offsets of the rows."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = is_word[data]
    after_word = np.concatenate(([False], inside[:-1]))
    after_word[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~after_word)
    before_word = np.concatenate((inside[1:], [False]))
    before_word[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~before_word) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _power(multiplier: int, n: int) -> np.ndarray:
    """The first n powers of the multiplier, kept between calls."""
    if len(_powers[multiplier]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), multiplier, np.uint64)
        steps[0] = 1
        _powers[multiplier] = np.multiply.accumulate(steps)
    return _powers[multiplier][:n]


class RangeHash:
    """64-bit hashes of any ranges of a sequence of 64-bit values, by prefix sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power(_MULTIPLIER, n), out=self.sums[1:])
        self.inverse = _power(_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` values, by start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length]
                   + np.uint64(length))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def byte_hash(data: np.ndarray) -> RangeHash:
    return RangeHash(_BYTE_VALUES[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return byte_hash(data).of(starts, ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    if size < width:
        rest = width - size
        values = np.minimum(values[:-rest], values[rest:])
    return values


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + count), one range after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask of the n positions that lie in one of the ranges [start, end)."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
