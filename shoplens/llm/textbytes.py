"""Array views of the UTF-8 bytes of text columns, for code that works on whole Arrow batches.

Texts are handled in blocks of about a megabyte, so the memory of a task follows the block size and the longest
single text, never the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 256
#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def lower_ascii() -> np.ndarray:
    """A table that maps the bytes of A-Z to those of a-z and keeps all others."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = lower_ascii()


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, row after the last, bytes, offsets)`` of consecutive blocks of a string column.

    ``offsets`` has one entry more than the block has rows and starts at 0. A null counts as an empty text. A block
    holds at least one row, at most ``BLOCK_ROWS`` rows and, unless it is a single row, at most ``limit`` bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        end = min(end, start + BLOCK_ROWS)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64; the tables of one block size are kept for the next."""
    size = max(BLOCK_BYTES + 1, length)
    if size not in _powers:
        _powers.clear()
        made = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        _powers[size] = (made[0], made[1])
    return _powers[size]


class SpanHasher:
    """64-bit hashes of any spans of one byte array, from prefix sums computed once."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, rows)`` of the words of a block; a word never crosses from one text into the next."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WORD_BREAKS[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first = inside.copy()
    first &= ~before
    first[edges] = inside[edges]
    last = before.copy()
    last &= ~inside
    last[edges] = before[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def ngram_counts(classes: np.ndarray, offsets: np.ndarray, size: int, n: int, buckets: int) -> np.ndarray:
    """Counts of hashed ``n``-grams per text as a dense ``(texts, buckets)`` matrix; ``buckets`` is a power of two.

    ``classes`` has a class number below ``size`` for each byte; an n-gram is a run of n classes inside one text.
    """
    rows, length = len(offsets) - 1, len(classes) - n + 1
    if length <= 0:
        return np.zeros((rows, buckets), np.float32)
    code = classes[:length].astype(np.uint32)
    for i in range(1, n):
        code *= np.uint32(size)
        code += classes[i:length + i]
    if size ** n > buckets:
        code = (code * np.uint32(2654435761)) >> np.uint32(33 - int(buckets).bit_length())
    row = np.repeat(np.arange(rows), np.diff(offsets))[:length]
    inside = np.arange(n, length + n) <= offsets[row + 1]
    return np.bincount(row[inside] * buckets + code[inside], minlength=rows * buckets).reshape(rows, buckets).astype(np.float32)
