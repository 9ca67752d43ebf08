"""Arrow text columns as numpy byte blocks.

Tasks receive documents in Arrow batches. The helpers here expose a string
column as one byte array with row offsets and cut it into blocks of bounded
size, so that the memory of a task does not depend on the length of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(29)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (multiply, shift, multiply)."""
    z = values.astype(np.uint64) * MIX
    z ^= z >> SHIFT
    z *= MIX2
    z ^= z >> np.uint64(32)
    return z


#: A random-looking 64-bit value for each byte.
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))

#: Spaces are 0x20 and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Byte table that lower-cases A to Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row offsets; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to hold fewer results at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def blocks(offsets: np.ndarray, limit: int = 400_000) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes, or one longer row. Arrays
    of that length stay in a core's cache."""
    i, rows = 0, len(offsets) - 1
    while i < rows:
        j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
        j = min(max(j, i + 1), rows)
        yield i, j
        i = j


def joined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of two parts that cover them."""
    z = first * MIX
    z += later * MIX2
    z ^= z >> SHIFT
    z *= MIX
    return z


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values[i + by]`` at place i; zero where there is none."""
    out = np.zeros_like(values)
    if by < len(values):
        out[:len(values) - by] = values[by:]
    return out


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word between spaces; a word never crosses
    one of ``ends`` (ends of rows, as places in ``data``)."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = ends[ends < len(data)]
    first[cut] |= inside[cut]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cut = cut[cut > 0] - 1
    last[cut] |= inside[cut]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit identifier of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    within = np.arange(len(data), dtype=np.int64)
    covered = np.repeat(starts, lengths)
    total = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=total[1:])
    at = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    codes = BYTE_CODES[data[within[covered + at]]]
    # A byte counts by its value and its place in the word.
    codes = (codes ^ (at.astype(np.uint64) * MIX2)) * MIX
    codes ^= codes >> SHIFT
    codes *= MIX2
    return scramble(np.add.reduceat(codes, total[:-1]) + lengths.astype(np.uint64))
