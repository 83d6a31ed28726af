"""Array-at-a-time hashing of text: words, word shingles and byte windows.

These helpers run inside Spark tasks on one Arrow batch. A batch's texts are
handled as one byte array with row offsets, so every step is a few numpy passes
however the lengths of the texts are spread. Hashes are 64 bits wide and depend
only on the hashed bytes, so equal content meets under one key on any executor.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash, its inverse modulo 2**64, and a finishing multiplier.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
FINISH = np.uint64(0xD6E8FEB86659FD93)

#: White space that separates words: blank, and tab to carriage return.
SPACES = b" \t\n\v\f\r"


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and the offset of each row (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * FINISH
    h ^= h >> np.uint64(29)
    h *= FINISH
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: int) -> np.ndarray:
    """base**0 ... base**(size-1) modulo 2**64; kept between batches, in sizes that double."""
    return _powers(1 << max(16, (size - 1).bit_length()), base)[:size]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``range_hash`` takes the hash of any stretch."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(len(symbols), BASE), out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of symbols[start:end] for each pair of bounds, the same wherever the stretch lies."""
    return mix((sums[end] - sums[start]) * powers(len(sums), BASE_INVERSE)[start])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of a batch, and the first word of each row (one entry more)."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = np.isin(data, np.frombuffer(SPACES, np.uint8), invert=True, kind="table")
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    # a row also starts a word where no white space stands before it
    heads = offsets[:-1][(offsets[:-1] < offsets[1:])]
    heads = heads[inside[heads + 1] & inside[heads]]
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if len(heads):
        starts = np.union1d(starts, heads)
        ends = np.union1d(ends, heads)
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` neighbours, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out
