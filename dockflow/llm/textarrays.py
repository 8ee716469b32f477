"""Text columns as flat byte arrays: word bounds and position-free hashes.

Spark hands string columns to Python as Arrow batches. The functions here view such
a batch as one array of bytes with row offsets, so that words, shingles and windows
of many documents are hashed by a few array operations and never one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 256 << 10
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of whole rows.

    A run holds at most ``limit`` bytes, or one longer row. Null rows are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


#: Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_bounds(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word.

    Words are runs of bytes that ``apart`` does not mark; they end with their row.
    """
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    inside[0] = inside[-1] = False
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 2 * BLOCK_BYTES)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 32 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums of 64-bit codes, for :func:`span_hashes`."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of codes; equal spans have equal hashes wherever they stand."""
    shifted = (sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts]
    return mixed(shifted + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost least value in each run of ``width`` neighbours.

    Values count by their upper 32 bits. Least values are carried forward and backward
    within blocks of ``width``; any run is the end of one block and the start of the next.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    size = -(-len(values) // width) * width
    packed = np.full(size, 2 ** 64 - 1, np.uint64)
    packed[: len(values)] = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of each row joined by one blank, rows end to end, and the words' new bounds."""
    sizes = ends - starts
    gaps = np.ones(len(starts), np.int64)
    gaps[firsts[:-1][np.diff(firsts) > 0]] = 0
    new = np.cumsum(sizes + gaps) - sizes
    out = np.full(int(new[-1] + sizes[-1]) if len(new) else 0, 32, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    target = np.zeros(len(out) + 1, np.int8)
    target[new] += 1
    target[new + sizes] -= 1
    out[np.cumsum(target[:-1], dtype=np.int8) > 0] = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    return out, new, new + sizes
