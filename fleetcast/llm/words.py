"""Words of many texts at once: boundaries and 64-bit hashes over the UTF-8 bytes of an Arrow column.

Splitting and hashing run as NumPy passes over the bytes of a slice of documents instead of a
Python call for each word. Word classes are sets of ASCII bytes, so bytes of multi-byte
characters always belong to words and no character is ever split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once. A longer document forms a slice of its own.
SLICE_BYTES = 1_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLE_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Separators: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _byte_values(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and its hash value (the same for A-Z and a-z if folded)."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    lower = np.arange(256, dtype=np.uint64)
    if fold_case:
        lower[65:91] += np.uint64(32)
    return inside, np.where(inside, mix(lower + np.uint64(1)), np.uint64(0))


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64; the longest table is kept."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES // 4)
        made = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, np.uint64(base))
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        if n > 4 * SLICE_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, end row, bytes, offsets). Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes, fold_case: bool = True):
    """Words of a slice: (hashes, start bytes, end bytes, first word of each document plus the total)."""
    inside_of, value_of = _byte_values(separators, fold_case)
    n = len(data)
    if not n:
        nothing = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), nothing, nothing, np.zeros(len(offsets), np.int64)
    inside = inside_of[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < n)]
    begins[borders] = inside[borders]
    stops[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value_of[data] * power[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def hash_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, separators: bytes, length: int) -> np.ndarray:
    """Hashes of the first ``length`` bytes of each word; 0 for words that are not longer than that."""
    power, inverse = _power_tables(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(separators, True)[1][data] * power[:len(data)])])
    cut = np.minimum(starts + length, len(data))
    return np.where(ends - starts > length, mix((total[cut] - total[starts]) * inverse[starts] + np.uint64(length)), np.uint64(0))


def shingle_sets(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words for each document, sorted: (values, first of each document plus total).

    A document of fewer words, but not none, has its whole sequence as the only shingle.
    """
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    rolled = hashes[:max(0, len(hashes) - width + 1)].copy()
    for k in range(1, width):
        rolled = rolled * _SHINGLE_STEP + hashes[k:k + len(rolled)]
    owner = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(bounds[-1]) - bounds[:-1][owner] + firsts[:-1][owner]
    values = np.zeros(len(at), np.uint64)
    whole = counts[owner] >= width
    values[whole] = rolled[at[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = np.uint64(counts[i])
        for h in hashes[firsts[i]:firsts[i + 1]]:
            own = mix(np.array([own]))[0] ^ h
        values[bounds[i]] = own
    values = mix(values)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(counts)))]).astype(np.int64)
