"""Numpy views of Arrow text columns: words, word hashes and word n-grams.

Texts are handled as one UTF-8 byte array with row offsets, in chunks of whole
rows, so that memory follows the chunk and the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_class(*ranges: tuple[int, int], negate: bool = False) -> np.ndarray:
    """A 256-entry membership table of the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return ~table if negate else table


#: Words are maximal runs of bytes other than blank, tab, newline, \v, \f and \r.
NOT_BLANK = byte_class((0x20, 0x20), (0x09, 0x0D), negate=True)


@dataclass
class Words:
    """The words of some rows: byte ranges in ``data``, 64-bit hashes, and row bounds.

    The words of row ``r`` are ``start[row[r]:row[r + 1]]`` and so on.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bytes, row offsets)`` for consecutive rows; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Cumulative polynomial hash; :func:`range_hash` turns two entries into the hash of a range."""
    power, _ = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=total[1:])
    return total


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal bytes have equal hashes anywhere."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """Split rows into maximal runs of the bytes in ``inside``; ``lower`` folds A-Z first."""
    if lower:
        data = _LOWER.astype(np.uint8)[data]
    is_word = np.zeros(len(data) + 2, bool)
    is_word[1:-1] = inside[data]
    firsts = np.zeros(len(data) + 1, bool)
    firsts[offsets] = True
    before, after = is_word[:-1], is_word[1:]
    start = np.flatnonzero(after & (~before | firsts))
    end = np.flatnonzero(before & (~after | firsts))
    prefix = prefix_hash(data)
    return Words(data, start, end, range_hash(prefix, start, end), np.searchsorted(start, offsets))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``size`` words that lies within one row."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xFF51AFD7ED558CCD) + w.hash[k:k + n]
    whole = np.ones(n, bool)
    for edge in w.row[1:-1]:
        whole[max(0, edge - size + 1):edge] = False
    first = np.flatnonzero(whole)
    return mix(total[first]), first
