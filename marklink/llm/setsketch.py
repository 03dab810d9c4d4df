"""SetSketch registers: small mergeable summaries of sets that estimate their similarity.

Each register holds the smallest of the elements' exponentially distributed
values on a logarithmic scale, truncated to 16 bits, so it only grows when
elements are added: the sketch of a union is the register-wise maximum. Equal
registers are the likelier the more similar two sets are.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 256
BASE = 1.001
RATE = 20.0
#: Bands in a sketch, and the least chance that two sets of the wanted similarity agree in any one of them.
BANDS, AGREE = 64, 0.2
#: Most registers in a band: longer bands share too many registers with each other to be independent chances.
BAND_REGISTERS = 12

_random = np.random.Generator(np.random.PCG64(7))
_XOR = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_FACTOR = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND = np.array([_random.permutation(REGISTERS)[:BAND_REGISTERS] for _ in range(BANDS)])
_BAND_FACTOR = _random.integers(1, 2**63, (BANDS, BAND_REGISTERS), dtype=np.uint64) | np.uint64(1)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of one set of 64-bit hashes; an empty set has all zeros."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        part = short[at:at + 512, None] ^ _XOR
        part *= _FACTOR
        np.minimum(least, part.min(axis=0), out=least)
    if not len(short):
        return np.zeros(REGISTERS, np.uint16)
    value = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.maximum(a, b)


def band_size(similarity: float) -> int:
    """Registers in a band, as many as let sets of this similarity still meet almost surely in one of the bands."""
    return BAND_REGISTERS if similarity >= 1 else min(BAND_REGISTERS, max(1, int(np.log(AGREE) / np.log(max(similarity, 0.01)))))


def bands(sketches: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each band of ``size`` registers of each sketch (rows); keys of different bands differ."""
    keys = (sketches[:, _BAND[:, :size]].astype(np.uint64) * _BAND_FACTOR[:, :size]).sum(axis=2, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ (keys >> np.uint64(30))).view(np.int64)


def at_least(a: np.ndarray, size_a: float, b: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest similarity of one set to each of several is ``similarity`` or more.

    The likelihood of the numbers of larger, smaller and equal registers, given
    the set sizes, has one peak; its slope at ``similarity`` tells the side.
    """
    larger = (a > b).sum(axis=1)
    smaller = (a < b).sum(axis=1)
    equal = b.shape[1] - larger - smaller
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    only_a, only_b = share_a - share_b * similarity, share_b - share_a * similarity
    possible = (only_a > 0) & (only_b > 0)
    only_a, only_b = np.where(possible, only_a, 0.5), np.where(possible, only_b, 0.5)
    step = (BASE - 1) / BASE

    def chance(x):
        return -np.log1p(-x * step) / np.log(BASE)

    def slope(x):
        return step / (1 - x * step) / np.log(BASE)

    both = share_b * slope(only_a) + share_a * slope(only_b)
    rise = equal * both / np.maximum(1 - chance(only_a) - chance(only_b), 1e-9) \
        - larger * share_b * slope(only_a) / chance(only_a) - smaller * share_a * slope(only_b) / chance(only_b)
    return possible & (rise >= 0)
