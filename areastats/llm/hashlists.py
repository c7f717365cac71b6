"""Sorted lists of hashes in few bytes.

A list is stored as the gaps between its values in Golomb-Rice code: the low bits of a
gap as they are, and the rest as a count of zeros before a one.
"""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray, start: int = 0) -> bytes:
    """Code a sorted array of unsigned 64-bit values, none below ``start``."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(start))
    low_bits = max(0, int(np.log2(max(float(gaps.mean()) * 0.69, 1.0))))
    ends = np.cumsum((gaps >> np.uint64(low_bits)) + np.uint64(1)).astype(np.int64) - 1
    high = np.zeros(int(ends[-1]) + 1, np.uint8)
    high[ends] = 1
    low = np.empty((low_bits, len(values)), np.uint8)
    for bit in range(low_bits):
        low[bit] = (gaps >> np.uint64(bit)).astype(np.uint8) & 1
    header = np.array([len(values), low_bits], "<u4").tobytes()
    return header + np.packbits(low).tobytes() + np.packbits(high).tobytes()


def length(coded: bytes) -> int:
    """Number of values in a coded list."""
    return int(np.frombuffer(coded, "<u4", 1)[0]) if coded else 0


def unpack(coded: bytes, start: int = 0) -> np.ndarray:
    """The values of a coded list."""
    if not coded:
        return np.zeros(0, np.uint64)
    count, low_bits = map(int, np.frombuffer(coded, "<u4", 2))
    middle = 8 + (count * low_bits + 7) // 8
    low = np.unpackbits(np.frombuffer(coded[8:middle], np.uint8), count=count * low_bits).reshape(low_bits, count)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(coded[middle:], np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low_bits)
    for bit in range(low_bits):
        gaps |= low[bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps) + np.uint64(start)
