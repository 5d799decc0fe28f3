"""Hashes of all windows of a sequence from one prefix array.

With prefix sums S[i] = sum of x_k * B^k for k < i (modulo 2^64), the window from
i to j hashes to (S[j] - S[i]) / B^i, which depends only on its content. B is odd,
so it has an inverse, and NumPy's wrapping integers do the modular arithmetic.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers of the base (row 0) and of its inverse (row 1), at least n of each."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << n.bit_length()
        _powers = np.ones((2, size), np.uint64)
        for row, base in zip(_powers, (_BASE, pow(_BASE, -1, 1 << 64))):
            np.cumprod(np.full(size - 1, base, np.uint64), out=row[1:])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hashes(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, items), np.uint64, len(items))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0, : len(values)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of `size` items, from the prefix sums; none if there are fewer items."""
    n = len(sums) - size
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix((sums[size:] - sums[:n]) * powers(len(sums))[1, :n])
