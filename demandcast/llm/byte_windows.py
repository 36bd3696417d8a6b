"""Hashes of all fixed-length byte windows of a buffer, in NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte value.
_BYTE_VALUES = np.random.default_rng(50).integers(0, 1 << 64, size=256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WindowHasher:
    """64-bit hashes of byte windows, each independent of where it stands.

    A window's hash is a polynomial in an odd base modulo 2^64, taken from
    prefix sums, then mixed so that all its bits depend on all bytes.
    """

    def __init__(self, longest: int):
        """``longest``: the largest buffer, in bytes."""
        self.longest = longest
        self._up = _powers(_BASE, longest + 1)
        self._down = _powers(_INVERSE, longest + 1)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[:len(data)], out=out[1:])
        return out

    def hashes(self, prefix: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the windows ``[start, end)`` over the prefix sums."""
        return mix((prefix[ends] - prefix[starts]) * self._down[:len(prefix)][starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out
