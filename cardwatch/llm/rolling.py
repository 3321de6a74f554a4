"""Vectorised 64-bit hashes of substrings, from one pass of prefix sums over a text."""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.cumprod(out)


class SubstringHashes:
    """Hashes of any substrings of byte strings; equal substrings hash alike anywhere."""

    def __init__(self):
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(BASE, n), _powers(INVERSE, n)

    def read(self, data: np.ndarray) -> SubstringHashes:
        """Take a text as an array of bytes."""
        n = len(data)
        if n >= len(self.up):
            self._grow(2 * n)
        self.sums = np.zeros(n + 1, U64)
        np.cumsum((data.astype(U64) + U64(1)) * self.up[:n], out=self.sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the window at every place."""
        sums = self.sums
        return mix((sums[size:] - sums[:-size]) * self.down[: len(sums) - size])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy over all bits."""
    values = values ^ (values >> U64(32))
    values = values * U64(0xD6E8FEB86659FD93)
    values ^= values >> U64(32)
    values *= U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))
