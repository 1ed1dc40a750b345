"""Vectorized Karp-Rabin substring hashing."""

import numpy as np

# Any odd number has an inverse modulo 2**64. This one is 2**64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15


class KarpRabin:
    """Polynomial hashing modulo 2**64 using prefix sums. Power tables are cached across calls."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _prefix_sums(self, symbols: np.ndarray) -> np.ndarray:
        size = len(symbols) + 2
        if len(self._powers) < size:
            self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
            self._inverses = np.cumprod(np.full(size, pow(_BASE, -1, 2**64), np.uint64))
        sums = np.zeros(size - 1, np.uint64)
        np.cumsum(symbols * self._powers[2:size], out=sums[1:])
        return sums

    def windows(self, symbols: np.ndarray, length: int) -> np.ndarray:
        """Hash every full sliding window of ``length`` symbols."""
        sums = self._prefix_sums(symbols)
        window_sums = sums[length:] - sums[:-length]
        return window_sums * self._inverses[: len(window_sums)]

    def stretches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each segment between consecutive ``offsets``."""
        return self.spans(symbols, offsets[:-1], offsets[1:])

    def spans(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Hash the symbols in each ``[start, stop)`` span."""
        sums = self._prefix_sums(symbols)
        return (sums[stops] - sums[starts]) * self._inverses[starts]


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix polynomial hashes bijectively so the low bits are as uniform as the high bits."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)
