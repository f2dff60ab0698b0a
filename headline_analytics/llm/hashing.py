"""Hashes of words and of runs of words, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers modulo 2^64, so that each has an inverse.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MAX_WORDS = 100_000

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class _Hashes(dict):
    """Remembers the hash of each word seen in this Python worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_seen = _Hashes()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_seen.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a multiplier and of its inverse."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(1 << 12, 1 << n.bit_length())
        ones = np.ones(size, np.uint64)
        up, down = ones.copy(), ones.copy()
        up[1:], down[1:] = base, pow(base, -1, 1 << 64)
        _powers[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    up, down = _powers[base]
    return up[:n], down[:n]


class RunHasher:
    """Hashes of any runs of a text's words, each in constant time."""

    def __init__(self, hashes: np.ndarray, base: int):
        up, self._down = _powers_of(base, len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mixed(hashes + np.uint64(base)) * up[:-1], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the words from each start up to its end."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    done, least = 1, values
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    rest = width - done
    return np.minimum(least[:-rest], least[rest:]) if rest else least
