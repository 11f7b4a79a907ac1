"""Numbers for words and for runs of words, equal where the bytes are equal."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hash of each word, kept for up to half a million words."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return (x ^ (x >> np.uint64(27))) * _ODD ^ (x >> np.uint64(31))


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every `n` neighbouring words; of all words where there are fewer; none without words."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = mixed(out * _ODD + hashes[i : len(hashes) - n + 1 + i])
    return out
