"""Suffix arrays in numpy, and the smallest owner of every fixed-length string in a set of pieces."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and rank of all suffixes of a byte array, by Larsson and Sadakane's refinement.

    Suffixes are first sorted by eight bytes. Then only groups that are still equal are sorted again, by
    the rank of what follows the compared part, which doubles each time.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    word = np.zeros(n, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(word)
    new = np.ones(n, bool)
    new[1:] = np.diff(word[order]) != 0
    place = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    compared = 8
    while True:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            return order, rank
        suffix = order[open_]
        after = np.where(suffix + compared < n, rank[np.minimum(suffix + compared, n - 1)], -1)
        key = rank[suffix] * (n + 1) + after + 1
        sort = np.argsort(key)
        order[open_], key = suffix[sort], key[sort]
        new[open_[1:]] |= key[1:] != key[:-1]
        rank[order[open_]] = np.maximum.accumulate(np.where(new[open_], open_, 0))
        compared *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, lanes: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in order, up to `most`, by Kasai's rule.

    A suffix shares at most one byte less with its neighbour than the suffix that starts one byte earlier.
    The rule runs through many stretches of the text side by side; `lanes` are their first positions.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(most + 1, np.uint8)])
    lengths = np.diff(np.append(lanes, n))
    lanes = lanes[np.argsort(-lengths, kind="stable")]
    lengths = -np.sort(-lengths)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    shared = np.zeros(n, np.int64)
    known = np.zeros(len(lanes), np.int64)
    for step in range(int(lengths[0])):
        live = int(np.searchsorted(-lengths, -step))
        here = lanes[:live] + step
        other = before[here]
        known = np.maximum(known[:live] - 1, 0)
        known[other < 0] = 0
        going = np.flatnonzero(other >= 0)
        while len(going):
            a, b, k = here[going], other[going], known[going]
            same = (k < most) & (a + k < n) & (b + k < n)
            same &= padded[np.minimum(a + k, n)] == padded[np.minimum(b + k, n)]
            going = going[same]
            known[going] += 1
        shared[here] = known
    out = np.zeros(n, np.int64)
    out[rank] = shared
    return out


class Shard:
    """The strings of `length` bytes that start in some pieces, sorted, with their smallest owner.

    A piece of b bytes holds b - length + 1 such strings.
    """

    def __init__(self, pieces: list[bytes], owners: np.ndarray, length: int) -> None:
        text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces], np.int64)
        first = np.cumsum(sizes) - sizes
        order, rank = suffix_array(text)
        lanes = np.unique(np.concatenate([first, np.arange(0, len(text), 256)]))  # long pieces make several lanes
        shared = common_prefixes(text, order, rank, lanes, length)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        starts = np.arange(len(text)) - first[piece] <= sizes[piece] - length
        listed = starts[order]
        group = np.cumsum(shared < length)[listed]
        suffix = order[listed]
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        self.owner = np.minimum.reduceat(owners[piece[suffix]], begins)
        view = np.ndarray((len(text) - length + 1,), f"S{length}", text, strides=(1,))
        self.strings = view[suffix[begins]]
        self._group = np.full(len(text), -1)
        self._group[suffix] = np.cumsum(np.diff(group, prepend=-1) != 0) - 1
        self.sizes, self._starts = sizes - length + 1, starts

    def merge(self, other: Shard) -> None:
        """Gives strings that both shards hold their smaller owner, found by binary search."""
        at = np.minimum(np.searchsorted(other.strings, self.strings), len(other.strings) - 1)
        both = np.flatnonzero(other.strings[at] == self.strings)
        least = np.minimum(self.owner[both], other.owner[at[both]])
        self.owner[both], other.owner[at[both]] = least, least

    def owners(self) -> np.ndarray:
        """The smallest owner of each string, piece by piece; `sizes` has the number of each piece's strings."""
        return self.owner[self._group[self._starts]]
