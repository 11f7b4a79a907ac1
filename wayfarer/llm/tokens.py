"""Token ids of whole texts by a Hugging Face `tokenizers` file, with repeated words encoded once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space of any script that doubles.
_DOUBLED = r"[\s\pZ\x0b\x1c-\x1f\x{85}]{2}"

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, keeping the ids of up to `max_words` words.

    Where white space never doubles, no token crosses the end of a word, so a text's ids are those
    of its words, each with the blank or line break before it. Other texts, and those that hold one of the
    tokenizer's special tokens, go to the tokenizer whole. Texts are cut and their different words found in
    Arrow; only those that are not stored yet are encoded. Once the store is full, further words are
    encoded anew for each batch; when that happened for twice as many words as it holds, it restarts.
    """

    def __init__(self, path: str, max_words: int = 1_200_000) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_DOUBLED, *special])
        self._marks = {m: self._tokenizer.encode(m, add_special_tokens=False).ids[0] for m in ".,"}
        self._max_words = max_words
        self._restart()

    def _restart(self) -> None:
        self._number: dict[str, int] = {}
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._passing = 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        return np.array(found.ids, np.uint32), np.cumsum(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one uint32 array, and the number of ids of each text; null counts as empty."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self._whole)
        words, places, pieces = _cut(pc.if_else(whole, "", texts))
        store, ends, numbers = self._numbered(words)
        ids, size = _gathered(store, ends, numbers[places])
        upto = np.concatenate([[0], np.cumsum(size)])[pieces]
        lengths = np.diff(upto)
        if pc.any(whole).as_py():
            parts = [ids[a:b] for a, b in zip(upto[:-1], upto[1:])]
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                found = self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False)
                parts[i] = np.array(found.ids, np.uint32)
                lengths[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, lengths

    def _numbered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stored ids, where each stored word's end, and the numbers there of the given different words."""
        if self._passing > 2 * self._max_words:
            self._restart()
        known = len(self._number)
        unseen = [w for w in words if w not in self._number]
        # A letter never joins a full stop or comma after it, so only the word before that is encoded.
        marked = [w for w in unseen if w[-1:] in (".", ",") and w[-2:-1].isalpha()]
        stems = [w[:-1] for w in marked]
        new = list(set(unseen).difference(marked).union(stems).difference(self._number))
        ends, store = self._ends, self._ids
        if new:
            ids, upto = self._encode_words(new)
            self._number.update(zip(new, range(known, known + len(new))))
            ends, store = np.concatenate([ends, ends[-1] + upto]), np.concatenate([store, ids])
        if marked:
            stem = np.fromiter(map(self._number.__getitem__, stems), np.int64, len(stems))
            ids, size = _gathered(store, ends, stem)
            upto = np.cumsum(size)
            ids = np.insert(ids, upto, [self._marks[w[-1]] for w in marked])
            self._number.update(zip(marked, range(len(ends) - 1, len(ends) - 1 + len(marked))))
            ends, store = np.concatenate([ends, ends[-1] + upto + np.arange(1, len(marked) + 1)]), np.concatenate([store, ids])
            new += marked
        numbers = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        if known + len(new) <= self._max_words:
            self._ends, self._ids = ends, store
        else:
            self._passing += len(new)
            for word in new:
                del self._number[word]
        return store, ends, numbers


def _cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of texts with the blank or line break before each, all words as places among
    them, and where each text's words start and end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[: offsets[-1]]
    first = (data == 32) | (data == 10)
    first[: offsets[0]] = False
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first).astype(np.int32)
    ends = np.append(starts, offsets[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(starts, offsets)


def _gathered(store: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stored ids of numbered words one after another, and how many each has."""
    size = ends[words + 1] - ends[words]
    return store[np.arange(size.sum()) + np.repeat(ends[words] - np.cumsum(size) + size, size)], size


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
