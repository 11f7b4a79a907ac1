"""Packs tokenized examples into fixed-length training sequences under several limits at once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.tokens import encoder
from wayfarer.sources.tables import read_table

#: Bytes of text tokenized at once.
TEXT_RUN = 8_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. A gap of `least_cut` tokens or more that no waiting example fits
    is filled by the head of the largest one."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    least_cut: int = 16


class Pool:
    """Examples that wait for a sequence, as vectors of tokens, segments and loss-bearing tokens."""

    def __init__(self, limits: Limits) -> None:
        self._limits = limits
        self._most = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self._load = np.zeros((0, 3))
        self._pieces: list[tuple] = []

    def __len__(self) -> int:
        return len(self._pieces)

    def add(self, pieces: list[tuple]) -> None:
        """Pieces are (doc_id, start, ids, doc_tokens, prompt tokens of the document)."""
        if pieces:
            self._load = np.concatenate([self._load, np.array([self._vector(p) for p in pieces], np.float64)])
            self._pieces += pieces

    def _vector(self, piece: tuple) -> tuple[int, int, int]:
        _, start, ids, _, prompt = piece
        return len(ids), 1, len(ids) - min(len(ids), max(0, prompt - start))

    def fill(self) -> list[tuple]:
        """Takes one sequence out of the pool: again and again the fitting example whose vector has the
        largest dot product with what is left, each dimension as a share of its limit."""
        left, taken = self._most.copy(), []
        while len(self._pieces) and left[0] > 0 and left[1] > 0:
            tokens, segments, loss = self._load.T
            fits = np.flatnonzero((tokens <= left[0]) & (segments <= left[1]) & (loss <= left[2]))
            if len(fits):
                worth = self._load[fits] @ (left / self._most**2)
                piece = self._remove(int(fits[worth.argmax()]))
            else:
                room = int(min(left[0], left[2]))
                if room < self._limits.least_cut and taken:
                    break
                doc_id, start, ids, total, prompt = self._remove(int(self._load[:, 0].argmax()))
                piece = (doc_id, start, ids[:room], total, prompt)
                self.add([(doc_id, start + room, ids[room:], total, prompt)])
            taken.append(piece)
            left -= self._vector(piece)
        return taken

    def _remove(self, at: int) -> tuple:
        """The last piece moves to the free place."""
        piece, last = self._pieces[at], self._pieces.pop()
        if at < len(self._pieces):
            self._pieces[at] = last
            self._load[at] = self._load[-1]
        self._load = self._load[:-1]
        return piece


def _examples(run: pa.RecordBatch, path: str, end_id: int) -> Iterator[tuple]:
    """(doc_id, ids with the end id, prompt tokens) of each row."""
    coder = encoder(path)
    ids, sizes = coder.encode(run.column(1))
    first, firsts = coder.encode(run.column(2))
    ends, prompt_ends = np.cumsum(sizes), np.cumsum(firsts)
    for i, doc_id in enumerate(run.column(0).to_pylist()):
        prompt = first[prompt_ends[i] - firsts[i] : prompt_ends[i]]
        yield doc_id, np.concatenate([prompt, ids[ends[i] - sizes[i] : ends[i]], [end_id]]).astype("<u4"), len(prompt)


def pack_examples(
    docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None, waiting: int = 3000
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and the piece's `ids`
    (little-endian unsigned 32-bit).

    An example is the tokens of `prompt` (a column; these bear no loss), those of `text` and `end_id`.
    One that exceeds a sequence is cut, its full parts making sequences of their own. Each input
    partition packs its own examples, up to about `waiting` of them at a time, so nothing is shuffled
    and only a partition's last sequence may stay mostly empty. Null texts count as empty and still
    give their end id; rows with equal or null ids are packed like any other; an empty table gives no
    row; other columns are ignored.
    """
    most = min(limits.tokens, limits.loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, sequence = Pool(limits), TaskContext.get().partitionId() << 33
        done: list[list[tuple]] = []

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in done:
                offset = 0
                for doc_id, start, ids, total, _ in pieces:
                    out.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            done.clear()
            columns = list(zip(*out)) or [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for run in slices(batches, TEXT_RUN):
            for doc_id, ids, prompted in _examples(run, tokenizer, end_id):
                full = len(ids) // most * most
                cuts = [(doc_id, at, ids[at : at + most], len(ids), prompted) for at in range(0, full, most)]
                if most == limits.tokens:
                    done += [[piece] for piece in cuts]
                else:
                    pool.add(cuts)
                if len(ids) > full:
                    pool.add([(doc_id, full, ids[full:], len(ids), prompted)])
            while len(pool) > waiting:
                done.append(pool.fill())
            yield rows()
        while len(pool):
            done.append(pool.fill())
        yield rows()

    prompts = F.col(prompt) if prompt else F.lit(None)
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), prompts.cast("string").alias("prompt"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return source.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, each piece with the CRC-32 of its ids.

    `tokenizer` is a tokenizers file, byte_bpe_50k.json of the folder TOKENIZER_DIR unless given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_examples(read_table(spark, tables_dir, "documents"), tokenizer, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
