"""Removes passages that an earlier document already has, byte by byte and exactly.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller doc_id.

1. Of identical texts only the first is searched; the others go whole.
2. Each string has an anchor, the smallest hash of the 24-byte strings in it. Equal strings have equal
   anchors, so only strings whose anchor occurs in several texts can repeat.
3. Neighbouring strings with the same such anchor form a piece of text. Equal pieces are merged, keeping
   the first owner, and pieces with the same anchor meet in one partition, sorted by anchor. There suffix
   arrays of a few megabytes each give the first owner of every string. Those that share an anchor are
   merged by binary search; one is released when its last anchor has ended.
4. An anchor with more text than one suffix array takes, such as that of a licence line, has its strings
   dealt out by their own hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.staging import staged
from wayfarer.llm.suffixes import Shard
from wayfarer.llm.words import mixed
from wayfarer.sources.tables import read_table

#: Bytes of an anchor.
GRAM = 24
TEXT_RUN = 4_000_000
#: Bytes of text under one suffix array.
SHARD = 2_000_000
#: Bytes of text whose anchors are compared at once.
ANCHORED = 32_000_000


def anchors(text: bytes, length: int) -> np.ndarray:
    """The anchor of the string of `length` bytes at each position."""
    n = len(text) - GRAM + 1
    if len(text) < length:
        return np.zeros(0, np.uint64)
    thirds = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    least = mixed(mixed(mixed(thirds[:n]) + thirds[8 : n + 8]) + thirds[16:])
    width, span = 1, length - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(text) - length + 1], least[span - width :]) >> np.uint64(1)


def _codes(anchor: np.ndarray, parts: int) -> np.ndarray:
    """An anchor's part, and below it 32 of its bits; the few anchors that agree in these only cost time."""
    anchor = anchor.astype(np.int64)
    return ((anchor >> 32) % parts << 32) | (anchor & 0xFFFFFFFF)


def _shared_anchors(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """(text_key, code) of anchors that occur in texts with different keys."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, TEXT_RUN):
            texts = dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
            found = [np.unique(anchors(t, length)) for t in texts.values()]
            owner = np.repeat(np.array(list(texts), np.int64), list(map(len, found)))
            code = _codes(np.concatenate(found), parts)
            order = np.argsort(code >> 32, kind="stable")
            part, begins = (code >> 32)[order], np.flatnonzero(np.diff((code >> 32)[order], prepend=-1))
            cut = lambda x: pa.array([c.tobytes() for c in np.split(x[order], begins[1:])] if len(part) else [], pa.binary())
            yield pa.record_batch([pa.array(part[begins], pa.int32()), cut(owner), cut(code.astype(np.uint32))], ["part", "owners", "codes"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = (row for rows in batches for row in zip(*(c.to_pylist() for c in rows.columns)))
        for part, group in groupby(blobs, itemgetter(0)):  # sorted by part, so one is held at a time
            _, owners, codes = zip(*group)
            owner, code = np.frombuffer(b"".join(owners), np.int64), np.frombuffer(b"".join(codes), np.uint32)
            order = np.lexsort((owner, code))
            owner, code = owner[order], code[order] | np.int64(part << 32)
            begins = np.diff(code, prepend=-1) != 0
            group = np.cumsum(begins) - 1
            first = owner[begins]
            several = np.bincount(group[owner != first[group]], minlength=len(first)) > 0
            keep = several[group] & (begins | (np.diff(owner, prepend=0) != 0))
            for at in range(0, int(keep.sum()), 100_000):
                yield pa.record_batch([pa.array(x[keep][at : at + 100_000]) for x in (owner, code)], ["text_key", "code"])

    found = texts.select("text_key", "bytes").mapInArrow(find, "part int, owners binary, codes binary")
    return found.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(share, "text_key long, code long")


def _pieces(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Pieces (doc_id, start, anchor, piece_key, piece) of texts that come with their shared anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, TEXT_RUN, "bytes"):
            out = []
            for doc_id, text, shared in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "bytes", "shared"))):
                own = anchors(text, length).astype(np.int64)
                begins = np.flatnonzero(np.diff(own, prepend=-1))
                ends = np.append(begins[1:], len(own)) + length - 1
                for i in np.flatnonzero(np.isin(_codes(own[begins], parts), np.array(shared, np.int64))):
                    piece = text[begins[i] : ends[i]]
                    out.append((doc_id, int(begins[i]), int(own[begins[i]]), xxhash.xxh3_64_intdigest(piece) >> 1, piece))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            names = ["doc_id", "start", "anchor", "piece_key", "piece"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 5, kinds)], names)

    return texts.mapInArrow(cut, "doc_id long, start long, anchor long, piece_key long, piece binary")


def _first_owners(pieces: DataFrame, length: int, parts: int) -> DataFrame:
    """(anchor, piece_key, owners): for each string of a piece the smallest doc_id that has it.

    Pieces of which no document loses anything are left out. A piece that is the only one with its anchor
    holds strings that occur nowhere else, so its first owner is theirs and no suffix array is needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(rows: pa.RecordBatch, owners: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
            ends = np.cumsum(sizes)
            least = np.minimum.reduceat(owners, ends - sizes) if len(sizes) else owners
            lost = np.flatnonzero(least < rows.column("last").to_numpy())
            data = owners.astype(np.int64).tobytes()
            blobs = [data[8 * a : 8 * b] for a, b in zip((ends - sizes)[lost].tolist(), ends[lost].tolist())]
            keys = [rows.column(c).take(pa.array(lost, pa.int64())) for c in ("anchor", "piece_key")]
            return pa.record_batch([*keys, pa.array(blobs, pa.binary())], ["anchor", "piece_key", "owners"])

        linked: list[tuple[pa.RecordBatch, Shard]] = []  # the last shards, all with pieces of the newest anchor
        for rows in slices(batches, SHARD, "piece"):
            only = rows.filter(pc.equal(rows.column("alike"), 1))
            sizes = pc.binary_length(only.column("piece")).to_numpy(zero_copy_only=False).astype(np.int64) - length + 1
            yield listed(only, np.repeat(only.column("owner").to_numpy(), sizes), sizes)
            rows = rows.filter(pc.greater(rows.column("alike"), 1))
            if not rows.num_rows:
                continue
            begin, end = (rows.column("anchor")[i].as_py() for i in (0, rows.num_rows - 1))
            if linked and linked[-1][0].column("anchor")[-1].as_py() != begin:
                yield from (listed(done, shard.owners(), shard.sizes) for done, shard in linked)
                linked = []
            newest = Shard(rows.column("piece").to_pylist(), rows.column("owner").to_numpy(), length)
            for _, earlier in linked:
                earlier.merge(newest)
            if begin != end:  # the anchor that linked the earlier ones has ended
                yield from (listed(done, shard.owners(), shard.sizes) for done, shard in linked)
                linked = []
            linked.append((rows.drop_columns(["piece"]), newest))
        yield from (listed(done, shard.owners(), shard.sizes) for done, shard in linked)

    merged = pieces.groupBy("anchor", "piece_key", "piece").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    merged = merged.repartition(parts, "anchor").withColumn("alike", F.count("*").over(Window.partitionBy("anchor")))
    merged = merged.where("alike > 1 or owner < last").sortWithinPartitions("anchor")
    return merged.mapInArrow(run, "anchor long, piece_key long, owners binary")


def _frequent_anchors(pieces: DataFrame) -> DataFrame:
    """Anchors whose pieces have more text than goes under one suffix array."""
    return pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("size")).where(F.col("size") > SHARD).select("anchor")


def _owners_by_string(pieces: DataFrame, length: int) -> DataFrame:
    """What `_first_owners` gives, but each string is looked up by its hash, so no task holds an anchor's pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, TEXT_RUN // 16, "piece"):
            texts = rows.column("piece").to_pylist()
            sizes = np.array([len(t) - length + 1 for t in texts])
            strings = [xxhash.xxh3_64_intdigest(t[i : i + length]) >> 1 for t, n in zip(texts, sizes.tolist()) for i in range(n)]
            places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            own = [np.repeat(x, sizes) for x in (*(rows.column(c).to_numpy() for c in ("anchor", "piece_key", "owner", "last")), sizes)]
            yield pa.record_batch([*map(pa.array, own), pa.array(places), pa.array(strings, pa.int64())], names)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            blobs = []
            for size, found in zip(rows.column("size").to_pylist(), rows.column("found").to_pylist()):
                owners = np.full(size, np.iinfo(np.int64).max)  # of these strings no document loses any
                owners[[f["place"] for f in found]] = [f["least"] for f in found]
                blobs.append(owners.tobytes())
            yield pa.record_batch([rows.column("anchor"), rows.column("piece_key"), pa.array(blobs, pa.binary())], ["anchor", "piece_key", "owners"])

    names = ["anchor", "piece_key", "owner", "last", "size", "place", "string"]
    merged = pieces.groupBy("anchor", "piece_key", "piece").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    strings = staged(merged.mapInArrow(cut, ", ".join(f"{c} long" for c in names)), "strings")
    repeated = strings.groupBy("anchor", "string").agg(F.min("owner").alias("least"), F.max("last").alias("most")).where("least < most").drop("most")
    # Written at once, so that Spark may split the join where one string is in very many pieces.
    found = staged(strings.join(repeated, ["anchor", "string"]).where("least < last").select("anchor", "piece_key", "size", "place", "least"), "found")
    found = found.groupBy("anchor", "piece_key", "size").agg(F.collect_list(F.struct("place", "least")).alias("found"))
    return found.mapInArrow(listed, "anchor long, piece_key long, owners binary")


def _cut_texts(found: DataFrame, length: int) -> DataFrame:
    """Spans and the checksum of what stays, for texts with the pieces that hold repeated strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, TEXT_RUN, "bytes"):
            spans, digests = [], []
            for doc_id, text, pieces in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "bytes", "pieces"))):
                sizes = np.array([len(p["owners"]) // 8 for p in pieces])
                places = np.arange(sizes.sum()) + np.repeat(np.array([p["start"] for p in pieces]) - np.cumsum(sizes) + sizes, sizes)
                starts = places[np.frombuffer(b"".join([p["owners"] for p in pieces]), np.int64) < doc_id]
                change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(starts + length, minlength=len(text) + 1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                spans.append([{"first": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                digests.append(hashlib.sha256(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()).hexdigest())
            span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([rows.column("doc_id"), pa.array(spans, span), pa.array(digests)], ["doc_id", "spans", "kept_sha256"])

    return found.mapInArrow(run, "doc_id long, spans array<struct<first:long,end:long>>, kept_sha256 string")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, `spans` (first and end byte of each removed run) and kept_sha256.

    Texts are judged as UTF-8 on the input, not on what is left, and matches never cross documents. Null texts
    count as empty. Rows without doc_id have no order, so they lose nothing and take nothing from others;
    rows that repeat a doc_id keep what they share with each other. An empty table gives no row; other columns
    are ignored. Texts, and pieces or strings with the same anchor, are told apart by 64-bit hashes.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long"), data.alias("bytes")).withColumn("text_key", F.xxhash64("bytes"))
    slim = staged(rows.select("doc_id", "text_key", F.octet_length("bytes").cast("long").alias("n_bytes"), F.sha2("bytes", 256).alias("sha256")), "texts")
    first = slim.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("first_id"))

    n_bytes = slim.agg(F.sum("n_bytes")).first()[0] or 0
    groups = max(parts, -(-n_bytes // ANCHORED))
    shared = staged(_shared_anchors(rows.where("doc_id is not null"), length, groups), "shared")
    wanted = shared.groupBy("text_key").agg(F.collect_list("code").alias("shared")).join(first, "text_key").select(F.col("first_id").alias("doc_id"), "shared")
    texts = staged(rows.select("doc_id", "bytes").join(wanted, "doc_id"), "repeating")
    pieces = staged(_pieces(texts, length, groups), "pieces")
    frequent = staged(_frequent_anchors(pieces), "frequent")
    if frequent.isEmpty():
        owners = staged(_first_owners(pieces, length, parts), "owners")
    else:
        usual = _first_owners(pieces.join(frequent, "anchor", "left_anti"), length, parts)
        owners = staged(usual.union(_owners_by_string(pieces.join(frequent, "anchor", "left_semi"), length)), "owners")
    hits = pieces.select("doc_id", "start", "anchor", "piece_key").join(owners, ["anchor", "piece_key"])
    hits = hits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "owners")).alias("pieces"))
    cut = staged(_cut_texts(texts.select("doc_id", "bytes").join(hits, "doc_id"), length), "cut")

    whole = (F.col("doc_id") > F.col("first_id")) & (F.col("n_bytes") >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<first:long,end:long>>")
    return slim.join(first, "text_key", "left").join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes",
        F.when(whole, all_of_it).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and the checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return repeated_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )
