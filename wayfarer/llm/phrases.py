"""Mines phrases whose words keep together, counting phrases of all lengths in the same cyclic scans."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.staging import staged
from wayfarer.llm.words import mixed
from wayfarer.sources.tables import read_table

#: Bytes of text in one stored run of words.
RUN = 8_000_000
#: Marks are kept for this many bits of a phrase's number, a byte each; a shared mark only counts more phrases.
MARK_BITS = 24
NEVER = 255
#: Phrases that are spelled at a time.
SPELLED = 20_000
#: Bits in one of Spark's bitmaps.
BITMAP = 8 * 4096
#: Odd factor that sets the words of a phrase apart by their place.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

_GAP, _BREAK = 1, 2
#: What each byte is, and the byte that it counts as: A-Z count as a-z.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _GAP
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words of texts, and all words as places among them; -1 stands for the end of a piece.

    Words are lower-cased (A-Z only) and end at blanks and tabs; pieces end at `.,;:!?`, at line breaks and with the text.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    joined = b"\n".join([*texts.drop_null().cast(pa.binary()).to_pylist(), b""]) if len(sizes) else b""
    data = _LOWER[np.frombuffer(joined, np.uint8)]
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32)  # a word's start, then its end
    if not len(edges):
        return pa.array([], pa.binary()), np.zeros(0, np.int32)
    spans = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    words = spans.take(pa.array(np.arange(0, len(edges), 2))).dictionary_encode()
    piece = np.cumsum(kind == _BREAK)[edges[::2]]
    ends = np.flatnonzero(np.diff(piece)) + 1
    return words.dictionary, np.append(np.insert(words.indices.to_numpy(), ends, -1), np.int32(-1))


def word_runs(docs: DataFrame, shards: int) -> DataFrame:
    """The documents' words in runs of one language: run, shard, lang, n_words, words, places (32-bit, into `words`)."""
    size = RUN

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        run = 0
        for rows in slices(batches, size):
            langs = rows.column(0)
            for lang in pc.unique(langs).to_pylist():
                words, places = numbered_words(rows.column(1).filter(pc.equal(langs, lang)))
                if len(words):
                    yield pa.record_batch(
                        [pa.array([task << 24 | run]), pa.array([(task + run) % shards], pa.int32()), pa.array([lang]),
                         pa.array([int((places >= 0).sum())]), pa.array([words.to_pylist()], pa.list_(pa.binary())),
                         pa.array([places.astype("<i4").tobytes()])],
                        ["run", "shard", "lang", "n_words", "words", "places"],
                    )
                    run += 1

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return rows.mapInArrow(number, "run long, shard int, lang string, n_words long, words array<binary>, places binary")


def _by_length(row: dict, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words: that number, the hash of the phrase at every place, and whether it lies in one piece."""
    seed = xxhash.xxh3_64_intdigest(row["lang"].encode())
    known = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in row["words"]), np.uint64, len(row["words"]))
    places = np.frombuffer(row["places"], "<i4")
    words, whole = known[places], places >= 0
    phrases, inside = words, whole
    for n in range(1, longest + 1):
        yield n, phrases, inside
        phrases = mixed(phrases[:-1] * SPREAD + words[n:])
        inside = inside[:-1] & whole[n:]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())


def _scan(runs: DataFrame, marks: np.ndarray, step: int, shards: int, longest: int) -> DataFrame:
    """Counts of the phrases that are due in this step: phrase, size, since, n, run (one that holds it).

    A phrase is counted from the step `since` on, when both phrases of one word less are marked, for one full cycle.
    """

    packed = zlib.compress(marks, 1)  # most of them are alike

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(zlib.decompress(packed), np.uint8)
        for row in _rows(batches):
            since = None
            for size, phrases, inside in _by_length(row, longest):
                since = np.zeros(len(phrases), np.uint8) if since is None else np.maximum(known[:-1], known[1:])
                due = inside & (since <= step) & (since + shards > step)
                for start in range(max(0, step - shards + 1), step + 1):
                    found, n = np.unique(phrases[due & (since == start)], return_counts=True)
                    if len(found):
                        fixed = (pa.array(np.full(len(found), x, kind)) for x, kind in ((size, np.int8), (start, np.int16), (row["run"], np.int64)))
                        yield pa.record_batch([pa.array(found.view(np.int64)), *fixed, pa.array(n)], ["phrase", "size", "since", "run", "n"])
                known = marks[phrases >> np.uint64(65 - len(marks).bit_length())]

    shard = runs.where(F.col("shard") == step % shards).select("run", "lang", "words", "places")
    return shard.mapInArrow(count, "phrase long, size byte, since short, run long, n long")


def _newly_marked(counts: DataFrame) -> np.ndarray:
    """The marks of all phrases given, gathered as bitmaps, whose size has a fixed bound."""
    bit = F.shiftrightunsigned("phrase", 64 - MARK_BITS) + 1  # Spark's first bitmap holds 1 to 32768
    maps = counts.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = [np.zeros(0, np.int64)]
    for part, bits in maps.collect():  # 2 MB at most
        at = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        found.append(at + BITMAP * (part - 1))
    return np.concatenate(found)


def frequent_phrases(runs: DataFrame, least: int, longest: int, shards: int) -> DataFrame:
    """Every phrase of up to `longest` words that occurs `least` times or more: phrase, size, run, n.

    Dynamic counting: each step scans one shard for phrases of all lengths that are due. As soon as both
    phrases of one word less have reached `least`, a phrase is due from the next step on, until it has been
    counted in each shard once. Those that end below `least` are dropped.
    """
    marks = np.full(1 << MARK_BITS, NEVER, np.uint8)
    state, step, last = None, 0, shards
    while step < last:
        found = _scan(runs, marks, step, shards, longest)
        rows = found if state is None else state.unionByName(found)
        # The run that spells a phrase is picked by hash, so that each run has its share of them.
        run = F.max_by("run", F.xxhash64("phrase", "run")).alias("run")
        sums = rows.groupBy("phrase").agg(F.max("size").alias("size"), F.max("since").alias("since"), run, F.sum("n").alias("n"))
        step += 1
        state = staged(sums.where((F.col("n") >= least) | (F.col("since") + shards > step)), "phrase-counts", one_by_one=True)
        new = _newly_marked(state.where((F.col("n") >= least) & (F.col("size") < longest)))
        new = new[marks[new] == NEVER]
        marks[new] = step
        if len(new):
            last = step + shards
    return state.select("phrase", "size", "run", "n")


def _spelled(runs: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Frequent phrases of several words with their text, the numbers of both parts of every cut, and of all shorter phrases inside."""

    longs = pa.list_(pa.int64())
    kinds = {"phrase": pa.int64(), "lang": pa.string(), "text": pa.binary(), "first": longs, "rest": longs, "inner": longs}

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            wanted = np.array(row["wanted"], np.int64).view(np.uint64)
            places, numbers = np.frombuffer(row["places"], "<i4"), []
            for size, phrases, inside in _by_length(row, longest):
                numbers.append(phrases.view(np.int64))
                here = np.flatnonzero(inside & np.isin(phrases, wanted)) if size > 1 else np.zeros(0, np.int64)
                here = here[np.unique(phrases[here], return_index=True)[1]]
                for some in np.split(here, range(SPELLED, len(here), SPELLED)):
                    out = []
                    for i in some:
                        inner = [int(numbers[n - 1][i + j]) for n in range(2, size) for j in range(size - n + 1)]
                        cuts = [(int(numbers[n - 1][i]), int(numbers[size - n - 1][i + n])) for n in range(1, size)]
                        text = b" ".join(row["words"][p] for p in places[i : i + size])
                        out.append((int(numbers[-1][i]), row["lang"], text, [a for a, _ in cuts], [b for _, b in cuts], inner))
                    if out:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds.values())], list(kinds))

    wanted = frequent.where("size > 1").groupBy("run").agg(F.collect_list("phrase").alias("wanted"))
    rows = runs.join(wanted, "run").select("lang", "words", "places", "wanted")
    return rows.mapInArrow(spell, "phrase long, lang string, text binary, first array<long>, rest array<long>, inner array<long>")


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, best: int = 2000, shards: int = 3) -> DataFrame:
    """The phrases of each language whose words keep together best: lang, rank, phrase, a, l, r, n, score.

    Words end at blanks and tabs, pieces at `.,;:!?` and line breaks; A-Z count as a-z. A phrase of 2 to `longest`
    words within a piece that occurs `a` times, `least` or more, is cut after its first k words into parts that
    occur l and r times. Its score is 2000000 * a / (l + r), rounded down, at its lowest cut, the first of equal
    ones. Phrases that lie in a longer one at least 0.8 times as frequent are left out. Each language gives its
    `best` phrases by score, then a, then text; n counts its words.

    Null texts count as empty, a null lang as `und`; repeated rows count each; an empty table gives no row; other
    columns, doc_id among them, are ignored. Words are told apart by 64-bit hashes. Memory follows the
    longest text, not the length of the table. A cycle has `shards` steps; more find phrases earlier in a cycle, but cost a job each.
    """
    runs = staged(word_runs(docs, shards), "word-runs", large_rows=True)
    frequent = frequent_phrases(runs, least, longest, shards)
    counts = frequent.select("phrase", "n")
    spelled = staged(_spelled(runs, frequent, longest).join(counts.withColumnRenamed("n", "a"), "phrase"), "phrases", one_by_one=True)
    longer = spelled.select(F.explode("inner").alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    lone = spelled.join(longer, "phrase", "left").where(F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True)))
    cuts = lone.select("phrase", "a", F.posexplode(F.arrays_zip("first", "rest")).alias("k", "cut")).select("phrase", "a", "k", "cut.*")
    cuts = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    score = F.expr("2000000bd * cast(a as decimal(20, 0)) div (l + r)")
    weakest = cuts.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    totals = runs.groupBy("lang").agg(F.sum("n_words").alias("n"))
    rows = lone.select("phrase", "lang", "text", "a").join(weakest, "phrase").join(totals, "lang")
    rows = rows.select("lang", F.col("text").cast("string").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language over all documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
