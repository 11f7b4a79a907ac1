"""Groups documents whose sets of word n-grams have a Jaccard similarity of at least 0.8, exactly.

1. A first pass counts all n-grams in a table of fixed size and gives each distinct set its id.
2. Two sets that similar share several of the first fifth of their n-grams, rarest first. Pairs that do are
   edges. Where many sets share one such n-gram, those whose sizes chain together get an edge to the first of
   them instead. Components of these edges hold every similar pair, and mostly little else.
3. In a tile, sets meet only sets of similar size. The bits in which two hashed bitmaps differ bound
   their overlap from above. Tiles of bitmaps alone first split the components further; then tiles
   with the sorted n-grams intersect the pairs within the bound, until a set has joined every class it
   belongs to.
4. A component too large for one tile is dealt over several, each with the component's central set, which
   edited copies of one text all resemble. What is not in that set's class is cut into blocks by size, and
   each two blocks whose sizes can match meet in a tile of their own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.components import connected_components
from wayfarer.llm.staging import staged
from wayfarer.llm.words import WordHashes, runs_of
from wayfarer.sources.tables import read_table

#: N-grams are counted in 2^20 cells, kept in 64 parts.
CELLS, PARTS = 1 << 20, 64
#: N-grams that one tile holds, about 8 bytes each.
TILE = 2_000_000
TEXT_RUN = 4_000_000
#: Sets that share a rare n-gram and are still compared two by two for it.
GROUP = 16
#: Sets from which the centre of a large component is taken, about.
SAMPLE = 200


def shingles(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams, with A to Z in lower case."""
    return np.unique(runs_of(hashes.of((text or "").encode("utf-8", "replace").lower().split()), n))


def _set_id(found: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(found.tobytes()) >> 1 if len(found) else None


def bitmap(found: np.ndarray) -> np.ndarray:
    """One bit or two for each n-gram, set where an odd number of them hash to it; as 64-bit words."""
    bits = max(64, 1 << len(found).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _apart(maps: np.ndarray, own: np.ndarray) -> np.ndarray:
    """In how many bits each bitmap differs from `own`; where they are half as wide, its halves are added up
    bit by bit without carry."""
    own = own if len(own) == maps.shape[1] else own[: maps.shape[1]] ^ own[maps.shape[1] :]
    return np.bitwise_count(maps ^ own).sum(axis=1, dtype=np.int64)


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """A row (doc_id, text_key, n_shingles, set_id, bitmap) per document, and rows (part, cells) with each task's counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, cells = WordHashes(), np.zeros(CELLS, np.uint32)
        names = ["doc_id", "text_key", "n_shingles", "set_id", "bitmap", "part", "cells"]
        for rows in slices(batches, TEXT_RUN):
            found = [shingles(t, n, hashes) for t in rows.column(2).to_pylist()]
            cells += np.bincount((np.concatenate(found) >> np.uint64(44)).astype(np.int64), minlength=CELLS).astype(np.uint32)
            empty = [pa.nulls(len(found), k) for k in (pa.int32(), pa.binary())]
            yield pa.record_batch([*rows.columns[:2], pa.array(map(len, found), pa.int64()), pa.array(map(_set_id, found), pa.int64()),
                                   pa.array([bitmap(f).tobytes() for f in found]), *empty], names)
        if cells.any():
            empty = [*[pa.nulls(PARTS, pa.int64())] * 4, pa.nulls(PARTS, pa.binary())]
            yield pa.record_batch([*empty, pa.array(range(PARTS), pa.int32()), pa.array([c.tobytes() for c in np.split(cells, PARTS)])], names)

    return docs.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_id long, bitmap binary, part int, cells binary")


def _levels(counts: DataFrame) -> np.ndarray:
    """How common the n-grams of each cell are, on a logarithmic scale that fits one byte."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, cells in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, np.uint32).astype(np.float64)
        logs = [(16 * np.log2(1 + s) / 4).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(logs, pa.binary())], ["part", "cells"])

    levels = np.zeros((PARTS, CELLS // PARTS), np.uint8)
    for row in counts.repartition(PARTS, "part").mapInArrow(add, "part int, cells binary").collect():  # 1 MB in all
        levels[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return levels.ravel()


def _chained(key: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins rows of equal key whose size ranges lie within the similarity of one another.

    Rows are sorted by key and low. Returns the first row of each run, its largest size, and each row's run.
    """
    reach = high.copy()
    new = np.ones(len(key), bool)
    same_key = key[1:] == key[:-1]
    # Within a key sizes ascend, so the largest size so far is the last one, but for ranges joined before.
    while True:
        new[1:] = ~same_key | (100 * reach[:-1] < 80 * low[1:])
        grown = reach.copy()
        grown[1:] = np.where(new[1:], high[1:], np.maximum(reach[:-1], high[1:]))
        if (grown == reach).all():
            break
        reach = grown
    first = np.flatnonzero(new)
    return first, np.maximum.reduceat(high, first) if len(first) else high, np.cumsum(new) - 1


def _shared_at_least(size: np.ndarray | int) -> np.ndarray | int:
    """How many of their rarest n-grams two similar sets share at least, the smaller of which has this size."""
    return 1 + size // 40


def _paired(size: np.ndarray, owner: np.ndarray, run: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All pairs (a, b, least) of a run's sets whose sizes allow a link; rows are sorted by run and size."""
    here, step = np.arange(len(run)), 1
    while True:
        here = here[here + step < len(run)]
        here = here[run[here] == run[here + step]]
        if not len(here):
            return
        i = here[100 * size[here] >= 80 * size[here + step]]
        yield _edges(owner[i], owner[i + step], _shared_at_least(size[i]))
        step += 1


def _edges(a: np.ndarray, b: np.ndarray, least: np.ndarray | None = None) -> pa.RecordBatch:
    least = np.zeros(len(a)) if least is None else least
    return pa.record_batch([pa.array(a), pa.array(b), pa.array(least.astype(np.int32))], ["a", "b", "least"])


def _coarse_edges(docs: DataFrame, n: int, levels: np.ndarray) -> DataFrame:
    """Edges (a, b) between sets that may be linked, as they share enough of their rarest n-grams.

    Of two linked sets, the rarest fifth and k more n-grams of each have k in common. Sets that hold the same
    n-gram there meet in pairs, and the pairs that meet k times are edges. Where more than `GROUP` sets meet,
    each gets an edge to the first of them instead, so that their pairs are never listed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)  # one byte for each of the fixed number of cells
    group = GROUP

    def table(key: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c.astype(np.int64)) for c in (key, sizes, first)], ["key", "sizes", "a"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows in slices(batches, 2 * TEXT_RUN):
            found_sets = {}
            for text in set(rows.column(0).to_pylist()):
                found = shingles(text, n, hashes)
                if len(found):
                    size = len(found)
                    prefix = size - -(-80 * size // 100) + _shared_at_least(size)
                    order = (shared.value[(found >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                    found_sets[_set_id(found)] = size, np.partition(order, prefix - 1)[:prefix]
            if not found_sets:
                continue
            sizes, parts = zip(*found_sets.values())
            counts = list(map(len, parts))
            key = np.concatenate(parts).view(np.int64)
            size, owner = np.repeat(np.array(sizes, np.int64), counts), np.repeat(np.array(list(found_sets), np.int64), counts)
            order = np.lexsort((size, key))
            key, size, owner = key[order], size[order], owner[order]
            first, high, run = _chained(key, size, size)
            large = np.bincount(run) > group
            joined = large[run]
            leader = owner[first][run]
            inner = np.unique(np.column_stack([owner, leader])[joined & (owner != leader)], axis=0)
            yield table(inner[:, 1], np.full(len(inner), -1), inner[:, 0])  # an edge that is already known
            yield table(key[~joined], size[~joined] << 32, owner[~joined])  # a set alone has no largest size
            yield table(key[first][large], (size[first] << 32 | high)[large], owner[first][large])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3  # the open run: key, sizes, set
        for rows in itertools.chain(batches, [None]):
            if rows is None:
                key, sizes, owner = rest
            else:
                key, sizes, owner = (c.to_numpy() for c in rows.columns)
                known = sizes < 0
                yield _edges(owner[known], key[known])
                key, sizes, owner = (np.concatenate([x, c[~known]]) for x, c in zip(rest, (key, sizes, owner)))
            if not len(key):
                continue
            new = np.append(True, (key[1:] != key[:-1]) | (sizes[1:] != sizes[:-1]) | (owner[1:] != owner[:-1]))
            key, sizes, owner = key[new], sizes[new], owner[new]
            low, high = sizes >> 32, sizes & 0xFFFFFFFF
            first, reach, run = _chained(key, low, np.maximum(low, high))
            large = (np.bincount(run) > group) | (np.maximum.reduceat(high, first) > 0)
            leader = owner[first][run]
            pairs = np.unique(np.column_stack([owner, leader])[large[run] & (owner != leader)], axis=0)
            yield _edges(pairs[:, 0], pairs[:, 1])
            small = ~large[run]
            if rows is not None:  # more sets of the last run may follow
                last = first[-1]
                rest = [key[last:], sizes[last:], owner[last:]]
                if large[-1]:
                    rest = [key[last : last + 1], low[last : last + 1] << 32 | reach[-1:], owner[last : last + 1]]
                small[last:] = False
            yield from _paired(low[small], owner[small], run[small])

    found = docs.select("text").mapInArrow(keys, "key long, sizes long, a long")
    met = found.repartition("key").sortWithinPartitions("key", "sizes", "a").mapInArrow(link, "a long, b long, least int")
    return met.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("least").alias("least")).where("n >= least").select("a", "b")


def similar_classes(size: np.ndarray, maps: list[np.ndarray], classes: np.ndarray, sets: list[np.ndarray] | None = None,
                    blocks: np.ndarray | None = None) -> np.ndarray:
    """Merges the given classes of sets that are linked, or that may be by their bitmaps if `sets` is missing.

    Sets are taken by size, each against the smaller ones that it may be linked with and that are in other
    classes, the closest bitmap first. Bitmaps widen with size, so these have the set's own width or half of it.
    If `blocks` names two blocks, only sets of different ones are compared.
    """
    order = np.argsort(size, kind="stable")
    size, label, maps = size[order].astype(np.int64), classes[order].copy(), [maps[i] for i in order]
    side = blocks[order] if blocks is not None and (blocks != blocks[0]).any() else None
    widths, begins = np.unique(list(map(len, maps)), return_index=True)
    bands = {w: (a, np.stack(maps[a:b])) for w, a, b in zip(widths.tolist(), begins.tolist(), [*begins[1:].tolist(), len(maps)])}
    for i in range(1, len(order)):
        low = int(np.searchsorted(size[:i], -(-80 * size[i] // 100)))
        apart = label[low:i] != label[i]
        near = low + np.flatnonzero(apart if side is None else apart & (side[low:i] != side[i]))
        if not len(near):
            continue
        begin, own = bands[len(maps[i])]
        apart = _apart(own[near[near >= begin] - begin], maps[i])
        if near[0] < begin:
            begin_half, half = bands[len(maps[i]) // 2]
            apart = np.concatenate([_apart(half[near[near < begin] - begin_half], maps[i]), apart])
        most = (size[near] + size[i] - apart) // 2
        fits = 100 * most >= 80 * (size[near] + size[i] - most)
        for j in near[fits][np.argsort(apart[fits], kind="stable")]:
            if label[j] != label[i]:
                if sets is not None:
                    both = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if sets is None or 100 * both >= 80 * (size[i] + size[j] - both):
                    label[label == max(label[i], label[j])] = min(label[i], label[j])
    out = np.empty_like(label)
    out[order] = label
    return out


def _met(rows: DataFrame, weight: Column) -> DataFrame:
    """Copies rows (coarse, set_id, n, main, ...) to a tile for each two blocks of a component that must meet.

    A block holds sets of similar size and of a tile's weight at most. Sizes that can match lie in the same
    band or in neighbouring ones, as bands are a little wider than the ratio of such sizes. Two blocks of
    main sets, which are in one class already, need not meet.
    """
    rows = rows.withColumn("band", F.floor(F.log("n") / F.log(F.lit(1.26))))
    counts = rows.groupBy("coarse", "band", "main").agg(F.ceil(F.sum(weight) / TILE).cast("int").alias("blocks"))
    block = F.struct("band", "main", "part").alias("block")
    each = counts.select("coarse", "band", "main", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part")).select("coarse", "band", block)
    near = F.explode(F.array(*(F.col("band") + i for i in (-1, 0, 1)))).alias("band")
    pairs = each.select("coarse", near, F.col("block").alias("a")).join(each.withColumnRenamed("block", "b"), ["coarse", "band"])
    pairs = pairs.where("not (a.main and b.main)").select("coarse", F.col("a").alias("block"), F.struct(F.least("a", "b"), F.greatest("a", "b")).alias("tile"))
    part = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("part")
    dealt = rows.join(counts, ["coarse", "band", "main"]).select(*rows.columns, part).withColumn("block", block)
    return dealt.join(pairs, ["coarse", "block"]).withColumns({"block": F.xxhash64("block"), "tile": F.xxhash64("tile")}).drop("band", "main", "part")


def _tile_links(rows: DataFrame) -> DataFrame:
    """Edges (a, b) from each set to its class in a tile of (coarse, tile, block, set_id, class, shingles)."""

    def run(tile: pa.Table) -> pa.Table:
        ids, first = np.unique(tile["set_id"].to_numpy(), return_index=True)
        sets = [np.frombuffer(tile["shingles"][int(i)].as_py(), np.uint64) for i in first]
        classes, blocks = (tile[c].to_numpy()[first] for c in ("class", "block"))
        found = similar_classes(np.array(list(map(len, sets))), list(map(bitmap, sets)), classes, sets, blocks)
        return pa.table({"a": ids, "b": found})

    return rows.groupBy("coarse", "tile").applyInArrow(run, "a long, b long")


def _split_by_bitmaps(members: DataFrame) -> DataFrame:
    """Splits components (coarse, set_id, n, bitmap, tiles) into those their bitmaps allow.

    Where the bitmaps do not fit a tile, they meet block by block.
    """

    def run(tile: pa.Table) -> pa.Table:
        maps = [np.frombuffer(m, np.uint64) for m in tile["bitmap"].to_pylist()]
        found = similar_classes(tile["n"].to_numpy(), maps, tile["set_id"].to_numpy(), blocks=tile["block"].to_numpy())
        return pa.table({"set_id": tile["set_id"], "coarse": pa.array(found), "n": tile["n"]})

    kind = "set_id long, coarse long, n long"
    split = members.where("tiles = 1").withColumn("block", F.lit(0)).groupBy("coarse").applyInArrow(run, kind)
    large = members.where("tiles > 1").drop("tiles")
    if large.isEmpty():
        return split
    met = _met(large.withColumn("main", F.lit(False)), F.octet_length("bitmap") / 8)
    links = met.groupBy("coarse", "tile").applyInArrow(run, kind).select(F.col("set_id").alias("a"), F.col("coarse").alias("b"))
    labels = connected_components(links)
    large = large.select("set_id", "n").join(labels, large["set_id"] == labels["node"], "left")
    return split.union(large.select("set_id", F.coalesce("component", "set_id"), "n"))


def _folded(found: bytes, width: int) -> np.ndarray | None:
    """The bitmap of a set's n-grams in `width` bytes, or None if its own is narrower."""
    own = bitmap(np.frombuffer(found, np.uint64)).view(np.uint8)
    return np.bitwise_xor.reduce(own.reshape(-1, width)) if len(own) >= width else None


def _central_sets(large: DataFrame) -> DataFrame:
    """(coarse, set_id): of each component the set whose bitmap is closest to what most of its sets have."""

    def centre(sample: pa.Table) -> pa.Table:
        sets = sample["shingles"].to_pylist()
        widths, counts = np.unique([bitmap(np.frombuffer(s, np.uint64)).nbytes for s in sets], return_counts=True)
        width = int(widths[counts.argmax()]) // 2  # similar sets have bitmaps at least half as wide
        maps = [m for s in sets if (m := _folded(s, width)) is not None]
        most = 2 * np.sum([np.unpackbits(m) for m in maps], axis=0) > len(maps)
        return pa.table({"coarse": sample["coarse"][:1], "centre": pa.array([np.packbits(most).tobytes()])})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            apart = []
            for found, middle in zip(rows.column(2).to_pylist(), rows.column(3).to_pylist()):
                own = _folded(found, len(middle))
                apart.append(8 * len(middle) + 1 if own is None else int(np.bitwise_count(own ^ np.frombuffer(middle, np.uint8)).sum()))
            yield pa.record_batch([*rows.columns[:2], pa.array(apart, pa.int64())], ["coarse", "set_id", "apart"])

    sizes = large.groupBy("coarse").agg(F.ceil(F.count("*") / SAMPLE).alias("every"))
    sample = large.join(sizes, "coarse").where((F.pmod(F.xxhash64("set_id"), "every") == 0) | (F.col("set_id") == F.col("coarse")))
    centres = sample.select("coarse", "shingles").groupBy("coarse").applyInArrow(centre, "coarse long, centre binary")
    measured = large.select("coarse", "set_id", "shingles").join(centres, "coarse").mapInArrow(measure, "coarse long, set_id long, apart long")
    return measured.groupBy("coarse").agg(F.min_by("set_id", F.struct("apart", "set_id")).alias("set_id"))


def link_similar(docs: DataFrame, n: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links), text_key.

    Two documents link when their sets of word n-grams (A to Z in lower case) overlap by at least 80 % of
    their union. A document with fewer than `n` words has its whole sequence as one n-gram; without words,
    or with a null text, it has none and is linked with nothing. Rows without doc_id get no component of
    their own but pass links on; repeated rows share theirs; rows of one doc_id with different texts are
    linked each for itself, and `text_key`, Spark's xxhash64 of the text, tells them apart; an empty table
    gives no row; other columns are ignored. Sets are told apart by 64-bit hashes.
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = staged(_sets(docs, n), "sets")
    rows = found.where("part is null").select("doc_id", "text_key", "n_shingles", "set_id", "bitmap")
    levels = _levels(found.where("part is not null").select("part", "cells"))
    coarse = staged(connected_components(_coarse_edges(docs, n, levels)), "coarse")

    # One row of each set lends its text; one without doc_id only where no other has the set.
    lender = F.coalesce("doc_id", F.lit(-(1 << 63)))
    members = rows.groupBy("set_id").agg(
        F.max(lender).alias("doc_id"), F.max_by("text_key", lender).alias("text_key"),
        F.first("n_shingles").alias("n"), F.first("bitmap").alias("bitmap"),
    )
    members = staged(members.join(coarse, members["set_id"] == coarse["node"]).drop("node").withColumnRenamed("component", "coarse"), "members")
    tiles = members.groupBy("coarse").agg(F.ceil(F.sum(F.octet_length("bitmap")) / (8 * TILE)).cast("int").alias("tiles"))
    split = staged(_split_by_bitmaps(members.join(tiles, "coarse").select("coarse", "set_id", "n", "bitmap", "tiles")), "split")
    groups = split.groupBy("coarse").agg(F.ceil(F.sum("n") / TILE).cast("int").alias("tiles"), F.count("*").alias("sets"))
    split = split.join(groups.where("sets > 1"), "coarse").join(members.select("set_id", "doc_id", "text_key"), "set_id")

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows in slices(batches, TEXT_RUN):
            sets = [shingles(t, n, hashes) for t in rows.column(3).to_pylist()]
            yield pa.record_batch([*rows.columns[:3], pa.array([s.tobytes() for s in sets], pa.binary())], ["coarse", "tiles", "set_id", "shingles"])

    texts = docs.withColumn("doc_id", lender).join(split, ["doc_id", "text_key"]).select("coarse", "tiles", "set_id", "text")
    sets = staged(texts.mapInArrow(arrays, "coarse long, tiles int, set_id long, shingles binary"), "arrays")
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int").alias("tile")
    columns = ["coarse", "set_id", F.col("set_id").alias("class"), "shingles", F.lit(0).alias("block")]
    dealt, large = sets.select(*columns, own), sets.where("tiles > 1")
    several = not large.isEmpty()
    if several:
        central = staged(_central_sets(large), "central")
        everywhere = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
        dealt = dealt.union(large.join(central, ["coarse", "set_id"]).select(*columns, everywhere))
    links = staged(_tile_links(dealt), "links")
    labels = staged(connected_components(links), "labels")
    if several:
        known = large.join(labels, large["set_id"] == labels["node"], "left")
        known = known.select("coarse", "set_id", F.coalesce("component", "set_id").alias("class"), "shingles")
        main = central.join(labels, central["set_id"] == labels["node"], "left").select("coarse", F.coalesce("component", "set_id").alias("main"))
        size = (F.octet_length("shingles") / 8).cast("long")
        known = known.join(main, "coarse").withColumns({"n": size, "main": F.col("class") == F.col("main")})
        links = links.union(_tile_links(_met(known, F.col("n"))))
        labels = staged(connected_components(links), "labels")

    label = F.coalesce("component", "set_id")
    classes = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    classes = classes.join(labels, classes["set_id"] == labels["node"], "left").select("set_id", "least", label.alias("label"))
    least = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "label").select("set_id", "component_id")
    return rows.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies of every document, over five-word shingles."""
    return link_similar(read_table(spark, tables_dir, "documents"))
