"""Exact nearest vectors by inner product: blocks of candidates are scored from the highest bound down."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.sources.tables import read_table

#: Candidates in a block, queries asked at once, and candidates that one task holds at a time.
BLOCK, ASKED, HELD = 64, 512, 1 << 16
#: Groups that the queries are split into, so that a few candidates still make several tasks.
QUERY_GROUPS = 8


def whole_vectors(rows: DataFrame, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`id` and `terms`, the components times `scale` rounded down to whole numbers of at most 64 bits.

    Rows without id are left out, as are vectors that are null or hold a null or non-finite component.
    """
    wide = F.col(vector).cast("array<double>")
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False)))
    return kept.select(F.col(id_column).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("terms"))


def _matrix(terms: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of one matrix, with zeros where one is shorter."""
    values, ends = terms.flatten().to_numpy(zero_copy_only=False), np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))
    sizes = np.diff(ends, prepend=0)
    out = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(ends - sizes, sizes)] = values
    if width is None or out.shape[1] == width:
        return out
    return np.pad(out, ((0, 0), (0, max(0, width - out.shape[1]))))[:, :width]


class Candidates:
    """Vectors in order of their ids, cut into blocks with the largest and smallest value of every term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        starts = np.arange(0, len(ids), BLOCK)
        self.high, self.low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)

    def best(self, asked: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, candidate and score of each query's k best, ties to smaller ids; never its own id."""
        n = len(self.ids)
        most = int(np.abs(queries).max(initial=0)) * max(int(self.high.max(initial=0)), -int(self.low.min(initial=0))) * queries.shape[1]
        # Whole numbers stay exact in these floats; beyond them Python's own numbers take over.
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object
        wide = np.int64 if most * n < 1 << 62 else object
        none = np.iinfo(np.int64).min if wide is np.int64 else -(1 << 200)
        q, vectors, high, low = (x.astype(kind) for x in (queries, self.vectors, self.high, self.low))
        bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        # One number holds score and place: the larger, the better the score, then the smaller the id.
        limits = bounds.astype(wide) * n + (n - 1 - np.arange(0, n, BLOCK))
        top = np.full((len(q), k), none, wide)
        done, step = 0, 1
        while done < order.shape[1]:
            picked = order[:, done : done + step]
            needed = np.take_along_axis(limits, picked, 1) > top.min(axis=1)[:, None]
            if not needed[:, 0].any():
                break  # each query's bounds only fall from here
            found = np.full((len(q), picked.shape[1], BLOCK), none, wide)
            rows, slots = np.nonzero(needed)
            blocks = picked[rows, slots]
            by_block = np.argsort(blocks, kind="stable")
            cuts = np.flatnonzero(np.diff(blocks[by_block])) + 1
            for same in np.split(by_block, cuts) if len(rows) else []:
                a = blocks[same[0]] * BLOCK
                b, r = min(a + BLOCK, n), rows[same]
                keys = (q[r] @ vectors[a:b].T).astype(wide) * n + (n - 1 - np.arange(a, b))
                own = np.flatnonzero((asked[r] >= self.ids[a]) & (asked[r] <= self.ids[b - 1]))
                keys[own] = np.where(self.ids[a:b] == asked[r[own]][:, None], none, keys[own])
                found[r, slots[same], : b - a] = keys
            both = np.concatenate([top, found.reshape(len(q), -1)], axis=1)
            top = np.partition(both, both.shape[1] - k, axis=1)[:, -k:] if wide is np.int64 else np.sort(both, axis=1)[:, -k:]
            done, step = done + step, 2 * step
        rows, places = np.nonzero(top != none)
        best = top[rows, places]
        return rows, self.ids[(n - 1 - best % n).astype(np.int64)], best // n


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the largest inner product for every query: query_id, rank, vec_id, score.

    Both tables are like those of `whole_vectors`. Ranks start at 1, ties go to the smaller id, and rows with
    the query's own id are left out; a query with fewer other candidates gets all of them. Shorter vectors end
    in zeros. Repeated candidates rank each for itself; of queries that share an id the smallest vector is
    asked. An empty table gives no row, and other columns are ignored. A score beyond 64 bits is an error.

    The candidates are dealt by their place in the table into groups of about `HELD`, each of which meets all
    queries. Within a group a query takes blocks of neighbouring ids in the order of their bounds, the sum of
    its terms times the block's extremes, until the bounds fall below its k-th score.
    """
    groups = max(4, -(-candidates.count() // HELD))
    place = F.monotonically_increasing_id()
    stretch = F.shiftright(place, 33) + F.shiftright(place.bitwiseAND((1 << 33) - 1), 9)
    held = candidates.select(F.pmod(stretch, F.lit(groups)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "terms")
    held = held.select("part", F.explode(F.sequence(F.lit(0), F.lit(QUERY_GROUPS - 1))).alias("side"), "asks", "id", "terms")
    one = queries.groupBy("id").agg(F.min("terms").alias("terms"))
    asking = one.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
        F.pmod(F.xxhash64("id"), F.lit(QUERY_GROUPS)).cast("int").alias("side"), F.lit(True).alias("asks"), "id", "terms",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors, ready = None, [], [], None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if cell != tuple(keys[a, :2]):
                    cell, ids, vectors, ready = tuple(keys[a, :2]), [], [], None
                if not keys[a, 2]:
                    ids.append(batch.column(3)[a:b].to_numpy())
                    vectors.append(_matrix(batch.column(4)[a:b]))
                    continue
                if ready is None and ids:
                    width = max(v.shape[1] for v in vectors)
                    ready = Candidates(np.concatenate(ids), np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors]))
                for at in range(a, b, ASKED) if ready else ():
                    asked = batch.column(3)[at : min(b, at + ASKED)].to_numpy()
                    queries = _matrix(batch.column(4)[at : min(b, at + ASKED)], ready.vectors.shape[1])
                    rows, found, score = ready.best(asked, queries, k)
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in (asked[rows], found, score)], ["query_id", "vec_id", "score"])

    cells = held.unionByName(asking).repartition("part", "side").sortWithinPartitions("part", "side", "asks", "id")
    found = cells.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("id") % 50 == 0))
