"""Uniform shuffle of documents into shards whose row counts differ by one at most."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import running_total, staged
from wayfarer.sources.tables import read_table


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among `draws` taken from an urn without putting back, for urns of any size.

    The distribution is summed over 12 standard deviations around its mode; outside lies less than
    a double can show.
    """
    least, most = max(0, draws - bad), min(good, draws)
    if least == most:
        return least
    mode = (draws + 1) * (good + 1) // (good + bad + 2)
    total = good + bad
    spread = int(12 * (draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5) + 12
    k = np.arange(max(least, mode - spread), min(most, mode + spread) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[min(len(k) - 1, np.searchsorted(upto, rng.random() * upto[-1], side="right"))])


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each part sends to each shard, drawn as a uniform shuffle would have them.

    Row sums are the parts' sizes and column sums the shards', which differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for part, draws in enumerate(rows):
        rest = sum(left)
        for shard in range(shards):
            rest -= left[shard]
            matrix[part, shard] = n = hypergeometric(rng, left[shard], rest, draws)
            left[shard] -= n
            draws -= n
    return matrix


def shuffle_to_shards(docs: DataFrame, shards: int = 24, parts: int = 256, seed: int = 29) -> DataFrame:
    """One row per document with its `shard` and its `slot` there, gapless from 0; all columns kept.

    Documents fall into `parts` by a hash. The driver sees only the parts' sizes and draws the matrix of
    parts by shards; each part then permutes its rows and cuts them by its row of the matrix, and each
    shard permutes what it gets. Rows without doc_id and repeated rows are spread like any others; columns
    named shard or slot are replaced; an empty table gives no row.
    """
    lot = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.rand(seed)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), lot.alias("lot"))
    rows = staged(rows.withColumn("part", F.pmod("lot", F.lit(parts)).cast("int")), "parts")
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    cuts = docs.sparkSession.createDataFrame(
        [(p, np.cumsum(counts).tolist()) for p, counts in enumerate(matrix)], "part int, cuts array<long>"
    )
    turn = F.row_number().over(Window.partitionBy("part").orderBy("lot"))
    dealt = rows.withColumn("turn", turn).join(F.broadcast(cuts), "part")  # parts x shards numbers
    dealt = dealt.select(
        "row", F.size(F.filter("cuts", lambda c: c < F.col("turn"))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "lot", "turn").alias("place"), F.lit(1).cast("long").alias("one"),
    )
    placed = running_total(dealt, ["shard"], "place", "one")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", F.col("before").alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_to_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
