"""Mixes document sources to target weights and deals the result to evenly mixed output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import looked_up, running_total, staged
from wayfarer.sources.tables import read_table

#: A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source of (source, size): source_size, weight and the words the mix wants of it.

    Weights repeat over the sources in order of their names, null last. Together the targets come to
    `share` times all words. None exceeds `most` times its source; what is cut off goes to the others by
    weight. In order of the level (limit by weight) at which a source is full, the common level is the
    largest of the levels at which the rest could share what the sources before them leave.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1))
    limit, everything = F.col("source_size") * most, Window.partitionBy()
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - limit
    others = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * share
    levels = sources.withColumn("level", (wanted - full) / others)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(limit, level * F.col("weight"))).select("source", "source_size", "weight", "target")


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deals each source's number of blocks exactly to 2^levels shards: source, shard, blocks.

    A tree halves the shards level by level. At each node the blocks of all sources, still nameless, lie
    in random order and the first half goes left, which draws the sources' counts from the multivariate
    hypergeometric distribution. The number of blocks is set by the caller, not by the data.
    """
    dealt = quotas.select("source", F.lit(0).alias("shard"), "blocks")
    for level in range(levels):
        urn = dealt.select("source", "shard", F.explode(F.sequence(F.lit(1).cast("long"), F.col("blocks"))).alias("n"))
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "shard", "source", "n"), "source", "n"))
        right = (drawn * 2 > F.count("*").over(node) + F.pmod("shard", F.lit(2))).cast("int")
        dealt = urn.select("source", (F.col("shard") * 2 + right).alias("shard")).groupBy("source", "shard").agg(F.count("*").alias("blocks"))
    return dealt


def mix_sources(docs: DataFrame, levels: int = 4, blocks_per_shard: int = 64, seed: int = 17, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, `draws`, and the columns named in `also`.

    Size is the number of words, 0 for a null text. Each source's documents lie in a random order that is
    read up to its target, from the start again if that is longer than the source; the document in which
    the target falls is taken in part (its leading words). A draw is {pass, words, shard, place}: that many
    words of the document go to `shard`, in which rows are ordered by `place`. Runs of documents form blocks,
    and `shard_quotas` says how many blocks of each source a shard gets. Null is a source like any other;
    rows that repeat are drawn each for itself; an empty table gives no row.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = staged(docs.select(
        "doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("place"), *also
    ), "sizes")
    targets = source_targets(rows)
    block_words = F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / ((1 << levels) * blocks_per_shard)))
    sources = staged(targets.withColumn("block_words", block_words.cast("long")), "targets")
    quotas = sources.select("source", F.ceil(F.col("target") / F.col("block_words")).alias("blocks")).where("blocks > 0")

    # The source's blocks in random order go to the shards in turn, as many as each shard's quota.
    by_source = Window.partitionBy("source")
    blocks = quotas.select("source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.withColumn("turn", F.row_number().over(by_source.orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")))
    seats = shard_quotas(quotas, levels, seed).select("source", "shard", F.explode(F.sequence(F.lit(1).cast("long"), F.col("blocks"))).alias("n"))
    seats = seats.withColumn("turn", F.row_number().over(by_source.orderBy("shard", "n")))
    dealt = staged(looked_up(blocks, seats, ["source", "turn"]).select("source", "block", "shard"), "blocks")

    placed = looked_up(running_total(rows, ["source"], "place", "size"), sources, ["source"])
    for turn in (0, 1):
        start = F.col("before") + turn * F.col("total")
        words = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), F.round("target").cast("long") - start))
        block = F.least(F.floor(start / F.col("block_words")), F.ceil(F.col("target") / F.col("block_words")) - 1)
        placed = placed.withColumn("words", words).withColumn("block", F.when(F.col("words") > 0, block))
        placed = looked_up(placed, dealt, ["source", "block"], "left")
        draw = F.struct(F.lit(turn).alias("pass"), "words", "shard", F.xxhash64("place", F.lit(turn)).alias("place"))
        placed = placed.withColumn(f"draw{turn}", draw).drop("words", "block", "shard")
    draws = F.array("draw0", "draw1")
    return placed.select(
        "doc_id", "size", "source_size", "target", F.filter(draws, lambda d: d["words"] > 0).alias("draws"), *also
    )


def words_taken(draws: str = "draws") -> Column:
    """Words that the draws of a row take in all."""
    return F.aggregate(draws, F.lit(0).cast("long"), lambda a, d: a + d["words"])


def mixed_documents(docs: DataFrame, levels: int = 4, seed: int = 17) -> DataFrame:
    """The mix itself, with the columns of `docs`: a document appears as often as it is drawn, sorted by
    shard and by random place in it. Where only a part is drawn, words are joined by single spaces.

    Rows equal in all columns are drawn each for itself and share one stored row. Columns may have any name and type."""
    maps = [F.to_json(F.struct(f.name)).alias(f.name) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in docs.schema]
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text", F.xxhash64(*maps).alias("row_key"))
    plan = mix_sources(keyed, levels, seed=seed, also=("row_key",))
    plan = plan.select("row_key", F.col("size").alias("n_words"), F.explode("draws").alias("draw"))
    rows = keyed.select("row", "text", "row_key").dropDuplicates(["row_key"]).join(plan, "row_key")
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("draw.words").cast("int"))
    text = F.when(F.col("draw.words") < F.col("n_words"), F.array_join(words, " ")).otherwise(F.col("text"))
    drawn = rows.select("row", text.alias("text"), "draw").repartitionByRange(F.col("draw.shard"), F.col("draw.place"))
    return drawn.sortWithinPartitions("draw.shard", "draw.place").select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target, and where they go."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", words_taken().alias("taken"), "draws"
    )
