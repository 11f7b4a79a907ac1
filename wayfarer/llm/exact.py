"""Removes documents whose whole text repeats, in stages that no group of copies can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.tables import read_table


def _salted(docs: DataFrame, salts: int) -> DataFrame:
    """Adds the text with null as empty, its digest, and a salt that spreads the copies of a text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({
        "content": text, "text_sha256": F.sha2(text, 256), "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts)),
    })


def mark_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical, null counting as empty; of equal texts the largest doc_id
    stays. Grouping compares digest and whole text each time: within each input partition before any
    exchange, then by digest and salt, then over the at most `salts` rows left of a text. Rows without
    doc_id count in their group but stay only where no row has one; a repeated row is marked like its
    twin. An empty table gives no row, and other columns are ignored.
    """
    rows = _salted(docs.select("doc_id", "text"), salts)
    by_salt = rows.groupBy("text_sha256", "content", "salt").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = by_salt.groupBy("text_sha256", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_set("salt").alias("salts")
    )
    # A document finds its group by digest and salt, so the copies of one text meet in many tasks.
    marks = groups.select("text_sha256", "keep_id", "group_size", F.explode("salts").alias("salt"))
    return rows.select("doc_id", "text_sha256", "salt").join(marks, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """The documents with exactly one row of each text, the one with the largest doc_id, all columns kept.

    The stages are those of `mark_copies`; the winning rows travel whole, so nothing is joined.
    """
    row, order = F.struct(*docs.columns).alias("row"), F.struct("row.doc_id")
    rows = _salted(docs.withColumn("row", row).select("row", "row.doc_id", "row.text"), salts)
    rows = rows.withColumn("row", F.col("row").dropFields("text"))
    by_salt = rows.groupBy("text_sha256", "content", "salt").agg(
        F.max_by("row", order).alias("row"), F.max(F.col("text").isNotNull()).alias("given")
    )
    winners = by_salt.groupBy("text_sha256", "content").agg(F.max_by("row", order).alias("row"), F.max("given").alias("given"))
    return winners.select(*(
        F.when(F.col("given"), F.col("content")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns
    ))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays, for every document."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
