"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and keeps the columns of `documents`, but for the last,
which returns the packed pieces. `run` writes every stage's result to the shared folder named by
`spark.checkpoint.dir` and hands what is read back to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.exact import without_copies
from wayfarer.llm.mixing import mixed_documents
from wayfarer.llm.packing import pack_examples
from wayfarer.llm.quality import fit_quality, score_quality
from wayfarer.llm.similar import link_similar
from wayfarer.llm.staging import staged
from wayfarer.sources.tables import read_table

#: Documents that are less likely than this to be good are dropped.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the line model finds bad; it learns from the labelled ones of `docs`."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of similar ones, and those without doc_id."""
    others = link_similar(docs).where("doc_id <> component_id").select("doc_id", "text_key").distinct()
    same = (docs["doc_id"] == others["doc_id"]) & (F.xxhash64(docs["text"]) == others["text_key"])
    return docs.join(others, same, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come near their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 2048."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
