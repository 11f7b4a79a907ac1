"""Bounded training samples of labelled documents, with a held-out fold that is never learned from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> pd.DataFrame:
    """Labelled texts outside the held-out fold, up to `most` of each label, in an order set by a hash of doc_id."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = known.where(fold("doc_id", folds) != held_out)
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    known = known.where("label = 1").limit(most).union(known.where("label = 0").limit(most))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.join(F.broadcast(known), "doc_id").select("text", "label").toPandas()  # 2 x `most` rows
