"""Shows how document filters overlap: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.tables import read_table

WORD_GAP = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: A few words, B words that repeat, C many capitals, D symbols of markup."""
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Counts of documents by part and by the filters they fail: part, failed, docs, good, toxic.

    Bit i of `failed` stands for the i-th filter of `text_filters`; the bit after those for a text that a
    document with a smaller doc_id has too. `good` counts documents labelled of quality 1, `toxic` those
    labelled toxic; a document with several labels takes the largest of each, one without counts as neither.
    Null texts count as empty and null parts as the empty string. Copies are told by their SHA-256: of rows
    that share text and doc_id one is the first, and rows without doc_id come after all others. An empty
    table gives no row; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(text_filters(text).values())]
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum(bits[1:], bits[0]).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # The copies of a text in one part become one row before they meet, so no text is too common.
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "part", "good", "toxic")
    texts = rows.groupBy("digest", "part", "failed").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(order).alias("first")
    )
    firsts = texts.groupBy("digest", "failed").agg(
        F.min("first").alias("first"), F.collect_list(F.struct("part", "docs", "good", "toxic")).alias("parts")
    )
    copied = 1 << len(bits)
    first = F.struct(
        F.col("first.part").alias("part"), F.lit(1).cast("long").alias("docs"), F.col("first.good").alias("good"), F.col("first.toxic").alias("toxic")
    )
    less = F.struct(first["part"].alias("part"), *((-first[c]).alias(c) for c in ("docs", "good", "toxic")))
    split = firsts.select(
        F.explode(F.array(
            F.struct(F.col("failed"), F.array(first).alias("parts")),
            F.struct((F.col("failed") + copied).alias("failed"), F.concat("parts", F.array(less)).alias("parts")),
        )).alias("x")
    ).select("x.failed", F.inline("x.parts"))
    sums = [F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    return split.groupBy("part", "failed").agg(*sums).where("docs > 0")


def removed_by(counts: dict[int, int], filters: int) -> list[int]:
    """For every coalition of filters (a bit each), how many documents fail one of them."""
    total = sum(counts.values())
    return [total - sum(n for failed, n in counts.items() if not failed & s) for s in range(1 << filters)]


def potentials(removed: list[int], filters: int) -> list[int]:
    """The Hart-Mas-Colell potential of every coalition in the game of removals, times the factorial of its size.

    A coalition's potentials less those without each member add up to its removals, which gives each
    potential from smaller ones; the factorial keeps them whole numbers.
    """
    found = [0] * (1 << filters)
    for s in range(1, 1 << filters):
        without = [found[s ^ 1 << i] for i in range(filters) if s >> i & 1]
        found[s] = factorial(len(without) - 1) * removed[s] + sum(without)
    return found


def audit_filters(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter does to the part's documents.

    `counts` is a table like that of `failure_counts`, `names` has one letter for each filter, by bit.
    kept: left after the step; removed: by this filter; redundant: fail it but went earlier; unique_fails:
    fail it alone; good_lost, toxic_lost: of those removed; shapley: what the filter removes, summed over
    all orders, which is its Shapley value times the number of orders. There are as many orders as the
    factorial of the number of filters, so this is meant for a few filters. A part without documents gives no row.
    """
    n = len(names)
    orders = list(permutations(range(n)))
    columns = ["step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in (x for b in batches for x in zip(*(c.to_pylist() for c in b.columns))):
            docs, good, toxic = (removed_by({r["failed"]: r[c] for r in rows}, n) for c in ("docs", "good", "toxic"))
            whole, potential = (1 << n) - 1, potentials(docs, n)
            total = sum(r["docs"] for r in rows)
            out = []
            for order in orders:
                before = 0
                for step, i in enumerate(order, 1):
                    after = before | 1 << i
                    removed = docs[after] - docs[before]
                    out.append((
                        step, total - docs[after], removed, docs[1 << i] - removed, docs[whole] - docs[whole ^ 1 << i],
                        good[after] - good[before], toxic[after] - toxic[before], potential[whole] - n * potential[whole ^ 1 << i],
                    ))
                    before = after
            text = ["".join(names[i] for i in order) for order in orders for _ in order]
            yield pa.record_batch(
                [pa.array([part] * len(out)), pa.array(text), *(pa.array(c, pa.int32() if name == "step" else pa.int64()) for name, c in zip(columns, zip(*out)))],
                ["part", "filter_order", *columns],
            )

    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("rows"))
    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[1:]))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters over all documents, in every order and by source; the last, E, drops repeated texts."""
    counts = failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return audit_filters(counts, "ABCDE")
