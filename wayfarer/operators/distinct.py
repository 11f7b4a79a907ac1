"""Distinct counts: exact, per group, approximate, and as a SQL-callable aggregate.

Every count here is a two-step aggregate. The distinct values are first
reduced where they are read (map-side partial aggregation), then shuffled by
value, so a hot value costs one row per task, not one per occurrence.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the HLL sketch's register count; 2^14 registers give about 0.8%
# relative standard error, and small sets are kept as exact coupon lists.
SKETCH_LG_K = 14


def count_distinct_exact(df: DataFrame, column: str, count_nulls: bool = False) -> DataFrame:
    """One row: the exact number of distinct values of ``column``.

    SQL semantics skip nulls; ``count_nulls=True`` counts null as one more value.
    No input rows give 0.
    """
    values = F.col(column)
    cols = [F.count_distinct(values).alias("unique_count")]
    if count_nulls:
        cols.append(
            (F.count_distinct(values) + F.max(values.isNull().cast("int")).cast("long"))
            .alias("unique_count_nulls")
        )
    out = df.agg(*cols)
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def count_distinct_both(df: DataFrame, column: str) -> DataFrame:
    """One row with the distinct count under SQL null handling and with null as a value."""
    return count_distinct_exact(df, column, count_nulls=True)


def count_distinct_by(df: DataFrame, key: str, column: str, out: str = "unique_count") -> DataFrame:
    """Per ``key`` value (null is one group), the number of distinct non-null ``column`` values.

    Written as distinct pairs, then a count per key: the first shuffle is by
    (key, value), so one key that holds a large share of rows is spread over
    all its values instead of landing in a single task.
    """
    pairs = df.select(key, column).distinct()
    return pairs.groupBy(key).agg(F.count(F.col(column)).alias(out))


def user_share(searches: DataFrame, user_id: int, key: str = "srch_destination_id", item: str = "hotel_id") -> DataFrame:
    """Per ``key`` value (null is one group), one user's share of the searches and of the distinct ``item`` values.

    ``search_share`` counts distinct search ids; searches of unknown users count in the total only. ``item_share``
    counts distinct non-null items, also those that others searched too, and is null where there are none.
    Copies of a search become one row first; then each key and item becomes one row with the counts and the
    mark of the user, so a key that holds a large share of the searches is spread over its items.
    """
    columns = F.struct(key, item, "user_id")
    once = searches.groupBy("id").agg(F.min(columns).alias("s")).select("s.*")
    own = F.coalesce(F.col("user_id") == user_id, F.lit(False)).cast("long")
    items = once.groupBy(key, item).agg(F.count(F.lit(1)).alias("searches"), F.sum(own).alias("own"))
    shares = items.groupBy(key).agg(
        F.sum("searches").alias("searches"), F.sum("own").alias("own"),
        F.count(item).alias("items"), F.count(F.when(F.col("own") > 0, F.col(item))).alias("own_items"),
    )
    return shares.select(
        key, (F.col("own") / F.col("searches")).alias("search_share"),
        F.try_divide("own_items", "items").alias("item_share"),
    )


def approx_distinct(df: DataFrame, column: str, out: str = "approx_unique_count", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: an HLL-sketch estimate of the distinct non-null values of ``column``.

    Each task builds a fixed-size sketch (2^lg_k registers) and only sketches are
    shuffled, so the cost does not grow with the number of distinct values.
    Small sets stay in the sketch's exact list mode.
    """
    return df.agg(approx_distinct_column(F.col(column), lg_k).alias(out))


def approx_distinct_column(values: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate column estimating the distinct non-null values, as a double."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k))
    return F.coalesce(est, F.lit(0)).cast("double")


def register_count_distinct(spark: SparkSession, name: str = "CountDistinct") -> str:
    """Register an exact distinct-count aggregate under ``name`` for use in SQL.

    The aggregate is a pandas grouped-aggregate function over Arrow batches: it
    counts the distinct non-null values of its group, so its answer does not
    depend on how the input is partitioned. Spark gives such functions no
    partial step, so every row of a group meets in one task; for a distinct
    count over a whole large table use :func:`count_distinct_exact`, which
    Spark splits into a distributed distinct and a count.
    """

    @F.pandas_udf(T.LongType())
    def count_distinct_values(values: pd.Series) -> int:
        return int(values.dropna().nunique())

    spark.udf.register(name, count_distinct_values)
    return name
