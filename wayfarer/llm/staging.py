"""Intermediate tables in the cluster's shared folder, and running totals that no hot key slows down."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root

#: Setting under which a query's shuffle files go when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Setting for the rows that a Python function gets at once.
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(rows: DataFrame, name: str, large_rows: bool = False, one_by_one: bool = False) -> DataFrame:
    """Writes rows once as compact Parquet under `spark.checkpoint.dir` and returns them read back.

    Later steps then neither recompute them nor depend on executors that are lost meanwhile, and Spark
    may drop the shuffle files of the write as soon as it is over. `large_rows`, of many MB each, are written and
    later read singly; `one_by_one` hands single rows to the Python functions that `rows` are made by.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/wayfarer-llm/{name}-{uuid.uuid4().hex}"
    settings = {DROP_SHUFFLES: "true"} | ({ARROW_ROWS: "1"} if one_by_one else {})
    before = {key: spark.conf.get(key) for key in settings}
    writer = rows.write.option("compression", "zstd")
    if large_rows:
        writer = writer.option("parquet.block.row.count.limit", "1")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        writer.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(path)


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins the other columns of `table` to rows with equal keys, where null equals null."""
    table = table.withColumnsRenamed({k: f"{k}__key" for k in keys})
    match = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}__key")) for k in keys))
    return rows.join(table, match, how).drop(*(f"{k}__key" for k in keys))


def running_total(rows: DataFrame, keys: list[str], order: str, value: str, bits: int = 10) -> DataFrame:
    """Adds `before`, the sum of `value` over the key's earlier rows by `order`, and `total`, its whole sum.

    `order` is a uniform 64-bit hash; its top `bits` cut each key into runs that are summed first, so
    one task holds a run, never a key. Rows equal in `order` follow one another in any way.
    """
    cut = rows.withColumn("run", F.shiftright(order, 64 - bits))
    runs = cut.groupBy(*keys, "run").agg(F.sum(value).alias("sum"))
    whole = Window.partitionBy(*keys)
    runs = runs.select(
        *keys, "run",
        (F.sum("sum").over(whole.orderBy("run")) - F.col("sum")).alias("earlier"),
        F.sum("sum").over(whole).alias("total"),
    )
    inside = Window.partitionBy(*keys, "run").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut.withColumn("inside", F.sum(value).over(inside) - F.col(value))
    joined = looked_up(summed, runs, [*keys, "run"])
    return joined.select(*rows.columns, (F.col("earlier") + F.col("inside")).alias("before"), "total")
