"""Column profiles of a table, to spot a bad load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` (numbers and strings): nulls, distinct values, top value's share, range.

    The table is read once. Each value is first counted where it is read, then by column and value, so a value
    that most rows hold costs one row per task. Shares are of the rows with a value. An empty table gives a row
    per column too.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    texts = [F.when(F.col(c) == 0, F.lit("0")).otherwise(F.col(c).cast("string")).alias(c) if c in numeric else F.col(c)
             for c in df.columns]  # 0.0 and -0.0 are one value
    values = df.select(*texts).unpivot([], df.columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    none = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
    number = F.when(F.col("column_name").isin(numeric), F.col("value").try_cast("double"))
    present = F.when(F.col("value").isNotNull(), F.col("n"))
    return counted.unionByName(none).withColumn("number", number).groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        (F.max(present) / F.sum(present)).alias("top_share"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
