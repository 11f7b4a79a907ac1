"""Streaming estimate of distinct searching users per one-minute window.

Each window is emitted once, when it closes, with an HLL-sketch estimate of
its distinct numeric ``user_id`` values; late messages are dropped by the
per-message rule and payloads that are not JSON objects are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions import json as jf
from wayfarer.operators.distinct import approx_distinct_column
from wayfarer.sinks import tables
from wayfarer.streaming.windowed import WindowedStream

OUTPUT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("approx_users", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def with_user_number(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Rows whose payload is a JSON object, with ``user``: the top-level numeric user_id as
    canonical text (equal numbers give equal text), null when missing or not a number."""
    parsed = jf.parse_fields(df, payload, ["user_id"])
    user = jf.exact_number(F.col("_fields.user_id")).cast("string")
    return parsed.where("is_object").withColumn("user", user).drop("_fields", "is_object")


def window_users(output_table: str, state_dir: str) -> WindowedStream:
    """The ``foreachBatch`` function writing one estimate per closed window."""

    def prepare(on_time: DataFrame) -> DataFrame:
        return with_user_number(on_time).select("window_start", "user")

    def on_close(rows: DataFrame, batch_id: int) -> None:
        est = rows.groupBy("window_start").agg(approx_distinct_column(F.col("user")).alias("approx_users"))
        tables.overwrite_partition(est, output_table, {"batch_id": batch_id})

    return WindowedStream(state_dir, prepare, on_close)


def run_window_users(messages: DataFrame, output_table: str, state_dir: str, checkpoint: str,
                     available_now: bool = True):
    spark = messages.sparkSession
    tables.create_table(spark, output_table, OUTPUT_SCHEMA, ["batch_id"])
    writer = messages.writeStream.foreachBatch(window_users(output_table, state_dir)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def estimates(spark: SparkSession, output_table: str) -> DataFrame:
    return spark.table(output_table).select("window_start", "approx_users")
