"""A stream's late messages, kept in a table for reports instead of being dropped unseen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfarer.sinks import tables
from wayfarer.streaming.windowed import WindowedStream

COLUMNS = ["recv_seq", "msg_id", "publish_time", "window_start"]
SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("msg_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def run_late_rows(messages: DataFrame, table: str, state_dir: str, checkpoint: str, available_now: bool = True):
    """Start the stream that adds each late message row, copies included, to ``table`` exactly once."""
    tables.create_table(messages.sparkSession, table, SCHEMA, ["batch_id"])

    def on_late(late: DataFrame, batch_id: int) -> None:
        tables.overwrite_partition(late.select(*COLUMNS), table, {"batch_id": batch_id})

    # each micro-batch is kept in memory while it is checked, so payloads stay out of it
    needed = messages.select(*[c for c in messages.columns if c in (*COLUMNS, "source")])
    writer = needed.writeStream.foreachBatch(WindowedStream(state_dir, on_late=on_late)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_messages(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*COLUMNS)
