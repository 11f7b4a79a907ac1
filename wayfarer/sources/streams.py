"""Streaming sources: the search message stream and the table-sync topics.

On a cluster the messages and topic records come from Kafka; offline (and in
tests) they come from a folder of Parquet files that grows as data lands. Both
give the same columns, so the jobs downstream do not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("msg_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored message rows as a stream, in the order their files landed."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Messages from a Kafka topic, as the same columns and ``source``, the topic's partition.

    Offsets order the deliveries of one partition only, so the late rule is applied to each by itself.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("recv_seq"),
        F.col("key").cast("string").alias("msg_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
        F.col("partition").alias("source"),
    )


def text_messages(stream: DataFrame) -> DataFrame:
    """The stream as text messages: message id, payload text and publish time, unparsed."""
    return stream.select("msg_id", F.col("payload").alias("value"), F.col("publish_time").alias("timestamp"))


def topic_stream(spark: SparkSession, path: str, topics: list[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records (key and value as strings, with topic, partition, offset, time) as a stream."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(path)
    if topics:
        records = records.where(F.col("topic").isin(topics))
    return records


def kafka_topic_stream(spark: SparkSession, servers: str, topics: list[str], options: dict | None = None) -> DataFrame:
    """Topic records from Kafka, as the same columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("ts"),
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Topic records as key/value strings with their position and time."""
    return records.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic", "partition_id", "msg_offset", "ts"
    )
