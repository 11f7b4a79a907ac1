"""Writing key/value records to a topic: Kafka on a cluster, a Parquet folder offline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic_files(records: DataFrame, root: str, topic: str) -> None:
    """Append records (``key``, ``value``) to the folder of ``topic`` under ``root``."""
    records.select("key", "value").withColumn("topic", F.lit(topic)).write.mode("append") \
        .partitionBy("topic").parquet(root)


def read_topic_files(spark, root: str, topic: str) -> DataFrame:
    """Records of one topic from a topic folder; the topic filter prunes other topics."""
    return spark.read.parquet(root).where(F.col("topic") == topic).select("key", "value")


def write_topic_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send records (``key``, ``value``) to a Kafka topic."""
    (
        records.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
