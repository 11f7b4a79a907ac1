"""The table-sync topic records in batch: rule-driven JSON edits, and a comparison with the search table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import rules
from wayfarer.operators.topic_rows import reconcile, typed_searches
from wayfarer.sources.tables import read_table
from wayfarer.streaming.topics import IN_TOPIC


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sync_topic")


def apply_rules(records: DataFrame, compiled, value: str = "msg_value") -> DataFrame:
    """Records whose value is a JSON object, with the rules applied to it as ``value``."""
    out = rules.transform_frame(records.select("topic", "partition_id", "msg_offset", value), value, compiled)
    return out.where(F.col("value").isNotNull()).select("topic", "partition_id", "msg_offset", "value")


def json_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with ``excess`` defaulted to 'default' where missing or null."""
    fill = rules.compile_rules([("default", {"excess": "default"})])
    return apply_rules(topic_records(spark, root), fill)


def rule_chains(spark: SparkSession, root: str, spec_names: list[str]) -> DataFrame:
    """Topic records through each of the named rule lists, parsed once; an unknown operation fails before reading."""
    specs = read_table(spark, root, "rule_specs")
    compiled = {name: rules.compile_rules(rules.load_rules(specs, name)) for name in spec_names}
    records = topic_records(spark, root).select("topic", "partition_id", "msg_offset", "msg_value")
    out = rules.transform_each(records, "msg_value", compiled)
    return out.where(F.col("value").isNotNull()).select("spec_name", "topic", "partition_id", "msg_offset", "value")


def json_rule_chain(spark: SparkSession, root: str) -> DataFrame:
    """Topic records after each rule list: one default, defaults in two steps, missing counts, and no rule at all."""
    return rule_chains(spark, root, ["fill_excess", "fill_origin", "fill_counts", "empty"])


def table_records(spark: SparkSession, root: str) -> DataFrame:
    """The records that the search table's rows were published as."""
    return topic_records(spark, root).where(F.col("topic") == IN_TOPIC)


def sync_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Searches that never arrived on the topic, arrived changed, or exist only there."""
    return reconcile(read_table(spark, root, "search_log"), typed_searches(table_records(spark, root)))
