"""Search rows told from their JSON records on a topic: the newest state of each, and where table and topic disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer import schemas
from wayfarer.functions import json as jf

NOT_ON_TOPIC, NOT_IN_TABLE, DIFFERS = "not_on_topic", "not_in_table", "differs"


def typed_searches(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """Topic records with ``row``, their value typed as a search row, and ``reason``, null if all of it fits.

    ``reason`` is 'not_json', 'no_id' or 'bad_id' for a value without an integral id, which has no ``row.id``,
    and 'bad_type' for one with another column that does not fit its type, which is null in ``row``.
    """
    typed = jf.typed_record(records, value, schemas.SEARCH_SCHEMA, truncate=(), out="row")
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("id_error").isNotNull(), F.col("id_error"))
        .when(~F.col("fits"), F.lit("bad_type"))
    )
    return typed.select(*records.columns, "row", reason.alias("reason"))


def newest_searches(typed: DataFrame) -> DataFrame:
    """One row per search id: the columns of its newest record that fits, by time, then partition, then offset.

    A null of the newest record stands. Records that do not fit take no part.
    """
    order = F.struct("ts", "partition_id", "msg_offset")
    newest = typed.where(F.col("reason").isNull()).groupBy("row.id").agg(F.max_by("row", order).alias("row"))
    return newest.select("row.*")


def refused_searches(typed: DataFrame) -> DataFrame:
    """The records that do not fit the search table, with their place on the topic and the reason."""
    return typed.where(F.col("reason").isNotNull()).select(
        "topic", "partition_id", "msg_offset", "msg_key", "msg_value", "ts", "reason"
    )


def reconcile(searches: DataFrame, typed: DataFrame) -> DataFrame:
    """``id`` and ``finding`` for each search that is only in the table or only on the topic, or differs between them.

    A search differs if any of its records has another value than the table in any column; numbers are
    equal by value, null equals a missing key. Both sides become one row per id before they meet: the
    records' smallest and largest states are those of all records if they are the table's.
    """
    columns = [F.col(f"row.{c}").alias(c) for c in schemas.SEARCH_COLUMNS if c != "id"]
    known = typed.where(F.col("row.id").isNotNull()).select(
        F.col("row.id").alias("id"), F.struct(*columns).alias("state"), F.col("reason").isNull().alias("fits")
    )
    topic = known.groupBy("id").agg(F.min("state").alias("low"), F.max("state").alias("high"), F.min("fits").alias("fits"))
    state = F.struct(*[c for c in schemas.SEARCH_COLUMNS if c != "id"])
    table = searches.groupBy("id").agg(F.min(state).alias("state"))
    both = table.join(topic, "id", "full_outer")
    same = F.col("fits") & (F.col("low") == F.col("state")) & (F.col("high") == F.col("state"))
    finding = (
        F.when(F.col("low").isNull(), F.lit(NOT_ON_TOPIC))
        .when(F.col("state").isNull(), F.lit(NOT_IN_TABLE))
        .when(~same, F.lit(DIFFERS))
    )
    return both.select("id", finding.alias("finding")).where(F.col("finding").isNotNull())
