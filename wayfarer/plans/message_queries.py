"""Queries over the search message stream, replayed in batch from its stored table.

A stored message table holds every delivery with its ``recv_seq`` (delivery
order) and ``publish_time`` (event time). The windowed queries apply the same
rules a one-minute window stream applies, including the zero-delay late rule,
so their results equal what the stream emits over its whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import schemas
from wayfarer.functions import json as jf
from wayfarer.operators import enrich, windows
from wayfarer.sources.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_messages")


def lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log").select("id", *schemas.LOCATION_COLUMNS)


# --- windows ---------------------------------------------------------------------

def window_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per one-minute publish-time window, late ones and copies included."""
    return windows.window_counts(messages(spark, root))


WINDOW_MESSAGE_COUNTS_SQL = """
SELECT date_trunc('minute', publish_time) AS window_start, count(*) AS messages
FROM search_messages GROUP BY 1
"""


def late_message_drops(spark: SparkSession, root: str) -> DataFrame:
    """Message rows whose window had closed before they were delivered."""
    return windows.late_rows(messages(spark, root))


LATE_MESSAGE_DROPS_SQL = """
WITH seqs AS (
  SELECT recv_seq, max(publish_time) AS t FROM search_messages GROUP BY recv_seq
), prior AS (
  SELECT recv_seq, max(t) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM seqs
)
SELECT m.recv_seq, m.msg_id, m.publish_time, date_trunc('minute', m.publish_time) AS window_start
FROM search_messages m JOIN prior USING (recv_seq)
WHERE p >= date_trunc('minute', m.publish_time) + INTERVAL 60 SECOND
"""


def distinct_users_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per window: distinct numeric user ids among JSON-object payloads, and those messages."""
    parsed = jf.parse_fields(messages(spark, root), "payload", ["user_id"])
    rows = parsed.where("is_object").select(
        windows.window_start(F.col("publish_time")).alias("window_start"),
        jf.exact_number(F.col("_fields.user_id")).alias("user"),
    )
    users = rows.groupBy("window_start", "user").agg(F.count(F.lit(1)).alias("n"))
    return users.groupBy("window_start").agg(F.count("user").alias("users"), F.sum("n").alias("messages"))


# --- keying and parsing --------------------------------------------------------------

def json_key_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Messages keyed by the integer part of their numeric id, payload unchanged."""
    keyed = enrich.key_messages(messages(spark, root))
    return keyed.where(F.col("key_error").isNull()).select("recv_seq", "id", "payload")


def key_errors(spark: SparkSession, root: str) -> DataFrame:
    """Messages the keying step rejects, with the reason."""
    keyed = enrich.key_messages(messages(spark, root))
    return keyed.where(F.col("key_error").isNotNull()).select("recv_seq", "msg_id", "key_error")


def parse_records(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Rows with ``record`` (the 20 typed columns, ints as bigint), ``fits`` and ``reason``.

    ``reason`` is the first of 'not_json', 'no_id', 'bad_id', 'bad_type' that
    holds, or null.
    """
    typed = jf.typed_record(df, payload, schemas.ENRICHED_SCHEMA)
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("id_error").isNotNull(), F.col("id_error"))
        .when(~F.col("fits"), F.lit("bad_type"))
    )
    return typed.withColumn("reason", reason)


def json_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that fit the search record, as typed rows; the rest are quarantined."""
    parsed = parse_records(messages(spark, root))
    return parsed.where("fits").select("recv_seq", "record.*")


def json_to_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that do not fit the search record, with their delivery and reason."""
    parsed = parse_records(messages(spark, root))
    return parsed.where(~F.col("fits")).select("recv_seq", "msg_id", "payload", "reason")


def message_payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every message that fails the search record schema, with the first failing reason."""
    parsed = parse_records(messages(spark, root))
    return parsed.where(F.col("reason").isNotNull()).select("recv_seq", "msg_id", "reason")


def json_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each keyed message object merged with its search row's location object."""
    keyed = enrich.key_messages(messages(spark, root)).where(F.col("key_error").isNull())
    return enrich.merge_with_location(keyed, read_table(spark, root, "search_log"))


# --- enrichment ----------------------------------------------------------------------

def on_time_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages a one-minute window stream keeps (late ones dropped)."""
    flagged = windows.flag_late(messages(spark, root))
    return enrich.parse_messages(flagged.where(~F.col("late")))


def batch_location_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Backfill enrichment of the archived messages: no late drop, one-to-one per window and id."""
    return enrich.enrich_batch(messages(spark, root), lookup(spark, root))


def batch_enrich_violations(spark: SparkSession, root: str) -> DataFrame:
    """Backfill refusals: bad messages and refused window and id pairs, every message counted."""
    parsed = enrich.parse_messages(enrich.with_window(messages(spark, root)))
    pairs = enrich.checked_pairs(parsed.where("good"), lookup(spark, root))
    return enrich.bad_message_rows(parsed).unionByName(enrich.pair_violations(pairs))


def stream_enrich_violations(spark: SparkSession, root: str) -> DataFrame:
    """Bad on-time messages and refused window and id pairs, with the reason."""
    parsed = on_time_messages(spark, root)
    pairs = enrich.checked_pairs(parsed.where("good"), lookup(spark, root))
    return enrich.bad_message_rows(parsed).unionByName(enrich.pair_violations(pairs))


def stream_location_enrich_replay(spark: SparkSession, root: str) -> DataFrame:
    """The enriched rows the windowed stream appends over its whole run."""
    parsed = on_time_messages(spark, root)
    return enrich.enriched_rows(enrich.checked_pairs(parsed.where("good"), lookup(spark, root)))


def late_message_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows of late messages whose window and id the stream enrichment had no message for."""
    parsed = enrich.parse_messages(windows.flag_late(messages(spark, root)))
    return enrich.recovered_rows(parsed, lookup(spark, root))


def collect_window_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per window: every remaining message's id, sorted, copies kept."""
    return enrich.window_ids(on_time_messages(spark, root).where("good"))


def keyed_location_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per window: the search rows of the ids seen in it, each id looked up once."""
    return enrich.keyed_lookup(on_time_messages(spark, root).where("good"), lookup(spark, root))


def windowed_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per window and id: sorted message payloads and sorted looked-up locations."""
    return enrich.cogroup(on_time_messages(spark, root).where("good"), lookup(spark, root))
