"""Erasing one user from every table that holds their rows.

A request erases the user from the exports, the messages, the topic records and, last, the search table,
whose rows tell which exports are the user's. Each table is rewritten without the user's rows in a folder of
its own, to which it then switches in one step. What a request has finished is noted in its state folder, so
the same call after a stop goes on where it ended, and its report still counts what was there at first.

Texts that are not JSON objects can be assigned to nobody; they leave the table for a quarantine folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import json as jf
from wayfarer.sinks import files, tables

REPORT = ("table_name string, rows_removed long, rows_quarantined long, rows_kept long, "
          "old_folder string, quarantine_folder string")
_VERDICT = "_verdict"
_KEPT, _REMOVED, _QUARANTINED = "kept", "removed", "quarantined"


@dataclass(frozen=True)
class UserTables:
    """Names of the catalog tables that hold a user's rows; all unpartitioned Parquet tables."""

    exports: str
    messages: str
    topic: str
    searches: str


def _verdict(is_users: Column) -> Column:
    return F.when(is_users, F.lit(_REMOVED)).otherwise(F.lit(_KEPT))


def judge_texts(rows: DataFrame, text: str, user_id: int) -> DataFrame:
    """``rows`` with a verdict by the top-level ``user_id`` of their JSON text, a number or its digits as a string."""
    parsed = jf.parse_fields(rows, text, ["user_id"])
    found = F.col("_fields.user_id")
    as_text = F.when(jf.kind(found) == "STRING", F.try_variant_get(found, "$", "string"))
    same = F.coalesce(jf.exact_number(found) == user_id, as_text == str(user_id))
    verdict = F.when(F.col("is_object"), _verdict(same)).otherwise(F.lit(_QUARANTINED))
    return parsed.select(*rows.columns, verdict.alias(_VERDICT))


def judge_exports(exports: DataFrame, searches: DataFrame, user_id: int) -> DataFrame:
    """``exports`` with a verdict by whether their search is one of the user's."""
    own = searches.where(F.col("user_id") == user_id).select(F.col("id").alias("_own")).distinct()
    return exports.join(own, exports["search_id"] == own["_own"], "left").select(
        *exports.columns, _verdict(F.col("_own").isNotNull()).alias(_VERDICT))


def _rewrite(spark: SparkSession, table: str, judged: DataFrame, request: str, state_dir: str) -> DataFrame:
    """Switch ``table`` to its kept rows, once for each request; returns the request's report on it."""
    note = f"{state_dir.rstrip('/')}/{request}/{table}"
    folder = f"{tables.versions_folder(spark, table)}/{request}"
    kept = f"{folder}/{_VERDICT}={_KEPT}"
    if not files.exists(spark, note):
        before = spark.table(table).count()
        files.write_whole(judged.where(F.col(_VERDICT) != _REMOVED), folder, [_VERDICT])
        files.make_folder(spark, kept)  # Spark makes none if no row is left
        stored = spark.read.schema(judged.schema).parquet(folder)
        found = {r[_VERDICT]: r["count"] for r in stored.groupBy(_VERDICT).count().collect()}  # two rows at most
        left, refused = found.get(_KEPT, 0), found.get(_QUARANTINED, 0)
        report = [(table, before - left - refused, refused, left, tables.table_location(spark, table),
                   f"{folder}/{_VERDICT}={_QUARANTINED}" if refused else None)]
        files.write_whole(spark.createDataFrame(report, REPORT).coalesce(1), note)
    noted = spark.read.schema(REPORT).parquet(note)
    if tables.table_location(spark, table) == noted.first()["old_folder"]:
        tables.switch_table(spark, table, kept)
    return noted


def erase_user(spark: SparkSession, names: UserTables, user_id: int, request: str, state_dir: str) -> DataFrame:
    """Erase ``user_id`` from all four tables and report, per table, the rows removed, quarantined and kept.

    ``request`` names this erasure; calling again with the same name finishes what a stop left open and
    otherwise changes nothing. The tables must take no other writes until the call returns. The user's rows
    stay on disk in each ``old_folder`` of the report until the tables' owner deletes it, once no query reads it.
    """
    searches = spark.table(names.searches)
    judged = {
        names.exports: judge_exports(spark.table(names.exports), searches, user_id),
        names.messages: judge_texts(spark.table(names.messages), "payload", user_id),
        names.topic: judge_texts(spark.table(names.topic), "msg_value", user_id),
        names.searches: searches.select("*", _verdict(F.col("user_id") == user_id).alias(_VERDICT)),
    }
    reports = [_rewrite(spark, table, rows, request, state_dir) for table, rows in judged.items()]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
