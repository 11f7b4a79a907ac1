"""Queries over the daily export snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer import schemas
from wayfarer.functions.dates import format_tagged_dates
from wayfarer.operators.snapshots import latest_state
from wayfarer.sources.tables import read_table


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dated_exports")


def format_sql_dates(spark: SparkSession, root: str) -> DataFrame:
    """Exported rows with their DATE- and TIMESTAMP-tagged millis as UTC date strings."""
    tags = schemas.date_tags(read_table(spark, root, "export_columns"), "dated_exports")
    return format_tagged_dates(exports(spark, root), tags)


_FMT = "strftime(make_timestamp(CAST({c} AS BIGINT) * 1000), '%Y.%m.%d %H:%M:%S') || ' +0000' AS {c}"

FORMAT_SQL_DATES_SQL = (
    "SELECT export_id, search_id, "
    + ", ".join(_FMT.format(c=c) for c in ("created_ms", "modified_ms", "checkin_ms", "checkout_ms"))
    + ", status, price, run_date FROM dated_exports"
)


def export_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per exported row: its newest snapshot day and its status there."""
    return latest_state(exports(spark, root))


EXPORT_STATUS_LATEST_SQL = """
SELECT export_id, max(run_date) AS run_date,
       arg_max(status, run_date) AS status, arg_max(modified_ms, run_date) AS modified_ms
FROM dated_exports GROUP BY export_id
"""


def export_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per exported row, each snapshot day whose status or modified_ms differs from its previous day's.

    The first day an export appears counts as a change. Copies within a day are
    one state. The window runs per export over its few snapshot days.
    """
    days = exports(spark, root).groupBy("export_id", "run_date").agg(
        F.max_by(F.struct("status", "modified_ms"), F.col("run_date")).alias("s"))
    ordered = Window.partitionBy("export_id").orderBy("run_date")
    prev = F.lag("s").over(ordered)
    changed = days.withColumn("prev", prev).where(F.col("prev").isNull() | (F.col("prev") != F.col("s")))
    return changed.select("export_id", "run_date", F.col("s.status").alias("status"),
                          F.col("s.modified_ms").alias("modified_ms"),
                          F.col("prev.status").alias("previous_status"))


EXPORT_STATUS_CHANGES_SQL = """
WITH days AS (
  SELECT export_id, run_date, any_value(status) AS status, any_value(modified_ms) AS modified_ms
  FROM dated_exports GROUP BY export_id, run_date
), lagged AS (
  SELECT *, lag(status) OVER (PARTITION BY export_id ORDER BY run_date) AS previous_status,
            lag(modified_ms) OVER (PARTITION BY export_id ORDER BY run_date) AS previous_modified,
            row_number() OVER (PARTITION BY export_id ORDER BY run_date) AS n
  FROM days
)
SELECT export_id, run_date, status, modified_ms, previous_status FROM lagged
WHERE n = 1 OR status IS DISTINCT FROM previous_status OR modified_ms IS DISTINCT FROM previous_modified
"""


def bookings_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Per destination: its searches, and how many of them have a booking that stands in its latest snapshot.

    Copies of a search count once, and so does a search with several bookings.
    """
    latest = latest_state(exports(spark, root), state=("search_id", "status"))
    booked = latest.where(F.lower(F.trim("status")) == "booked").select(F.col("search_id").alias("id")).distinct()
    searches = read_table(spark, root, "search_log").select("id", "srch_destination_id").dropDuplicates(["id"])
    marked = searches.join(booked.withColumn("booked", F.lit(1)), "id", "left")
    return marked.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("searches"), F.count("booked").alias("booked"))


BOOKINGS_BY_DESTINATION_SQL = """
WITH latest AS (
  SELECT export_id, arg_max(struct_pack(s := search_id, t := status), run_date) AS r FROM dated_exports GROUP BY export_id
), searches AS (
  SELECT id, any_value(srch_destination_id) AS srch_destination_id FROM search_log GROUP BY id
)
SELECT srch_destination_id, count(*) AS searches,
       count(*) FILTER (id IN (SELECT r.s FROM latest WHERE lower(trim(r.t)) = 'booked' AND r.s IS NOT NULL)) AS booked
FROM searches GROUP BY srch_destination_id
"""
