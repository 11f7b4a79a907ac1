"""Sessions: runs of a user's searches without a long pause.

A user may make a third of all searches, so a user's searches are never ordered in one task. Time is cut
into slots as long as the longest pause that a session survives. Searches of one slot are always in one
session, so sessions follow from each slot's first and last time alone: a user has at most 48 slots of half
an hour a day, however many searches they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 1800


def split_sessions(searches: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session of ``searches`` (``user_id``, ``time``, ``srch_destination_id``; one row per search).

    A search that comes more than ``pause`` seconds after the user's last one starts a new session. Rows
    without a user or a time belong to none. Times count in whole seconds.
    """
    slotted = searches.where("user_id is not null and time is not null").withColumn(
        "slot", F.floor(F.unix_seconds("time") / pause))
    visits = slotted.groupBy("user_id", "slot", "srch_destination_id").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("searches"))
    slots = visits.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    waited = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(waited.isNull() | (waited > pause), F.col("first")))
    starts = starts.select("user_id", "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    by_destination = visits.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start", "srch_destination_id").agg(
        F.max("last").alias("last"), F.sum("searches").alias("searches"))
    return by_destination.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("searches").alias("searches"),
        F.count("srch_destination_id").alias("destinations"))
