"""Stream enrichment of search messages with user location, one-to-one per window.

The stream keeps on-time messages per one-minute window (see
:mod:`wayfarer.streaming.windowed`). When a window closes, its messages are
grouped by id and joined to the search table: a window and id with exactly one
message and exactly one search row becomes one enriched row; anything else is
refused with a reason, as is every bad message. Enriched rows and refusals go
to tables partitioned by micro-batch id, so a replayed batch replaces its own
output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import schemas
from wayfarer.functions.dates import utc_day
from wayfarer.operators import enrich
from wayfarer.operators.windows import flag_late
from wayfarer.sinks import tables
from wayfarer.streaming.day_files import DayFiles
from wayfarer.streaming.windowed import WindowedStream

BATCH_COLUMN = "batch_id"
#: Stands in for the micro-batch of recovered rows.
RECOVERED = -1
#: The UTC day of a row's window, by which its files are merged.
DAY_COLUMN = "window_day"

VIOLATION_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("msg_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType(), True)])


def window_day() -> Column:
    return utc_day(F.col("window_start")).alias(DAY_COLUMN)


def create_outputs(spark: SparkSession, enriched_table: str, violations_table: str) -> None:
    """Create the enriched and refusal tables from their declared schemas if missing."""
    dated = T.StructType([*schemas.ENRICHED_SCHEMA.fields, T.StructField(DAY_COLUMN, T.DateType())])
    tables.create_table(spark, enriched_table, _with_batch(dated), [BATCH_COLUMN])
    tables.create_table(spark, violations_table, _with_batch(VIOLATION_SCHEMA), [BATCH_COLUMN])


def location_enrichment(lookup: DataFrame | Callable[[], DataFrame], enriched_table: str, violations_table: str,
                        state_dir: str, days: DayFiles | None = None, merge_every: int = 60) -> WindowedStream:
    """The ``foreachBatch`` function of the enrichment stream.

    ``lookup`` holds the search rows (``id`` and the location columns); each
    closing window reads only the rows of its ids, pushed to the lookup's
    source as a filter (see :func:`wayfarer.operators.enrich.narrowed_lookup`). Pass a function returning
    the lookup to read a changing table afresh in every micro-batch, so each
    window sees the table as it is when the window closes. With ``days``, the files of the finished
    micro-batches are merged by day after every ``merge_every`` of them.
    """

    def prepare(on_time: DataFrame) -> DataFrame:
        return enrich.parse_messages(on_time).select("window_start", "msg_id", "id", "record", "good")

    def on_close(rows: DataFrame, batch_id: int) -> None:
        if days is not None and batch_id and batch_id % merge_every == 0:
            days.merge(batch_id - 1)
        rows = rows.persist()
        good = rows.where("good")
        current = lookup() if callable(lookup) else lookup
        pairs = enrich.checked_pairs(good, enrich.narrowed_lookup(current, good)).persist()
        try:
            tables.overwrite_partition(enrich.enriched_rows(pairs, window_day()), enriched_table, {BATCH_COLUMN: batch_id})
            if days is not None:
                days.written.add(batch_id)
            refused = enrich.bad_message_rows(rows).unionByName(enrich.pair_violations(pairs))
            tables.overwrite_partition(refused, violations_table, {BATCH_COLUMN: batch_id})
        finally:
            pairs.unpersist()
            rows.unpersist()

    return WindowedStream(state_dir, prepare, on_close)


def run_enrichment(messages: DataFrame, lookup: DataFrame | Callable[[], DataFrame], enriched_table: str, violations_table: str,
                   state_dir: str, checkpoint: str, available_now: bool = True, days: DayFiles | None = None,
                   merge_every: int = 60, handler: WindowedStream | None = None):
    """Start the enrichment stream; with ``available_now`` it stops once the input is consumed.

    A restart may go on with the ``handler`` of the run before, which then also removes what that run has kept.
    """
    spark = messages.sparkSession
    create_outputs(spark, enriched_table, violations_table)
    handler = handler or location_enrichment(lookup, enriched_table, violations_table, state_dir, days, merge_every)
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), handler


def recover_late(messages: DataFrame, lookup: DataFrame, enriched_table: str) -> None:
    """Add to the enriched table the late messages of an archive that no message on time stands for.

    They make up a partition of their own, which each run replaces: running again, also over a longer
    archive while the stream goes on, neither repeats nor loses a row.
    """
    rows = enrich.recovered_rows(enrich.parse_messages(flag_late(messages)), lookup, window_day())
    tables.overwrite_partition(rows, enriched_table, {BATCH_COLUMN: RECOVERED})


def enriched(spark: SparkSession, enriched_table: str) -> DataFrame:
    """The enriched rows, without the batch key."""
    return spark.table(enriched_table).select(*schemas.ENRICHED_SCHEMA.fieldNames())


def violations(spark: SparkSession, violations_table: str) -> DataFrame:
    return spark.table(violations_table).select(*VIOLATION_SCHEMA.fieldNames())
