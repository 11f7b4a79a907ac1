"""Roll-up queries over the stored job metric points.

``as_of`` defaults to the newest point in the table, so a rerun over the same
points gives the same answer whatever the clock says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import metrics
from wayfarer.sources.tables import read_table

# Day of alignment periods the per-series and cross-series queries cover.
ALIGN_SPAN_SECONDS = 86400


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_points")


def metric_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Write-counter points of job runs in the two hours up to the newest point."""
    return metrics.range_filter(points(spark, root))


METRIC_RANGE_FILTER_SQL = """
SELECT * FROM metric_points
WHERE metric = 'custom/jobs/count_table_writes' AND resource_type = 'job_run'
  AND ts > (SELECT max(ts) FROM metric_points) - INTERVAL 7200 SECOND
  AND ts <= (SELECT max(ts) FROM metric_points)
"""

_BUCKETS_SQL = """
WITH a AS (SELECT max(ts) AS as_of FROM metric_points),
b AS (
  SELECT series_id, value,
         a.as_of - to_microseconds(CAST(floor((epoch_us(a.as_of) - epoch_us(ts)) / 7200000000) AS BIGINT) * 7200000000) AS bucket_end
  FROM metric_points, a
  WHERE metric = 'custom/jobs/count_table_writes' AND resource_type = 'job_run'
    AND ts > a.as_of - INTERVAL 86400 SECOND AND ts <= a.as_of AND value IS NOT NULL
)
"""


def metric_align_max(spark: SparkSession, root: str) -> DataFrame:
    """Per series and two-hour period of the last day: the largest write count."""
    return metrics.align_max(points(spark, root), span_seconds=ALIGN_SPAN_SECONDS)


METRIC_ALIGN_MAX_SQL = _BUCKETS_SQL + "SELECT series_id, bucket_end, max(value) AS value FROM b GROUP BY 1, 2"


def metric_reduce_max(spark: SparkSession, root: str) -> DataFrame:
    """Per two-hour period of the last day: the largest write count across series."""
    return metrics.reduce_max(points(spark, root), span_seconds=ALIGN_SPAN_SECONDS)


METRIC_REDUCE_MAX_SQL = _BUCKETS_SQL + "SELECT bucket_end, max(value) AS value FROM b GROUP BY 1"


def metric_first_point(spark: SparkSession, root: str) -> DataFrame:
    """The newest period's value of the reduced write-counter series."""
    return metrics.first_point(metric_reduce_max(spark, root))


METRIC_FIRST_POINT_SQL = _BUCKETS_SQL + (
    "SELECT max(value) AS value FROM b WHERE bucket_end = (SELECT max(bucket_end) FROM b)"
    " HAVING count(*) > 0"
)


def rows_written_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows that all jobs wrote to tables on each day, from their running write counters."""
    return metrics.added_per_day(points(spark, root)).withColumnRenamed("added", "rows_written")


ROWS_WRITTEN_PER_DAY_SQL = """
WITH p AS (
  SELECT series_id, ts, max(value) AS v FROM metric_points
  WHERE metric = 'custom/jobs/count_table_writes' AND resource_type = 'job_run' AND value IS NOT NULL
  GROUP BY series_id, ts
), d AS (SELECT ts, v, lag(v) OVER (PARTITION BY series_id ORDER BY ts) AS before FROM p)
SELECT CAST(ts AS DATE) AS day, sum(CASE WHEN v >= before THEN v - before ELSE v END) AS rows_written
FROM d GROUP BY 1
"""
