"""Each query with a stated result equals its DuckDB statement, on clean and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from wayfarer.plans import export_queries as ex
from wayfarer.plans import message_queries as mq
from wayfarer.plans import metric_queries as mt
from wayfarer.plans import search_queries as sq

CASES = [
    (sq.count_distinct_exact, sq.COUNT_DISTINCT_EXACT_SQL),
    (sq.distinct_hotels_by_destination, sq.DISTINCT_HOTELS_BY_DESTINATION_SQL),
    (sq.sql_udaf_distinct, sq.SQL_UDAF_DISTINCT_SQL),
    (sq.sql_transform, sq.SQL_TRANSFORM_SQL),
    (sq.project_columns, sq.PROJECT_COLUMNS_SQL),
    (sq.conform_schema, sq.CONFORM_SCHEMA_SQL),
    (sq.string_suffix, sq.STRING_SUFFIX_SQL),
    (mq.window_message_counts, mq.WINDOW_MESSAGE_COUNTS_SQL),
    (mq.late_message_drops, mq.LATE_MESSAGE_DROPS_SQL),
    (mt.metric_range_filter, mt.METRIC_RANGE_FILTER_SQL),
    (mt.metric_align_max, mt.METRIC_ALIGN_MAX_SQL),
    (mt.metric_reduce_max, mt.METRIC_REDUCE_MAX_SQL),
    (mt.metric_first_point, mt.METRIC_FIRST_POINT_SQL),
    (mt.rows_written_per_day, mt.ROWS_WRITTEN_PER_DAY_SQL),
    (sq.hotel_search_share, sq.HOTEL_SEARCH_SHARE_SQL),
    (ex.format_sql_dates, ex.FORMAT_SQL_DATES_SQL),
    (ex.export_status_latest, ex.EXPORT_STATUS_LATEST_SQL),
    (ex.export_status_changes, ex.EXPORT_STATUS_CHANGES_SQL),
    (ex.bookings_by_destination, ex.BOOKINGS_BY_DESTINATION_SQL),
    (sq.search_sessions, sq.SEARCH_SESSIONS_SQL),
    (sq.search_table_profile, sq.SEARCH_TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, query, sql):
    if tables == "odd" and query in (ex.export_status_latest, ex.export_status_changes, ex.bookings_by_destination):
        pytest.skip("odd tables repeat a key and day with differing rows; any row of the day serves")
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_distinct_within_bound(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = sq.count_distinct_exact(spark, root).first().unique_count
    approx = sq.approx_distinct_hotels(spark, root).first().approx_unique_count
    if exact < 100:
        assert round(approx) == exact
    else:
        assert abs(approx - exact) <= 0.05 * exact
