"""Physical plans: columns pruned and filters pushed to the scan, no Python in the hot path."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from wayfarer.plans import export_queries, message_queries, metric_queries, search_queries, topic_queries
from wayfarer.sources.tables import read_table


def plan(df) -> str:
    """The formatted plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_projection_prunes_columns(spark, sf0001):
    text = plan(search_queries.project_columns(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,user_location_country:int,user_location_region:int,user_location_city:int>" in text


def test_metric_filter_reaches_scan(spark, sf0001):
    text = plan(metric_queries.metric_range_filter(spark, sf0001))
    assert "EqualTo(metric,custom/jobs/count_table_writes)" in text
    assert "EqualTo(resource_type,job_run)" in text


@pytest.mark.parametrize("query", [
    message_queries.json_to_rows, message_queries.batch_location_enrich, message_queries.windowed_cogroup,
    message_queries.late_message_drops, topic_queries.json_rule_chain, export_queries.format_sql_dates,
    search_queries.distinct_hotels_by_destination,
])
def test_no_python_in_plan(spark, sf0001, query):
    text = plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize("query", [
    message_queries.batch_location_enrich, message_queries.stream_enrich_violations,
    message_queries.windowed_cogroup, message_queries.message_payload_validation, topic_queries.json_rule_chain,
])
def test_typed_json_is_not_copied_into_filters(spark, sf0001, query):
    # without the fence the optimizer copied the parse into every predicate and the plan grew without bound
    optimized = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(optimized) < 60_000
    assert optimized.count("from_json(") <= 4
