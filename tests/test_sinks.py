"""Sources and sinks: write policies, Avro schema checks, JDBC binding and id marks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wayfarer.sinks import tables
from wayfarer.sources.tables import read_table

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="wayfarer-sinks-")


@pytest.fixture()
def database(spark, folder):
    name = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(folder, 'wh')}'")
    return name


def rows(spark):
    return spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id long, s string")


def test_write_policies(spark, database):
    df = rows(spark)
    t = f"{database}.never"
    with pytest.raises(tables.TableWriteError):
        tables.write_table(df, t, tables.APPEND, tables.NEVER)
    assert not tables.table_exists(spark, t)

    t = f"{database}.trunc"
    tables.write_table(df, t, tables.TRUNCATE, tables.IF_NEEDED)
    tables.write_table(df, t, tables.TRUNCATE, tables.IF_NEEDED)
    assert spark.table(t).count() == 3

    t = f"{database}.app"
    tables.write_table(df, t, tables.APPEND, tables.IF_NEEDED)
    tables.write_table(df, t, tables.APPEND, tables.NEVER)
    assert spark.table(t).count() == 6

    t = f"{database}.once"
    tables.create_table(spark, t, df.schema)
    tables.write_table(df, t, tables.IF_EMPTY, tables.NEVER)
    with pytest.raises(tables.TableWriteError):
        tables.write_table(df, t, tables.IF_EMPTY, tables.NEVER)
    assert spark.table(t).count() == 3


def test_new_columns_refused(spark, database):
    t = f"{database}.narrow"
    tables.create_table(spark, t, rows(spark).schema)
    with pytest.raises(tables.TableWriteError):
        tables.write_table(rows(spark).withColumn("extra", F.lit(1)), t)


def test_columns_bind_by_name(spark, database):
    t = f"{database}.named"
    tables.create_table(spark, t, rows(spark).schema)
    tables.write_table(rows(spark).select("s", "id"), t)
    assert spark_rows(spark.table(t)) == spark_rows(rows(spark))


def test_a_replaced_table_switches_whole(spark, database):
    target = f"{database}.switched"
    tables.replace_table(spark.range(3), target)
    reader = spark.table(target)
    tables.replace_table(spark.range(10, 15), target)
    assert reader.count() == 3 and spark.table(target).count() == 5

    def fails(x):
        raise ValueError("a task fails")

    with pytest.raises(Exception):
        tables.replace_table(spark.range(9).select(F.udf(fails, "long")("id").alias("id")), target)
    spark.catalog.refreshTable(target)
    assert spark.table(target).count() == 5
    with pytest.raises(tables.TableWriteError):
        tables.replace_table(spark.range(3).withColumn("more", F.lit(1)), target)


def test_late_recovery_repeats_nothing(spark, database):
    from wayfarer.streaming import enrich_stream

    target = f"{database}.enriched"
    enrich_stream.create_outputs(spark, target, f"{database}.enrich_refused")
    # made-up messages: 1 is on time, 2 and a copy of 1 come late
    times = [(1, 0, 1), (2, 5, 9), (3, 1, 2), (4, 0, 1)]
    rows = [(n, f"m{n}", dt.datetime(2025, 6, 1, 0, m), f'{{"id":{i}}}') for n, m, i in times]
    messages = spark.createDataFrame(rows, "recv_seq long, msg_id string, publish_time timestamp, payload string")
    lookup = spark.createDataFrame([(i, i, i, i) for i in (1, 2, 9)], "id long, user_location_country int, user_location_region int, user_location_city int")
    for _ in range(2):
        enrich_stream.recover_late(messages, lookup, target)
    assert [(r.id, r.user_location_city) for r in enrich_stream.enriched(spark, target).collect()] == [(2, 2)]
