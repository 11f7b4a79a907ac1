"""Sessions, column profiles and the erasure of a user, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from wayfarer.operators.profile import profile_columns
from wayfarer.operators.sessions import split_sessions
from wayfarer.plans import erasure
from wayfarer.sinks import tables


def test_sessions_end_after_a_long_pause(spark):
    # made-up searches in seconds: 1800 s continue a session, 1801 s end it; 1799 and 1800 lie in two slots
    times = {1: [0, 1799, 1800, 3600, 5401, 5401], 2: [86_399, 86_400], None: [5], 3: [None]}
    rows = [(u, t, d) for u, ts in times.items() for d, t in enumerate(ts)]
    searches = spark.createDataFrame(rows, "user_id int, t long, srch_destination_id int").select(
        "user_id", F.timestamp_seconds("t").alias("time"),
        F.expr("nullif(srch_destination_id, 1)").alias("srch_destination_id"))
    found = split_sessions(searches).select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"),
                                            "searches", "destinations")
    assert {tuple(r) for r in found.collect()} == {(1, 0, 3600, 4, 3), (1, 5401, 5401, 2, 2), (2, 86_399, 86_400, 2, 1)}


def test_profile_of_odd_values(spark):
    schema = "n double, s string"
    rows = [(0.0, ""), (-0.0, " "), (math.nan, "a"), (None, "A"), (-5.5, "a")]
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(rows, schema)).collect()}
    assert found["s"] == (0, 4, 0.4, None, None)
    assert found["n"][:4] == (1, 3, 0.5, -5.5) and math.isnan(found["n"][4])
    empty = profile_columns(spark.createDataFrame([], schema)).collect()
    assert {tuple(r) for r in empty} == {("n", 0, 0, None, None, None), ("s", 0, 0, None, None, None)}


@pytest.fixture()
def user_tables(spark):
    """Made-up rows of users 7 and 8 in four catalog tables."""
    folder = tempfile.mkdtemp(prefix="wayfarer-erasure-")
    db = f"e_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{folder}/wh'")
    texts = ['{"user_id":7}', '{"user_id":7.0,"id":1}', '{"user_id":"7"}', '{"user_id":7.5}', '{"user_id":null}',
             '{"ctx":{"user_id":7}}', '{"user_id":77}', '{"user_id":7', "[7]"]
    made = {
        "exports": spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 10), (5, 99)], "export_id long, search_id long"),
        "messages": spark.createDataFrame(list(enumerate(texts)), "recv_seq long, payload string"),
        "topic": spark.createDataFrame([('{"user_id":7}',)] * 3, "msg_value string"),
        "searches": spark.createDataFrame([(10, 7), (10, 7), (20, 8), (30, None)], "id long, user_id int"),
    }
    for name, rows in made.items():
        rows.write.saveAsTable(f"{db}.{name}")
    return erasure.UserTables(*[f"{db}.{n}" for n in made]), f"{folder}/state"


EXPECTED = {"exports": (2, 0, 3), "messages": (3, 2, 4), "topic": (3, 0, 0), "searches": (2, 0, 2)}


def counts(report):
    return {r.table_name.split(".")[1]: (r.rows_removed, r.rows_quarantined, r.rows_kept) for r in report.collect()}


def test_erasure_removes_one_user_everywhere(spark, user_tables):
    names, state = user_tables
    report = erasure.erase_user(spark, names, 7, "a", state)
    assert counts(report) == EXPECTED
    assert sorted(r.export_id for r in spark.table(names.exports).collect()) == [2, 3, 5]
    assert sorted(r.recv_seq for r in spark.table(names.messages).collect()) == [3, 4, 5, 6]
    assert spark.table(names.topic).count() == 0 and spark.table(names.searches).columns == ["id", "user_id"]
    refused = report.where("quarantine_folder is not null").first().quarantine_folder
    assert sorted(r.recv_seq for r in spark.read.parquet(refused).collect()) == [7, 8]
    again = counts(erasure.erase_user(spark, names, 7, "b", state))
    assert again == {t: (0, 0, kept) for t, (_, _, kept) in EXPECTED.items()}


@pytest.mark.parametrize("step", range(4))
def test_erasure_goes_on_after_a_stop(spark, user_tables, monkeypatch, step):
    names, state = user_tables
    switch, done = tables.switch_table, []

    def stops(*args):
        if len(done) == step:
            raise OSError("the job is stopped")
        done.append(args)
        switch(*args)

    monkeypatch.setattr(tables, "switch_table", stops)
    with pytest.raises(OSError):
        erasure.erase_user(spark, names, 7, "a", state)
    monkeypatch.setattr(tables, "switch_table", switch)
    for _ in range(2):
        assert counts(erasure.erase_user(spark, names, 7, "a", state)) == EXPECTED
    assert spark.table(names.searches).where("user_id = 7").isEmpty() and spark.table(names.exports).count() == 3
