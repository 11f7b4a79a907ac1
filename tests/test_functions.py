"""Edge cases of the column functions and operators, on literal rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import parsed
from wayfarer.functions import json as jf
from wayfarer.functions.strings import append_suffix
from wayfarer.operators import distinct, windows
from wayfarer.plans import message_queries as mq
from wayfarer.plans.search_queries import rows_to_json


def test_string_suffix(spark):
    df = spark.createDataFrame([(s,) for s in ["one", "two", "three", "four", "five", None]], "v string")
    got = sorted((r[0] for r in df.select(append_suffix(F.col("v"))).collect()), key=str)
    assert got == sorted(["one%", "two%", "three%", "four%", "five%", None], key=str)


def test_count_distinct_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "h long")
    row = distinct.count_distinct_both(df, "h").first()
    assert (row.unique_count, row.unique_count_nulls) == (2, 3)
    empty = spark.createDataFrame([], "h long")
    row = distinct.count_distinct_both(empty, "h").first()
    assert (row.unique_count, row.unique_count_nulls) == (0, 0)


def test_count_distinct_by_group_with_null_key(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (None, 7), (2, None)], "d int, h long")
    got = {r.d: r.unique_count for r in distinct.count_distinct_by(df, "d", "h").collect()}
    assert got == {1: 2, None: 1, 2: 0}


def test_registered_distinct_aggregate_ignores_partitioning(spark):
    name = distinct.register_count_distinct(spark, "CountDistinctTest")
    df = spark.createDataFrame([(i % 7,) for i in range(100)] + [(None,)], "h long")
    for parts in (1, 5):
        df.repartition(parts).createOrReplaceTempView("rows_in")
        assert spark.sql(f"SELECT countdistincttest(h) AS n FROM rows_in").first().n == 7
    assert name == "CountDistinctTest"


def test_approx_distinct_small_sets_exact(spark):
    df = spark.createDataFrame([(i % 57,) for i in range(1000)] + [(None,)], "h long")
    assert round(distinct.approx_distinct(df, "h").first()[0]) == 57


def test_rows_to_json_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([(1, None, "x\"y")], "id long, a string, b string")
    text = rows_to_json(df).first().json
    assert parsed(text) == [("id", 1.0), ("a", None), ("b", 'x"y')]
    dropped = rows_to_json(df, drop_key=True).first().json
    assert parsed(dropped) == [("a", None), ("b", 'x"y')]


def test_json_merge_right_wins_even_with_null(spark):
    df = spark.createDataFrame([('{"z":1,"c":5}', '{"c":null,"b":"t"}')], "l string, r string")
    out = df.select(jf.map_to_json(jf.merge_maps(jf.object_map("l"), jf.object_map("r")))).first()[0]
    assert parsed(out) == [("z", 1.0), ("c", None), ("b", "t")]


def test_window_boundaries(spark):
    df = spark.createDataFrame([("2025-06-01 00:00:59.999",), ("2025-06-01 00:01:00.000",)], "t string")
    got = [r[0] for r in df.select(windows.window_start(F.col("t").cast("timestamp"))).collect()]
    assert got[0] != got[1]


def _msgs(spark, rows):
    return spark.createDataFrame(
        [(seq, f"m{seq}", dt.datetime.fromisoformat(t), p) for seq, t, p in rows],
        "recv_seq long, msg_id string, publish_time timestamp, payload string",
    )


def test_late_rule_is_per_message(spark):
    rows = [
        (1, "2025-06-01 00:00:10", "{}"),
        (2, "2025-06-01 00:01:00", "{}"),   # closes the first minute
        (3, "2025-06-01 00:00:30", "{}"),   # late: its window ended before it came
        (3, "2025-06-01 00:00:30", "{}"),   # a copy of the same delivery, late too
        (4, "2025-06-01 00:01:30", "{}"),
        (5, "2025-06-01 00:01:59.999", "{}"),
    ]
    late = windows.late_rows(_msgs(spark, rows), bits=1).collect()
    assert sorted(r.recv_seq for r in late) == [3, 3]


def test_prior_max_blocks_agree(spark):
    rows = [(i if i < 100 else i << 40, f"2025-06-01 00:{(i * 7) % 60:02d}:00", "{}") for i in range(200)]
    df = _msgs(spark, rows)
    one = {r.recv_seq: r.prior_ts for r in windows.prior_max(df, bits=20).collect()}
    many = {r.recv_seq: r.prior_ts for r in windows.prior_max(df, bits=3).collect()}
    assert one == many


def test_payload_validation_reasons(spark):
    msgs = _msgs(spark, [
        (1, "2025-06-01 00:00:10", '{"id":1,"user_id":5,"date_time":"x"}'),
        (2, "2025-06-01 00:00:10", '{"id":1'),
        (3, "2025-06-01 00:00:10", '{"user_id":5}'),
        (4, "2025-06-01 00:00:10", '{"id":"1"}'),
        (5, "2025-06-01 00:00:10", '{"id":1,"user_id":5.5}'),
        (6, "2025-06-01 00:00:10", '{"id":1,"date_time":7}'),
        (7, "2025-06-01 00:00:10", '{"id":1.5,"orig_destination_distance":3}'),
    ])
    got = {r.recv_seq: r.reason for r in mq.parse_records(msgs).collect()}
    assert got == {1: None, 2: "not_json", 3: "no_id", 4: "bad_id", 5: "bad_type", 6: "bad_type", 7: None}


def test_row_map_column_and_pandas_forms(spark):
    from wayfarer.plans.search_queries import canonical_time, map_rows

    df = spark.createDataFrame([(1, "2025-06-01T10:00:00Z"), (2, "2025/06/02 11:00:00  "), (3, "junk")],
                               "id long, date_time string")
    by_columns = map_rows(df, lambda d: d.select("id", canonical_time(F.col("date_time")).alias("t")))
    assert sorted(tuple(r) for r in by_columns.collect()) == [
        (1, "2025-06-01 10:00:00"), (2, "2025-06-02 11:00:00"), (3, None)]

    def upper(pdf):
        return pdf.assign(date_time=pdf["date_time"].str.upper())

    by_pandas = map_rows(df, upper, schema=df.schema)
    assert sorted(r.date_time for r in by_pandas.collect()) == sorted(
        ["2025-06-01T10:00:00Z", "2025/06/02 11:00:00  ", "JUNK"])


def test_limit_rows_ordered_and_unordered(spark):
    from wayfarer.plans.search_queries import limit_rows

    df = spark.createDataFrame([(i % 7, i) for i in range(40)], "id long, v long")
    assert limit_rows(df, 5).count() == 5
    assert [r.id for r in limit_rows(df, 5, ["id"]).collect()] == [0, 0, 0, 0, 0]
    assert limit_rows(df.limit(3), 5).count() == 3


# Made-up payloads that a lenient parser takes for objects.
NOT_OBJECTS = [
    '{"id":7} trailing', '{"id":7}{"id":8}', "{'id':7}", '{"id":7,"orig_destination_distance":NaN}',
    '{"id":7},"w":1', '{"id":7},"end":1} trailing', '{"id":7}] trailing', '{"id":7}}', '{"id":7},"v":{"id":8}', '[{"id":7}]', '{"id":7', "", "7",
]


@pytest.mark.parametrize("payload", NOT_OBJECTS)
def test_text_that_is_not_one_json_object(spark, payload):
    msgs = _msgs(spark, [(1, "2025-06-01 00:00:10", payload)])
    assert [r.reason for r in mq.parse_records(msgs).collect()] == ["not_json"]
    row = msgs.select(jf.parse_object("payload").isNull().alias("a"), jf.object_map("payload").isNull().alias("b")).first()
    assert (row.a, row.b) == (True, True)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_refuses_inexact_values(spark, ansi):
    from pyspark.sql import types as T
    from wayfarer.plans.search_queries import conform

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        target = T.StructType([T.StructField("a", T.IntegerType())])
        assert [r.a for r in conform(spark.createDataFrame([(2.0,), (None,)], "a double"), target).collect()] == [2, None]
        for rows, kind in (([(1.5,)], "double"), ([("x",)], "string"), ([(1 << 40,)], "long")):
            with pytest.raises(Exception, match="no exact int"):
                conform(spark.createDataFrame(rows, f"a {kind}"), target).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


# Made-up records that name a key twice; the last value stands, in the first one's place.
REPEATED = ['{"id":5,"a":1,"id":7,"a":2}', '{"id":7,"a":{"x":1,"x":2}}']


def test_user_share_counts_each_search_once(spark):
    # made-up searches: id, destination, hotel, user
    rows = [(1, 1, 5, 7), (1, 1, 5, 7), (2, 1, 5, 8), (3, 1, None, None), (4, 1, 6, 9), (5, None, None, 7), (6, 2, 5, 8)]
    df = spark.createDataFrame(rows, "id long, srch_destination_id int, hotel_id long, user_id int")
    assert {tuple(r) for r in distinct.user_share(df, 7).collect()} == {(1, 0.25, 0.5), (None, 1.0, None), (2, 0.0, 0.0)}
