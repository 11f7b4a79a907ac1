"""Streams over files that land in two parts, stopped and restarted between them.

The stream results must equal the batch replay of the same stored rows: no row
lost or repeated by the restart, and the same late drops however the input is
cut into micro-batches.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wayfarer import schemas
from wayfarer.plans import message_queries as mq
from wayfarer.sources import streams
from wayfarer.sources.tables import read_table
from wayfarer.streaming import distinct_users, enrich_stream

CHUNKS = 4


def land(df, folder, first, last, order="recv_seq"):
    cuts = df.approxQuantile(order, [i / CHUNKS for i in range(1, CHUNKS)], 0.0)
    cuts = [float("-inf"), *cuts, float("inf")]
    for i in range(first, last + 1):
        df.where((F.col(order) >= cuts[i]) & (F.col(order) < cuts[i + 1])).coalesce(1) \
            .write.parquet(f"{folder}/c{i:04d}")


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="wayfarer-stream-")


@pytest.fixture()
def database(spark, run_dir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(run_dir, 'wh')}'")
    return name


def test_enrichment_stream_equals_batch_replay(spark, sf0001, run_dir, database):
    msgs = read_table(spark, sf0001, "search_messages")
    lookup = read_table(spark, sf0001, "search_log").select("id", *schemas.LOCATION_COLUMNS)
    enriched, refused = f"{database}.enriched", f"{database}.refused"
    handler = None

    def start():
        nonlocal handler
        stream = streams.message_stream(spark, f"{run_dir}/in/c*", 1)
        query, handler = enrich_stream.run_enrichment(stream, lookup, enriched, refused, f"{run_dir}/state",
                                                      f"{run_dir}/ck")
        return query

    land(msgs, f"{run_dir}/in", 0, 1)
    start().awaitTermination()
    land(msgs, f"{run_dir}/in", 2, CHUNKS - 1)
    start().awaitTermination()
    handler.flush(spark)

    got = spark_rows(enrich_stream.enriched(spark, enriched))
    want = spark_rows(mq.stream_location_enrich_replay(spark, sf0001))
    assert got == want
    assert spark_rows(enrich_stream.violations(spark, refused)) == spark_rows(mq.stream_enrich_violations(spark, sf0001))


def test_window_users_stream_closed_windows(spark, sf0001, run_dir, database):
    msgs = read_table(spark, sf0001, "search_messages")
    table = f"{database}.users"

    def start():
        stream = streams.message_stream(spark, f"{run_dir}/in/c*", 1)
        return distinct_users.run_window_users(stream, table, f"{run_dir}/state", f"{run_dir}/ck")

    land(msgs, f"{run_dir}/in", 0, 1)
    start().awaitTermination()
    land(msgs, f"{run_dir}/in", 2, CHUNKS - 1)
    start().awaitTermination()
    got = {r.window_start: r.approx_users for r in distinct_users.estimates(spark, table).collect()}

    on_time = distinct_users.with_user_number(mq.on_time_messages(spark, sf0001))
    last = msgs.agg(F.max("publish_time")).first()[0]
    exact = (on_time.groupBy("window_start").agg(F.count_distinct("user").alias("n"))
             .where(F.col("window_start") + F.expr("INTERVAL 60 SECONDS") <= F.lit(last)))
    want = {r.window_start: r.n for r in exact.collect()}
    assert set(got) == set(want)
    for w, n in want.items():
        assert abs(got[w] - n) <= max(0.05 * n, 0.5)


def test_row_for_emitted_window_is_dropped(spark, run_dir, database):
    # made-up deliveries for the test: the second file brings a row for a minute already closed
    first = [(1, "m1", "2025-06-01 00:00:10", '{"user_id":1}'), (2, "m2", "2025-06-01 00:01:00", '{"user_id":2}'),
             (3, "m3", "2025-06-01 00:02:05", '{"user_id":3}')]
    second = [(4, "m4", "2025-06-01 00:00:30", '{"user_id":9}'), (5, "m5", "2025-06-01 00:03:10", '{"user_id":5}')]
    schema = "recv_seq long, msg_id string, publish_time string, payload string"
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).withColumn("publish_time", F.col("publish_time").cast("timestamp")) \
            .coalesce(1).write.parquet(f"{run_dir}/in/c{i:04d}")
        table = f"{database}.users"
        stream = streams.message_stream(spark, f"{run_dir}/in/c*", 1)
        distinct_users.run_window_users(stream, table, f"{run_dir}/state", f"{run_dir}/ck").awaitTermination()
    got = {r.window_start.strftime("%H:%M"): r.approx_users for r in distinct_users.estimates(spark, table).collect()}
    assert got == {"00:00": 1.0, "00:01": 1.0, "00:02": 1.0}


def test_only_open_windows_are_stored(spark, run_dir, database):
    # made-up deliveries for the test: one each hour, then one more two days later
    hourly = spark.range(40).selectExpr("id AS recv_seq", "concat('m', id) AS msg_id", "'{\"user_id\":1}' AS payload",
                                        "timestamp_seconds(1748736000 + 3600 * id) AS publish_time")
    later = hourly.where("recv_seq = 39").selectExpr("recv_seq + 1 AS recv_seq", "'m40' AS msg_id", "payload",
                                                     "publish_time + INTERVAL 2 DAYS AS publish_time")
    stored, table = [], f"{database}.users"
    for i, rows in enumerate([hourly, later]):
        rows.coalesce(1).write.parquet(f"{run_dir}/in/c{i:04d}")
        stream = streams.message_stream(spark, f"{run_dir}/in/c*", 1)
        distinct_users.run_window_users(stream, table, f"{run_dir}/state", f"{run_dir}/ck").awaitTermination()
        stored.append(len([f for f in os.listdir(f"{run_dir}/state/pending") if f.startswith("window_hour=")]))
    assert stored == [1, 2]
    assert distinct_users.estimates(spark, table).where("approx_users = 1").count() == 40


def test_changing_lookup_is_read_per_window(spark, run_dir, database):
    # made-up deliveries and locations for the test: id 7 gains its location row between the two files
    schema = "recv_seq long, msg_id string, publish_time string, payload string"
    first = [(1, "a", "2025-06-01 00:00:10", '{"id":7}'), (2, "b", "2025-06-01 00:01:10", '{"id":8}')]
    second = [(3, "c", "2025-06-01 00:02:10", '{"id":7}'), (4, "d", "2025-06-01 00:03:10", '{"id":8}')]
    lookup_table = f"{database}.locations"
    spark.createDataFrame([(8, 1, 2, 3)], "id long, user_location_country int, user_location_region int, "
                                          "user_location_city int").write.saveAsTable(lookup_table)
    enriched, refused = f"{database}.enriched", f"{database}.refused"
    handler = None
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).withColumn("publish_time", F.col("publish_time").cast("timestamp")) \
            .coalesce(1).write.parquet(f"{run_dir}/in/c{i:04d}")
        stream = streams.message_stream(spark, f"{run_dir}/in/c*", 1)
        query, handler = enrich_stream.run_enrichment(stream, lambda: spark.table(lookup_table), enriched, refused,
                                                      f"{run_dir}/state", f"{run_dir}/ck")
        query.awaitTermination()
        if i == 0:
            spark.createDataFrame([(7, 4, 5, 6)], spark.table(lookup_table).schema).write.insertInto(lookup_table)
    handler.flush(spark)
    got = sorted((r.id, r.user_location_country) for r in enrich_stream.enriched(spark, enriched).collect())
    assert got == [(7, 4), (8, 1), (8, 1)]
    reasons = [(r.id, r.reason) for r in enrich_stream.violations(spark, refused).collect()]
    assert reasons == [(7, "no_lookup_row")]


def test_each_source_keeps_its_own_order(spark, run_dir, database):
    # made-up deliveries of three sources for the test: (source, offset, time, user)
    files = [
        [(0, 0, "00:00:10", 1), (0, 1, "00:01:10", 2), (0, 2, "00:02:10", 3),
         (1, 0, "00:00:20", 4), (1, 1, "00:01:20", 5), (1, 2, "00:02:20", 6)],
        # source 1 runs ahead and makes nothing of source 0 late; source 2 starts with a closed minute
        [(0, 3, "00:02:30", 7), (0, 4, "00:03:10", 8), (1, 3, "00:05:00", 9), (2, 0, "00:00:30", 10)],
        [(2, 1, "00:04:05", 11), (0, 5, "00:02:40", 12)],
    ]
    table = f"{database}.users"
    seen = []
    for i, rows in enumerate(files):
        rows = [((s << 40) + n, f"{s}-{n}", f"2025-06-01 {t}", f'{{"user_id":{u}}}', s) for s, n, t, u in rows]
        df = spark.createDataFrame(rows, "recv_seq long, msg_id string, publish_time string, payload string, source int")
        df.withColumn("publish_time", F.to_timestamp("publish_time")).write.parquet(f"{run_dir}/in/c{i}")
        schema = spark.read.parquet(f"{run_dir}/in/c{i}").schema
        stream = spark.readStream.schema(schema).parquet(f"{run_dir}/in/c*")
        distinct_users.run_window_users(stream, table, f"{run_dir}/state", f"{run_dir}/ck").awaitTermination()
        seen.append({r.window_start.strftime("%H:%M"): r.approx_users for r in distinct_users.estimates(spark, table).collect()})
    assert seen == [{"00:00": 2.0, "00:01": 2.0}, {"00:00": 2.0, "00:01": 2.0}, {"00:00": 2.0, "00:01": 2.0, "00:02": 3.0}]


def test_late_rows_do_not_depend_on_batches(spark, sf0001, run_dir, database):
    from wayfarer.streaming import late_rows

    msgs = read_table(spark, sf0001, "search_messages")

    def run_once():
        stream = streams.message_stream(spark, f"{run_dir}/in/c*", 1)
        late_rows.run_late_rows(stream, f"{database}.late", f"{run_dir}/state", f"{run_dir}/ck").awaitTermination()

    land(msgs, f"{run_dir}/in", 0, 1)
    run_once()
    land(msgs, f"{run_dir}/in", 2, CHUNKS - 1)
    run_once()
    assert spark_rows(late_rows.late_messages(spark, f"{database}.late")) == spark_rows(mq.late_message_drops(spark, sf0001))


def test_late_rows_keep_no_payload_in_memory(spark, sf0001, run_dir, database, monkeypatch):
    from wayfarer.streaming import late_rows

    seen = []

    class Watched(late_rows.WindowedStream):
        def __call__(self, batch, batch_id):
            seen.append(batch.columns)
            super().__call__(batch, batch_id)

    monkeypatch.setattr(late_rows, "WindowedStream", Watched)
    land(read_table(spark, sf0001, "search_messages"), f"{run_dir}/in", 0, 0)
    stream = streams.message_stream(spark, f"{run_dir}/in/c*")
    late_rows.run_late_rows(stream, f"{database}.late", f"{run_dir}/state", f"{run_dir}/ck").awaitTermination()
    assert seen == [["recv_seq", "msg_id", "publish_time"]]
