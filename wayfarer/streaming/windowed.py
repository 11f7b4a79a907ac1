"""One-minute window streams with a per-message late rule, over micro-batches.

Spark's own watermark advances once per micro-batch, so which messages it drops
depends on how the input happens to be cut into batches. These streams apply
the rule per message instead: a message is late when any message delivered
before it (smaller ``recv_seq``) has a publish time at or after the end of its
window. The result is the same however the stream is batched.

Each micro-batch (``foreachBatch``):

1. reads the largest publish time of all earlier batches from the state folder;
2. flags late rows with :func:`wayfarer.operators.windows.flag_late`, carrying
   that maximum in, and keeps the on-time rows;
3. stores the rows of windows still open under ``pending/window_hour=H/batch_id=N``,
   so a batch that spans many hours leaves few files;
4. hands the rows of every window that closed in this batch (its end now at or
   below the new maximum) to ``on_close``: this batch's own, and those that earlier
   batches stored, of which it reads only the hours from the previous maximum to the new one;
5. stores the new maximum under ``marks/batch_id=N``.

Messages may come from several sources without a common order, told apart by a
column ``source`` (the partitions of a topic). Each source then has a maximum of
its own, and a window closes when the smallest of them reaches its end, so that
no source makes another one's messages late. A source that first appears later
starts from that smallest maximum: what it brings for closed windows is late.

Every write is keyed by the batch id and replaces what a failed attempt of the
same batch left, and Spark replays an unfinished batch with the same rows and
id, so a restart neither loses nor repeats output.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.windows import WINDOW_SECONDS, flag_late
from wayfarer.sinks import files

MARKS = "source int, micros long, batch_id long"

Prepare = Callable[[DataFrame], DataFrame]
OnClose = Callable[[DataFrame, int], None]
OnBatch = Callable[[DataFrame, int], None]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _hour(ts: Column) -> Column:
    """Hours from 1970 to a timestamp."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("int")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _closed(after: int | None, upto: int | None) -> Column:
    """Whether a row's window ends after the first time and not after the second, both in microseconds."""
    start, length, cond = F.col("window_start"), WINDOW_SECONDS * 1_000_000, F.lit(True)
    if after is not None:
        cond = cond & (start > F.timestamp_micros(F.lit(after - length)))
    if upto is not None:
        cond = cond & (start <= F.timestamp_micros(F.lit(upto - length)))
    return cond


class WindowedStream:
    """The ``foreachBatch`` function of a windowed stream with the per-message late rule.

    ``prepare`` turns on-time message rows (with ``window_start``) into the rows
    to keep per window; it must keep ``window_start``, and may only bring together rows of one window. ``on_close`` receives the
    kept rows of the windows that closed in a batch. ``on_batch`` receives each
    batch's on-time rows before they are kept (for per-message outputs), and
    ``on_late`` its late rows. Without ``prepare`` no rows are kept for windows.
    """

    def __init__(self, state_dir: str, prepare: Prepare | None = None, on_close: OnClose | None = None,
                 on_batch: OnBatch | None = None, seq: str = "recv_seq", ts: str = "publish_time",
                 on_late: OnBatch | None = None):
        self.state_dir = state_dir.rstrip("/")
        self.prepare = prepare
        self.on_close = on_close
        self.on_batch = on_batch
        self.on_late = on_late
        self.seq = seq
        self.ts = ts
        self._last = None
        self._schema = None
        self._kept: set[int] = set()

    @property
    def marks_path(self) -> str:
        return f"{self.state_dir}/marks"

    @property
    def pending_path(self) -> str:
        return f"{self.state_dir}/pending"

    def carried_max(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        """Per source: the largest publish time of the batches before ``batch_id``, in microseconds.

        Kept in memory from the previous batch of this run; read from the marks
        after a restart.
        """
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        if not _exists(spark, self.marks_path):
            return {}
        marks = spark.read.schema(MARKS).parquet(self.marks_path).where(F.col("batch_id") < batch_id)
        return {r["source"]: r["micros"] for r in marks.groupBy("source").agg(F.max("micros").alias("micros")).collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        maxima = self.carried_max(spark, batch_id)
        prev = min(maxima.values(), default=None)
        if prev is not None:
            self._drop_emitted(spark, prev)
        if "source" not in batch.columns:
            batch = batch.withColumn("source", F.lit(0))
        carried = None
        if maxima:
            known = F.from_json(F.lit(json.dumps(maxima)), "map<string,long>")
            own = F.try_element_at(known, F.col("source").cast("string"))
            carried = F.timestamp_micros(F.coalesce(own, F.lit(prev)))
        found = batch.groupBy("source").agg(F.unix_micros(F.max(self.ts)).alias("micros")).where("micros is not null")
        new = {r["source"]: r["micros"] for r in found.collect()}  # one row for each source
        flagged = flag_late(batch, self.seq, self.ts, carried, source="source")
        on_time = flagged.where(~F.col("late")).drop("late", "source")
        if self.on_batch is not None:
            self.on_batch(on_time, batch_id)
        if self.on_late is not None:
            self.on_late(flagged.where("late").drop("late", "source"), batch_id)
        maxima = maxima | {s: max(m, maxima.get(s, m if prev is None else prev)) for s, m in new.items()}
        if self.prepare is not None:
            upto = min(maxima.values(), default=None)
            closed = F.lit(False) if upto is None else F.coalesce(_closed(None, upto), F.lit(False))
            self._keep(self.prepare(on_time.where(~closed)), batch_id)
            if upto is not None:
                earlier = self._closed_rows(spark, prev, upto, batch_id - 1)
                own = self.prepare(on_time.where(_closed(prev, upto)))
                self.on_close(earlier.unionByName(own), batch_id)
        marks = spark.createDataFrame([(s, m, batch_id) for s, m in maxima.items()], MARKS)
        _overwrite_partitions(marks, self.marks_path, ["batch_id"])
        self._last = (batch_id, maxima)

    def _keep(self, rows: DataFrame, batch_id: int) -> None:
        kept = rows.withColumn("window_hour", _hour(F.col("window_start"))).withColumn("batch_id", F.lit(batch_id))
        self._schema = kept.schema
        _overwrite_partitions(kept, self.pending_path, ["window_hour", "batch_id"])
        self._kept.add(batch_id)

    def _drop_emitted(self, spark: SparkSession, before: int) -> None:
        """Remove the kept rows of hours whose windows earlier batches have all handed over.

        A batch that runs means that the one before is finished, so none will be replayed that needs
        them. Only what this run has kept is removed; older leftovers are their owner's.
        """
        open_from = (before // 1_000_000 - WINDOW_SECONDS) // 3600
        for hour in files.folders(spark, self.pending_path):
            if hour.startswith("window_hour=") and hour[12:].lstrip("-").isdigit() and int(hour[12:]) < open_from:
                for batch in files.folders(spark, f"{self.pending_path}/{hour}"):
                    if batch.startswith("batch_id=") and int(batch[9:]) in self._kept:
                        files.remove(spark, f"{self.pending_path}/{hour}/{batch}")

    def _closed_rows(self, spark: SparkSession, after, upto, batch_id: int) -> DataFrame | None:
        if not _exists(spark, self.pending_path):
            return None
        # before a batch kept anything, the folder has no file that tells its schema
        reader = spark.read.schema(self._schema) if self._schema else spark.read
        pending = reader.parquet(self.pending_path).where(F.col("batch_id") <= batch_id)
        hours: Column = F.lit(True)
        if after is not None:
            hours = hours & (F.col("window_hour") >= _hour(F.timestamp_micros(F.lit(after - WINDOW_SECONDS * 1_000_000))))
        if upto is not None:
            hours = hours & (F.col("window_hour") <= _hour(F.timestamp_micros(F.lit(upto - WINDOW_SECONDS * 1_000_000))))
        return pending.where(hours).where(_closed(after, upto)).drop("window_hour", "batch_id")

    def flush(self, spark: SparkSession) -> None:
        """At the end of a bounded run, hand over the windows still open as closed.

        Uses the batch id after the last one, so it is keyed and replaceable like
        a batch.
        """
        if not _exists(spark, self.marks_path):
            return
        last = spark.read.schema(MARKS).parquet(self.marks_path).agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        final = min(self.carried_max(spark, int(last) + 1).values())
        rows = self._closed_rows(spark, final, None, int(last))
        if rows is not None:
            self.on_close(rows, int(last) + 1)
