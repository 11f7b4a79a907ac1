"""Few files per day for a table that a stream fills: finished micro-batches are merged into day folders.

The stream writes each micro-batch to a partition of its own, which makes a replay harmless but leaves ever more
small files. A merge takes the partitions of the finished micro-batches since the last one, writes every day they touch anew,
with the rows the day had, and then publishes a new edition: the list of day folders and the last
micro-batch in them. Readers take the newest edition and the partitions after it, so they meet each row
once at any moment, also while a merge runs or after one that was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.sinks import files, tables

EDITION = "edition long, upto long, day date, folder string"


class DayFiles:
    """The merged days, below ``root``, of ``table``, whose partitions are micro-batches and whose ``day`` column tells a row's day, never null.

    ``written`` holds the micro-batches whose partitions the stream of this run has written.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, day: str = "window_day", batch: str = "batch_id",
                 target_bytes: int = 128 << 20):
        self.spark, self.table, self.root = spark, table, root.rstrip("/")
        self.day, self.batch, self.target_bytes = day, batch, target_bytes
        self.written: set[int] = set()
        self._made: set[str] = set()
        self._replaced: list[str] = []
        self._merged: set[int] = set()

    def _edition(self) -> tuple[int, int, dict]:
        """Number of the newest edition, its last micro-batch, and its folder of each day."""
        if not files.exists(self.spark, f"{self.root}/editions"):
            return 0, -1, {}
        lists = self.spark.read.schema(EDITION).option("recursiveFileLookup", "true").parquet(f"{self.root}/editions")
        rows = lists.where(F.col("edition") == lists.select(F.max("edition")).scalar()).collect()  # one row for each day
        return rows[0]["edition"], rows[0]["upto"], {r["day"]: r["folder"] for r in rows}

    def _arrived(self, after: int, upto: int | None = None) -> DataFrame:
        """Rows of the micro-batches after an edition. Partitions below 0 belong to no micro-batch and are never merged."""
        rows = self.spark.table(self.table)
        late = F.col(self.batch) > after
        return rows.where(late | (F.col(self.batch) < 0) if upto is None else late & F.col(self.batch).between(0, upto))

    def _stored(self, folders: list[str]) -> DataFrame:
        columns = [f for f in self.spark.table(self.table).schema.fields if f.name != self.batch]
        return self.spark.read.schema(T.StructType(columns)).parquet(*folders)

    def rows(self) -> DataFrame:
        """Every row of the table once, without the micro-batch."""
        _, upto, folders = self._edition()
        rows = self._arrived(upto).drop(self.batch)
        return self._stored(list(folders.values())).unionByName(rows) if folders else rows

    def report(self) -> DataFrame:
        """Per day: its rows, and the data files that hold them."""
        held = self.rows().select(F.col(self.day).alias("day"), F.input_file_name().alias("file")).groupBy("day", "file").count()
        return held.groupBy("day").agg(F.sum("count").alias("stored_rows"), F.count("file").alias("files"))

    def merge(self, upto: int) -> None:
        """Merge the micro-batches up to ``upto``, all of which must be finished, into their days.

        A day's rows go to one file, or to several once they exceed twice the target size. What a merge makes
        superfluous is removed by the next one, when queries that still read it have ended, but only if this
        object wrote it: files of earlier runs stay until their owner removes them.
        """
        edition, after, folders = self._edition()
        arrived = self._arrived(after, upto)
        counts = {r[self.day]: r["count"] for r in arrived.groupBy(self.day).count().collect()}  # one row for each day
        if not counts:
            return
        self._drop_replaced()
        source = tables.table_location(self.spark, self.table)
        size = sum(files.size(self.spark, f"{source}/{self.batch}={n}") for n in range(after + 1, upto + 1))
        old = [folders[d] for d in counts if d in folders]
        parts = {d: (size * n // sum(counts.values()) + (files.size(self.spark, folders[d]) if d in folders else 0)) // self.target_bytes
                 for d, n in counts.items()}
        rows = arrived.drop(self.batch)
        if old:
            rows = self._stored(old).unionByName(rows)
        several = F.coalesce(*[F.when(F.col(self.day) == F.lit(d), F.lit(n)) for d, n in parts.items() if n > 1], F.lit(1))
        part = F.pmod(F.xxhash64(*rows.columns), several)
        target = f"{self.root}/days/{edition + 1}-{upto}"
        files.write_whole(rows.withColumn("of_day", F.col(self.day)).repartition("of_day", part), target, ["of_day"])
        now = folders | {d: f"{target}/of_day={d}" for d in counts}
        listed = self.spark.createDataFrame([(edition + 1, upto, d, f) for d, f in now.items()], EDITION)
        files.write_whole(listed.coalesce(1), f"{self.root}/editions/{edition + 1}")
        self._replaced = [f for f in old if f in self._made]
        self._made |= {now[d] for d in counts}
        self._merged = {n for n in self.written if 0 <= n <= upto}

    def _drop_replaced(self) -> None:
        for folder in self._replaced:
            files.remove(self.spark, folder)
            self._made.discard(folder)
        for n in sorted(self._merged):
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (`{self.batch}` = {n})")
        self.written -= self._merged
        self._replaced, self._merged = [], set()
