"""Writing catalog tables under an explicit write policy and create policy.

Write policies: ``append`` adds rows; ``truncate`` replaces the table's rows;
``if_empty`` writes only into an empty table. Create policies: ``if_needed``
creates a missing table from the rows' schema; ``never`` fails on a missing
table and writes nothing. Rows bind to table columns by name, and a row
schema with columns the table lacks is refused rather than widening it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.sinks import files

APPEND, TRUNCATE, IF_EMPTY = "append", "truncate", "if_empty"
IF_NEEDED, NEVER = "if_needed", "never"


class TableWriteError(RuntimeError):
    """A write refused by its policy."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    """Create ``table`` from a declared schema if it does not exist.

    Partition columns must be the last columns of ``schema``.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {fmt}{parts}")


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if extra:
        raise TableWriteError(f"rows have columns the table lacks: {extra}")
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else
                       F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields])


def write_table(df: DataFrame, table: str, write: str = APPEND, create: str = IF_NEEDED,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to catalog table ``table`` under the given policies."""
    spark = df.sparkSession
    if write not in (APPEND, TRUNCATE, IF_EMPTY):
        raise ValueError(f"unknown write policy {write!r}")
    if create not in (IF_NEEDED, NEVER):
        raise ValueError(f"unknown create policy {create!r}")
    exists = table_exists(spark, table)
    if not exists:
        if create == NEVER:
            raise TableWriteError(f"table {table} does not exist and the create policy is never")
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    target = spark.table(table)
    if write == IF_EMPTY and not target.isEmpty():
        raise TableWriteError(f"table {table} is not empty and the write policy is if_empty")
    rows = _aligned(df, target.schema)
    rows.write.insertInto(table, overwrite=(write == TRUNCATE))


def overwrite_partition(df: DataFrame, table: str, partition: dict[str, object]) -> None:
    """Replace one static partition of ``table`` with ``df``'s rows (bound by column name).

    Rewriting the same partition again leaves one copy, which makes it the
    idempotent sink of a keyed micro-batch.
    """
    spark = df.sparkSession
    target = spark.table(table)
    data_cols = [f for f in target.schema.fields if f.name not in partition]
    view = f"_rows_{abs(hash((table, tuple(partition.items())))) % 10**12}"
    df.select(*[F.col(f.name).cast(f.dataType) for f in data_cols]).createOrReplaceTempView(view)
    spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in partition.items())
    cols = ", ".join(f"`{f.name}`" for f in data_cols)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def _sql_literal(value: object) -> str:
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a catalog table's files."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return facts.select("data_type").first()[0].rstrip("/")


def append_once(rows: DataFrame, table: str, key: str) -> None:
    """Append ``rows`` to an existing Parquet table, unless an append of the same ``key`` is in it already.

    The rows are first written whole to a hidden folder of the table; then their files move into the
    table one by one. A call that stops midway is finished by the next one of the same key, with the files
    of the first: no row is lost or repeated, whatever other writers add meanwhile. The emptied folder
    stays as the record of the key. Not for tables that a stream's own file sink writes, whose readers
    follow that sink's log.
    """
    spark = rows.sparkSession
    if not table_exists(spark, table):
        raise TableWriteError(f"table {table} does not exist")
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    root = table_location(spark, table)
    ready = f"{root}/_appends/{key}"
    files.write_whole(_aligned(rows, spark.table(table).schema), ready, parts)
    for name in files.data_files(spark, ready):
        folder, _, file = name.rpartition("/")
        if parts:
            _add_partition(spark, table, folder)
        files.move(spark, f"{ready}/{name}", "/".join(filter(None, [root, folder, f"{key}-{file}"])))
    spark.catalog.refreshTable(table)


def _add_partition(spark: SparkSession, table: str, folder: str) -> None:
    """Register the partition that a folder ``column=value/...`` stands for."""
    if folder:
        pairs = [p.split("=", 1) for p in folder.split("/")]
        spec = ", ".join(f"`{k}` = " + ("null" if v == "__HIVE_DEFAULT_PARTITION__" else _sql_literal(unquote(v))) for k, v in pairs)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})")


def replace_table(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the whole content of an unpartitioned table, created if it is missing.

    The rows are written to a folder of their own, to which the table then switches in one step. Readers see
    the old rows or the new ones, never a part; a query that began before the switch ends on the old files,
    which stay until their owner removes them.
    """
    spark = rows.sparkSession
    exists = table_exists(spark, table)
    if exists:
        rows = _aligned(rows, spark.table(table).schema)
        versions = versions_folder(spark, table)
    else:
        database, _, name = table.rpartition(".")
        database = spark.catalog.getDatabase(database or spark.catalog.currentDatabase())
        versions = f"{database.locationUri.rstrip('/')}/{name}/versions"
    folder = f"{versions}/{uuid.uuid4().hex}"
    files.write_whole(rows, folder)
    if exists:
        switch_table(spark, table, folder)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def versions_folder(spark: SparkSession, table: str) -> str:
    """Where the finished copies of a table lie, between which it switches."""
    home = table_location(spark, table)
    return f"{home.rpartition('/versions/')[0] or home}/versions"


def switch_table(spark: SparkSession, table: str, folder: str) -> None:
    """Make a finished Parquet folder the content of an unpartitioned table, in one step."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
