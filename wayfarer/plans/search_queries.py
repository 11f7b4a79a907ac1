"""Queries over the search table: distinct counts, projections, SQL and row functions.

Each query takes a session and the folder holding the tables. The SQL
constants beside them state the same results for DuckDB over the tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import schemas
from wayfarer.functions import json as jf
from wayfarer.functions.dates import search_time
from wayfarer.functions.strings import append_suffix
from wayfarer.operators import distinct
from wayfarer.operators.profile import profile_columns
from wayfarer.operators.sessions import split_sessions
from wayfarer.sources.tables import read_table


def search_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log")


# --- distinct counts ---------------------------------------------------------

def count_distinct_exact(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hotels over all searches, under SQL null handling and with null as a value."""
    return distinct.count_distinct_both(search_log(spark, root), "hotel_id")


COUNT_DISTINCT_EXACT_SQL = """
SELECT count(DISTINCT hotel_id) AS unique_count,
       count(DISTINCT hotel_id) + max(CASE WHEN hotel_id IS NULL THEN 1 ELSE 0 END) AS unique_count_nulls
FROM search_log
"""


def distinct_hotels_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hotels shown per destination; null destination is one group."""
    return distinct.count_distinct_by(search_log(spark, root), "srch_destination_id", "hotel_id")


DISTINCT_HOTELS_BY_DESTINATION_SQL = """
SELECT srch_destination_id, count(DISTINCT hotel_id) AS unique_count
FROM search_log GROUP BY srch_destination_id
"""


def approx_distinct_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of the distinct hotels over all searches."""
    return distinct.approx_distinct(search_log(spark, root), "hotel_id")


def sql_udaf_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hotels through an aggregate registered by name and called from SQL."""
    name = distinct.register_count_distinct(spark, "CountDistinct")
    return run_sql(spark, search_log(spark, root), f"SELECT {name}(hotel_id) AS unique_count FROM input")


SQL_UDAF_DISTINCT_SQL = "SELECT count(DISTINCT hotel_id) AS unique_count FROM search_log"


#: The user whose automated searches the share report watches.
CRAWLER = 7


def hotel_search_share(spark: SparkSession, root: str, user_id: int = CRAWLER) -> DataFrame:
    """Per destination, the share of searches and of distinct hotels that one user accounts for."""
    return distinct.user_share(search_log(spark, root), user_id).withColumnRenamed("item_share", "hotel_share")


HOTEL_SEARCH_SHARE_SQL = """
SELECT srch_destination_id,
       count(DISTINCT id) FILTER (user_id = 7) / count(DISTINCT id) AS search_share,
       count(DISTINCT hotel_id) FILTER (user_id = 7) / nullif(count(DISTINCT hotel_id), 0) AS hotel_share
FROM search_log GROUP BY srch_destination_id
"""


# --- sessions and profile --------------------------------------------------------

def search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's searches, split where the user pauses for more than half an hour; copies count once."""
    rows = search_log(spark, root).select("id", "user_id", search_time(F.col("date_time")).alias("time"), "srch_destination_id")
    return split_sessions(rows.dropDuplicates(["id"]))


SEARCH_SESSIONS_SQL = r"""
WITH searches AS (
  SELECT id, any_value(user_id) AS user_id, any_value(srch_destination_id) AS destination, any_value(
    CASE WHEN regexp_full_match(date_time, '\s*\d{4}(-\d\d-\d\d |/\d\d/\d\d )\d\d:\d\d:\d\d\s*|\s*\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\s*')
         THEN try_strptime(regexp_replace(date_time, '\D', '', 'g'), '%Y%m%d%H%M%S') END) AS t
  FROM search_log GROUP BY id
), marked AS (
  SELECT *, coalesce(epoch(t) - epoch(lag(t) OVER w) > 1800, true) AS starts
  FROM searches WHERE user_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t, id)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS searches, count(DISTINCT destination) AS destinations
FROM numbered GROUP BY user_id, session
"""


def search_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values, the most frequent value's share and the range of every column."""
    return profile_columns(search_log(spark, root))


SEARCH_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, (SELECT count(*) FILTER ({n} IS NULL) FROM search_log) AS null_rows, count({n}) AS distinct_values, "
    f"max(c) FILTER ({n} IS NOT NULL) / sum(c) FILTER ({n} IS NOT NULL) AS top_share, "
    + ("NULL, NULL" if isinstance(t, T.StringType) else f"min({n})::DOUBLE, max({n})::DOUBLE")
    + f" FROM (SELECT {n}, count(*) AS c FROM search_log GROUP BY {n})"
    for n, t in schemas.SEARCH_FIELDS
)


# --- SQL over incoming rows ----------------------------------------------------

def run_sql(spark: SparkSession, rows: DataFrame, sql: str, name: str = "input") -> DataFrame:
    """Run a caller's SQL text with ``rows`` bound as the relation ``name``."""
    rows.createOrReplaceTempView(name)
    return spark.sql(sql)


DESTINATION_SEARCHES = (
    "SELECT srch_destination_id, count(*) AS searches FROM input GROUP BY srch_destination_id"
)


def sql_transform(spark: SparkSession, root: str) -> DataFrame:
    """Searches per destination, written as SQL over the search rows bound as ``input``."""
    return run_sql(spark, search_log(spark, root), DESTINATION_SEARCHES)


SQL_TRANSFORM_SQL = (
    "SELECT srch_destination_id, count(*) AS searches FROM search_log GROUP BY srch_destination_id"
)


# --- projections, limits, schema fitting ---------------------------------------

def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The lookup columns of the search records, by name."""
    return search_log(spark, root).select("id", *schemas.LOCATION_COLUMNS)


PROJECT_COLUMNS_SQL = (
    "SELECT id, user_location_country, user_location_region, user_location_city FROM search_log"
)


def limit_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order_by``.

    Unordered, each task stops after ``n`` rows; ordered, each task keeps its
    own top ``n`` and only those are merged.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def limit_search_rows(spark: SparkSession, root: str) -> DataFrame:
    """Five search rows, unordered."""
    return limit_rows(search_log(spark, root), 5)


def exact_cast(name: str, source: T.DataType, target: T.DataType) -> Column:
    """Column ``name`` as ``target``; a value that has no exact counterpart there fails the job in any session."""
    value = F.col(name)
    if source == target or (source, target) == (T.IntegerType(), T.LongType()):
        return value.cast(target).alias(name)
    found = value.try_cast(target)
    exact = found.isNotNull()
    if isinstance(source, T.NumericType) and isinstance(target, T.NumericType):
        exact = exact & (found == value)
    message = F.concat(F.lit(f"{name} is no exact {target.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | exact, found).otherwise(F.raise_error(message).cast(target)).alias(name)


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Rows cast to ``target`` by column name, in target order; inexact values are errors."""
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks target columns {missing}")
    return df.select(*[exact_cast(f.name, df.schema[f.name].dataType, f.dataType) for f in target.fields])


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Search rows fitted to the landing table's declared 20 columns (ints widened)."""
    target = schemas.declared_schema(read_table(spark, root, "export_columns"), "kcbq_topic")
    target = T.StructType([f for f in target.fields if f.name != "excess"])
    return conform(search_log(spark, root), target)


CONFORM_SCHEMA_SQL = "SELECT " + ", ".join(
    f"CAST({n} AS BIGINT) AS {n}" if isinstance(t, T.IntegerType) else n for n, t in schemas.SEARCH_FIELDS
) + " FROM search_log"


# --- row functions -----------------------------------------------------------------

def string_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Every search time with a percent sign appended."""
    return search_log(spark, root).select(append_suffix(F.col("date_time")).alias("value"))


STRING_SUFFIX_SQL = "SELECT date_time || '%' AS value FROM search_log"


def rows_to_json(df: DataFrame, key: str = "id", drop_key: bool = False) -> DataFrame:
    """``key`` and a JSON object of the row in column order, nulls kept."""
    columns = [c for c in df.columns if not (drop_key and c == key)]
    return df.select(F.col(key), jf.to_json_object(columns).alias("json"))


def search_rows_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each search record as JSON object text."""
    return rows_to_json(search_log(spark, root))


def map_rows(df: DataFrame, fn: Callable[[DataFrame], DataFrame] | Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | None = None) -> DataFrame:
    """Apply a caller's one-in, one-out function to every row.

    A function of a DataFrame (built from column expressions) runs inside the
    JVM plan; pass ``schema`` to run a pandas function over Arrow batches with
    ``mapInPandas`` instead. Either way each row maps to one row.
    """
    if schema is None:
        return df.transform(fn)

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("a row function must return one row per input row")
            yield out

    return df.mapInPandas(batches, schema)


def canonical_time(text: Column) -> Column:
    """A search time in any of its stored spellings as 'yyyy-MM-dd HH:mm:ss'.

    Accepts ISO text with 'T' and 'Z', slashes as date separators and trailing
    blanks; anything else gives null.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.trim(text), "Z$", ""), "T", " ")
    cleaned = F.regexp_replace(cleaned, "/", "-")
    parsed = F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.date_format(parsed, "yyyy-MM-dd HH:mm:ss")


def normalize_search(df: DataFrame) -> DataFrame:
    """Row function: canonical search time, and the stay length in nights (null if impossible)."""
    ci, co = F.try_to_date(F.col("srch_ci")), F.try_to_date(F.col("srch_co"))
    nights = F.when(co >= ci, F.datediff(co, ci))
    return df.select("id", canonical_time(F.col("date_time")).alias("date_time"), nights.alias("nights"))


def row_map(spark: SparkSession, root: str) -> DataFrame:
    """Each search record mapped by a one-in, one-out row function."""
    return map_rows(search_log(spark, root), normalize_search)
