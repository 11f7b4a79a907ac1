"""Declared schemas of the hotel-search record and the tables built around it.

The search record has 20 nullable columns. It is stored as Avro (every field a
``[type, "null"]`` union), as a database table and, after enrichment, as an
analytic table in which every integer column is widened to bigint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The search record: column name and Spark type, in declared order.
SEARCH_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("date_time", T.StringType()),
    ("site_name", T.IntegerType()),
    ("posa_continent", T.IntegerType()),
    ("user_location_country", T.IntegerType()),
    ("user_location_region", T.IntegerType()),
    ("user_location_city", T.IntegerType()),
    ("orig_destination_distance", T.DoubleType()),
    ("user_id", T.IntegerType()),
    ("is_mobile", T.IntegerType()),
    ("is_package", T.IntegerType()),
    ("channel", T.IntegerType()),
    ("srch_ci", T.StringType()),
    ("srch_co", T.StringType()),
    ("srch_adults_cnt", T.IntegerType()),
    ("srch_children_cnt", T.IntegerType()),
    ("srch_rm_cnt", T.IntegerType()),
    ("srch_destination_id", T.IntegerType()),
    ("srch_destination_type_id", T.IntegerType()),
    ("hotel_id", T.LongType()),
]

SEARCH_COLUMNS: list[str] = [name for name, _ in SEARCH_FIELDS]

SEARCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SEARCH_FIELDS])

# The three columns the stream enrichment looks up by search id.
LOCATION_COLUMNS: list[str] = ["user_location_country", "user_location_region", "user_location_city"]

# The search record as it travels on the message stream: without its location.
MESSAGE_COLUMNS: list[str] = [c for c in SEARCH_COLUMNS if c not in LOCATION_COLUMNS]

_AVRO_TYPES = {
    T.LongType(): "long",
    T.IntegerType(): "int",
    T.DoubleType(): "double",
    T.StringType(): "string",
}


def widen_ints(schema: T.StructType) -> T.StructType:
    """The schema with every int column widened to bigint, names and order kept."""
    return T.StructType(
        [
            T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType, True)
            for f in schema.fields
        ]
    )


ENRICHED_SCHEMA = widen_ints(SEARCH_SCHEMA)


def avro_schema_json(schema: T.StructType, name: str = "SearchRecord", field_props: dict | None = None) -> str:
    """Avro record schema text for a flat Spark schema, every field a ``[T, "null"]`` union.

    ``field_props`` maps a field name to extra properties written on that field,
    such as ``{"sqlType": "93"}``.
    """
    field_props = field_props or {}
    fields = []
    for f in schema.fields:
        entry = {"name": f.name, "type": [_AVRO_TYPES[f.dataType], "null"]}
        entry.update(field_props.get(f.name, {}))
        fields.append(entry)
    return json.dumps({"type": "record", "name": name, "fields": fields})


SEARCH_AVRO_SCHEMA = avro_schema_json(SEARCH_SCHEMA)

# JDBC type codes used by the column catalog (java.sql.Types).
JDBC_TYPES: dict[int, T.DataType] = {
    -5: T.LongType(),
    4: T.IntegerType(),
    8: T.DoubleType(),
    12: T.StringType(),
    91: T.LongType(),
    93: T.LongType(),
}

# Codes that tag an epoch-millis column as a SQL DATE or TIMESTAMP.
DATE_SQL_TYPES = (91, 93)


def declared_columns(columns: DataFrame, table: str) -> list[tuple[str, int, str]]:
    """(column, sql_type, type_name) of one table in a column catalog, in ordinal order.

    The catalog is table metadata: a few rows per table, so it is collected.
    """
    rows = (
        columns.where(F.col("table_name") == table)
        .select("column_name", "ordinal", "sql_type", "type_name")
        .dropDuplicates(["column_name"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no columns declared for table {table!r}")
    return [(r["column_name"], int(r["sql_type"]), r["type_name"]) for r in rows]


def declared_schema(columns: DataFrame, table: str) -> T.StructType:
    """The Spark schema a column catalog declares for one table, all columns nullable."""
    fields = []
    for name, code, type_name in declared_columns(columns, table):
        if code not in JDBC_TYPES:
            raise ValueError(f"column {table}.{name} has unsupported type {code} ({type_name})")
        fields.append(T.StructField(name, JDBC_TYPES[code], True))
    return T.StructType(fields)


def date_tags(columns: DataFrame, table: str) -> dict[str, int]:
    """Columns of one table tagged DATE (91) or TIMESTAMP (93), with their tag."""
    return {name: code for name, code, _ in declared_columns(columns, table) if code in DATE_SQL_TYPES}
