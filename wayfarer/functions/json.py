"""Column functions over schemaless JSON text.

Messages arrive as JSON text with no envelope. These helpers parse them once
into Spark's variant type and read typed fields out of it, all as JVM-side
column expressions, so they run inside whole-stage code generation and serve
batch and streaming plans alike.

Objects that are edited (merged, given defaults) are held as
``map<string, variant>``: that keeps top-level key order and JSON value types.
Nested objects pass through as variants, which keep their values but list
their keys sorted, and ``2.0`` may be written back as ``2``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBJECT_MAP = "map<string,variant>"

# Integer-valued numbers are read through this decimal: 20 integer digits
# cover every bigint, and 18 fraction digits keep the fraction for truncation.
_EXACT_NUMBER = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Spark's setting under which the last value of a repeated key stands, rather than an error.
_LAST_KEY_STANDS = "spark.sql.variant.allowDuplicateKeys"
_SEAL = "_seal"


def strict_object(text: Column | str, kind: str) -> Column:
    """A JSON object text as the DDL type ``kind``; null unless the text is one valid JSON object.

    ``kind`` is ``variant``, ``map<string,variant>`` or a struct of fields to pick out. Of a key that repeats,
    at the top or deeper, the last value stands, as in most JSON readers; a map still lists both.

    Parsers stop at the end of the first value. The text is therefore parsed as the first of two elements of an
    array, the second of which holds the text's own hash: nothing but one whole value leaves both in their places.
    """
    text = _col(text)
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set(_LAST_KEY_STANDS, "true")
    sealed = kind.replace("struct<", f"struct<`{_SEAL}`: bigint, ", 1)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    parsed = F.from_json(wrapped, f"array<{sealed}>", _STRICT)
    # over an array of one element, so that the text is parsed once for all that uses it
    return F.get(F.transform(F.array(parsed), lambda p: _first_if_whole(p, text, kind)), F.lit(0))


def _first_if_whole(parsed: Column, text: Column, kind: str) -> Column:
    """The first of the two parsed elements, null unless the second is the text's seal."""
    last = F.get(parsed, F.lit(1))
    if kind == "variant":
        whole = text.rlike(r"^\s*\{") & (F.try_variant_get(last, f"$.{_SEAL}", "bigint") == F.xxhash64(text))
    elif kind == OBJECT_MAP:
        whole = F.try_variant_get(F.element_at(last, _SEAL), "$", "bigint") == F.xxhash64(text)
    else:
        whole = last[_SEAL] == F.xxhash64(text)
    return F.when((F.size(parsed) == 2) & whole, F.get(parsed, F.lit(0)))


def parse_object(text: Column | str) -> Column:
    """The variant of a JSON object text; null if the text is not one valid JSON object.

    Invalid JSON (a cut-off body, text after the object, single quotes, NaN), arrays and scalars give null.
    """
    return strict_object(text, "variant")


def kind(value: Column) -> Column:
    """The JSON kind of a variant value: its type name, 'VOID' for JSON null, null if missing."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    """True for a missing field or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    return _is_number_kind(kind(value))




def exact_number(value: Column) -> Column:
    """A JSON number as decimal(38,18); null if it is not a number or out of that range."""
    return F.when(is_number(value), F.try_variant_get(value, "$", _EXACT_NUMBER))


def to_json_object(columns: list[str]) -> Column:
    """JSON object text of the named columns in the given order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def object_map(text: Column | str) -> Column:
    """A JSON object text as ``map<string, variant>`` in key order; null if not a valid object.

    A key that repeats keeps its first place and its last value.
    """
    def last_values(obj: Column) -> Column:
        keys = F.array_distinct(F.map_keys(obj))
        entries = F.map_entries(obj)
        once = F.map_from_entries(F.transform(keys, lambda k: F.struct(
            k.alias("key"), F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias("value"))))
        return F.when(F.size(keys) < F.size(F.map_keys(obj)), once).otherwise(obj)

    return F.get(F.transform(F.array(strict_object(text, OBJECT_MAP)), last_values), F.lit(0))


def columns_map(columns: list[str]) -> Column:
    """The named columns as ``map<string, variant>``, SQL nulls becoming JSON nulls."""
    parts = []
    for c in columns:
        parts += [F.lit(c), F.coalesce(F.col(c).cast("variant"), F.parse_json(F.lit("null")))]
    return F.create_map(*parts)


def merge_maps(left: Column, right: Column) -> Column:
    """Shallow merge: left keys in order, then right keys not on the left.

    A shared key takes the right value, even a JSON null.
    """
    kept = F.transform(
        F.map_keys(left),
        lambda k: F.struct(
            k.alias("key"),
            F.when(F.map_contains_key(right, k), F.element_at(right, k))
            .otherwise(F.element_at(left, k))
            .alias("value"),
        ),
    )
    added = F.transform(
        F.filter(F.map_entries(right), lambda e: ~F.map_contains_key(left, e["key"])),
        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")),
    )
    return F.map_from_entries(F.concat(kept, added))


def fill_default(obj: Column, key: str, default: Column) -> Column:
    """Set ``key`` to ``default`` where it is missing or a JSON null; other values stay.

    An existing null keeps its position; a missing key is added last.
    """
    present = F.map_contains_key(obj, key)
    current = F.element_at(obj, key)
    replaced = F.transform_values(
        obj, lambda k, v: F.when((k == F.lit(key)) & is_json_null(v), default).otherwise(v)
    )
    added = F.map_concat(obj, F.create_map(F.lit(key), default))
    return F.when(~present, added).when(is_json_null(current), replaced).otherwise(obj)


def map_to_json(obj: Column) -> Column:
    """JSON text of a ``map<string, variant>`` object, keys in map order."""
    return F.to_json(obj)


# --- whole-record typing, in narrow projection steps -------------------------------

def parse_fields(df: DataFrame, text: str, names: list[str], out: str = "_fields") -> DataFrame:
    """Add ``out``, a struct holding each named top-level field as a variant, and ``is_object``.

    The text is parsed once; fields outside ``names`` are skipped, not built.
    ``is_object`` is true when the text is one valid JSON object.
    """
    fields = ", ".join(f"`{n}`: variant" for n in names)
    staged = df.select("*", strict_object(text, f"struct<{fields}>").alias(out))
    return fence(staged, F.col(out).isNotNull().alias("is_object"))


_NUMBER_NAMES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number_kind(kind_col: Column) -> Column:
    return F.coalesce(kind_col.isin(*_NUMBER_NAMES) | kind_col.startswith("DECIMAL"), F.lit(False))


def _typed(kind_col: Column, value: Column, data_type: T.DataType, truncate: bool) -> Column:
    number = _is_number_kind(kind_col)
    plain_int = kind_col == "BIGINT"
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        num = F.when(number, F.try_variant_get(value, "$", _EXACT_NUMBER))
        if truncate:  # from the number's text: a cast to a shorter decimal would round a long fraction up
            digits = F.regexp_extract(F.try_variant_get(value, "$", "string"), r"^(-?\d+)\.\d+$", 1)
            other = F.coalesce(F.when(number, F.nullif(digits, F.lit("")).try_cast(T.LongType())), num.try_cast(T.LongType()))
        else:
            other = F.when(num == F.floor(num), num.try_cast(T.LongType()))
        typed = F.when(plain_int, F.try_variant_get(value, "$", "bigint")).otherwise(other)
        return typed.try_cast(data_type) if isinstance(data_type, T.IntegerType) else typed
    if isinstance(data_type, T.DoubleType):
        return F.when(number, F.try_variant_get(value, "$", "double"))
    if isinstance(data_type, T.StringType):
        return F.when(kind_col == "STRING", F.try_variant_get(value, "$", "string"))
    raise TypeError(f"unsupported column type {data_type}")


def typed_record(df: DataFrame, text: str, schema: T.StructType, truncate: Iterable[str] = ("id",),
                 out: str = "record") -> DataFrame:
    """Type the JSON object in ``text`` as ``schema``: adds ``is_object``, ``out`` and ``fits``.

    ``fits`` is true when the text is a JSON object and each schema field is
    missing, null or of its column's kind (integral numbers for integer
    columns, except fields in ``truncate``, which take any number and keep its
    integer part; any number for doubles; strings for strings). Keys outside
    the schema are ignored. When ``id`` is in the schema, ``id_error`` tells
    'no_id' or 'bad_id' for an object without a usable id.

    The work is split into narrow projections (parse, kinds, values, checks)
    so each generated code block stays small.
    """
    truncate = set(truncate)
    names = schema.fieldNames()
    staged = parse_fields(df, text, names)
    staged = staged.select(
        "*", *[F.schema_of_variant(F.col(f"_fields.{n}")).alias(f"_k_{n}") for n in names]
    )
    staged = staged.select(
        "*", *[_typed(F.col(f"_k_{f.name}"), F.col(f"_fields.{f.name}"), f.dataType, f.name in truncate)
               .alias(f"_t_{f.name}") for f in schema.fields]
    )
    oks = [(F.col(f"_k_{n}").isNull() | (F.col(f"_k_{n}") == "VOID") | F.col(f"_t_{n}").isNotNull()) for n in names]
    fits = F.col("is_object")
    for ok in oks:
        fits = fits & ok
    cols = [
        F.struct(*[F.col(f"_t_{n}").alias(n) for n in names]).alias(out),
        F.coalesce(fits, F.lit(False)).alias("fits"),
    ]
    if "id" in names:
        cols.append(
            F.when(F.col("is_object") & (F.col("_k_id").isNull() | (F.col("_k_id") == "VOID")), F.lit("no_id"))
            .when(F.col("is_object") & F.col("_t_id").isNull(), F.lit("bad_id"))
            .alias("id_error")
        )
    helpers = {"_fields", *[f"_k_{n}" for n in names], *[f"_t_{n}" for n in names]}
    kept = [c for c in staged.columns if c not in helpers]
    return fence(staged, *cols, keep=kept)


def fence(df: DataFrame, *extra: Column, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default all) and ``extra`` of ``df``, behind a one-row-per-row generator.

    The optimizer substitutes a column's defining expression wherever a filter
    above refers to it; for the typed JSON columns that would copy the parse
    and the kind checks into every predicate. A filter cannot be pushed below a
    generator's output, so each row is parsed and typed once.
    """
    names = df.columns if keep is None else keep
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in names], *extra))))
