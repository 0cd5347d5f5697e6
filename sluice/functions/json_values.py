"""Column expressions over JSON text parsed into Spark's VARIANT type.

VARIANT keeps what plain JSON functions lose: whether a value is an object
or a string holding one, the number 0.1 versus the text "0.1", a key present
with null versus an absent key, and integers beyond 2^53 exactly. All
functions here are JVM built-ins, so they stay inside whole-stage codegen
and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """JSON text to VARIANT; text that is not exactly one JSON value gives null.

    The VARIANT parser stops after the first value and ignores what follows
    (`{"a":1}\n{"b":2}` would pass), so the text is parsed as the first element
    of a list whose second is a mark made from the text: only if the mark comes
    right after it was the text one whole value. Of a repeated key, the last value counts.
    """
    mark = F.concat(F.lit("k"), F.hex(F.xxhash64(text)))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    # the lambda binds the parsed list, so it is parsed once
    return F.get(F.transform(F.array(both), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == mark, F.try_variant_get(v, "$[0]", "variant"))), 0)


def field(v: Column, path: str) -> Column:
    """The value at a JSON path as VARIANT: SQL null when absent, VARIANT null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type of a value: object, array, string, integer, float, boolean or null.

    Integers are whole numbers written without fraction or exponent. The parser keeps
    1.0 as DECIMAL(1, 0) and also integers too big for a long, so a whole decimal is an
    integer only if no long holds it. SQL null (absent) stays null.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(s.rlike(r"^DECIMAL\(\d+,0\)$") & F.try_variant_get(v, "$", "bigint").isNull(), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "float")
        .otherwise(F.lower(s))
    )


def is_object(v: Column) -> Column:
    """True when the value is a JSON object (absent or invalid is false).

    Casting to a one-field struct succeeds only for objects and reads a
    single key, so this is far cheaper than computing the value's schema.
    """
    return F.try_variant_get(v, "$", "struct<`\u0001`:int>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_present(v: Column) -> Column:
    """The key exists, whatever its value (JSON null included)."""
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def object_keys(v: Column) -> Column:
    """Top-level key names of an object (sorted by the VARIANT encoding); null when not an object."""
    return F.when(is_object(v), F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))


def as_text(v: Column) -> Column:
    """A scalar as text (strings unquoted); objects and arrays as compact JSON; JSON null as null."""
    return F.try_variant_get(v, "$", "string")


def text_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def unwrap(v: Column, key: str = "payload") -> Column:
    """The inner `payload` object when there is one, else the record itself."""
    inner = field(v, f"$.{key}")
    return F.when(is_object(inner), inner).otherwise(v)
