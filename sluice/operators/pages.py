"""Paged attendance API responses: paging rules, record extraction and flattening.

A captured response page is `(run_id, school_id, page_no, status_code,
body)`. A fetch requests pages 1, 2, ... of each school and stops at an
empty list, after the declared page count (`pageCount` or `totalPages`),
after a bare-list page shorter than the page size, or after an object page
without paging info. A 404 means the school has no rows; 401 answers mark
the school failed. The stop point of each (run, school) is one aggregate,
joined back to its pages, so no school is ever processed as a whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json_values as J
from sluice.functions.times import parse_mdy
from sluice.operators.attendance import LANDING_TYPES

PAGE_SIZE = 50
RECORDS_KEY = "periodAttendanceList"


def page_records(body: Column) -> Column:
    """The records of a page body: its record list, or the body itself when it is a bare list."""
    v = J.parse(body)
    listed = F.try_variant_get(v, f"$.{RECORDS_KEY}", "array<variant>")
    bare = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(listed, bare)


def classify_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per page: its records, whether paging stops after it, and whether it is a bare list."""
    v = J.parse(F.col("body"))
    bare = F.try_variant_get(v, "$", "array<variant>")
    listed = F.try_variant_get(v, f"$.{RECORDS_KEY}", "array<variant>")
    paging = J.field(v, "$.pagingInfo")
    declared = F.coalesce(F.try_variant_get(paging, "$.pageCount", "int"),
                          F.try_variant_get(paging, "$.totalPages", "int"))
    records = F.coalesce(listed, bare)
    n = F.coalesce(F.size(records), F.lit(0))
    ok = F.col("status_code") == 200
    stop = (~ok
            | (n == 0)
            | (declared.isNotNull() & (F.col("page_no") >= declared))
            | (bare.isNotNull() & (n < page_size))
            | (bare.isNull() & (paging.isNull() | J.is_json_null(paging))))
    return pages.select("*", F.when(ok, records).alias("records"), stop.alias("stops"))


def consumed_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages a fetch actually reads under the stop rules, with per-(run, school) outcome.

    Adds `failed` (the school answered with anything but 200 or 404). Such a school consumes all its (retried) pages and
    yields nothing, so that no part of it passes for the whole.
    """
    classified = classify_pages(pages, page_size)
    keys = ["run_id", "school_id"]
    stops = classified.groupBy(*keys).agg(
        F.min(F.when(F.col("stops"), F.col("page_no"))).alias("stop_page"),
        F.bool_or(~F.col("status_code").isin(200, 404)).alias("failed"),
    )
    joined = classified.join(stops, keys)
    consumed = F.col("failed") | F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page"))
    return joined.where(consumed).withColumn("records", F.when(~F.col("failed"), F.col("records")))


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per record of the given pages: run_id, school_id, page_no, record_index, record (VARIANT)."""
    return pages.select("run_id", "school_id", "page_no",
                        F.posexplode("records").alias("record_index", "record"))


def landing_columns(record: Column, school_id: Column) -> list[Column]:
    """The landing table's 45 columns from a nested API record.

    `meetingTime.x` becomes `meetingTime_x`; values are cast to the landing
    types; year, month and day come from the record's own date; schoolId is
    the school the page was fetched for.
    """
    d = parse_mdy(F.try_variant_get(record, "$.date", "string"))
    cols = []
    for name, typ in LANDING_TYPES:
        if name == "schoolId":
            c = school_id.cast("bigint")
        elif name in ("year", "month", "day"):
            c = {"year": F.year, "month": F.month, "day": F.dayofmonth}[name](d)
        elif name.startswith("meetingTime_"):
            c = F.try_variant_get(record, f"$.meetingTime.{name[len('meetingTime_'):]}", typ)
        else:
            c = F.try_variant_get(record, f"$.{name}", typ)
        cols.append(c.cast(typ).alias(name))
    return cols


def flatten_schema(records: DataFrame, col: str = "record") -> list[tuple[str, str, str]]:
    """Leaf paths of nested records: (output name, JSON path, Spark type).

    The merged schema is computed by the `schema_of_variant_agg` aggregate,
    which combines partially on every executor; only the schema text (one
    row) reaches the driver. Objects flatten to parent_child names; arrays
    stay JSON text; keys with conflicting types are read as text.
    """
    text = records.agg(F.schema_of_variant_agg(F.col(col)).alias("s")).first()["s"]
    if not text:
        return []
    from pyspark.sql.types import _parse_datatype_string
    dtype = _parse_datatype_string(text.replace("OBJECT<", "STRUCT<"))
    out: list[tuple[str, str, str]] = []

    def walk(t, name, path):
        from pyspark.sql.types import ArrayType, BooleanType, DecimalType, DoubleType, FloatType, \
            IntegerType, LongType, StringType, StructType
        if isinstance(t, StructType) and (t.fields or not name):
            for f in t.fields:
                walk(f.dataType, f"{name}_{f.name}" if name else f.name, path + _step(f.name))
        elif isinstance(t, (LongType, IntegerType)) or (isinstance(t, DecimalType) and t.scale == 0):
            big = isinstance(t, DecimalType) and t.precision > 18
            out.append((name, path, "decimal(38,0)" if big else "bigint"))
        elif isinstance(t, (DoubleType, FloatType, DecimalType)):
            out.append((name, path, "double"))
        elif isinstance(t, BooleanType):
            out.append((name, path, "boolean"))
        elif isinstance(t, (StringType, ArrayType)):
            out.append((name, path, "string"))
        else:
            out.append((name, path, "string"))

    walk(dtype, "", "$")
    return out


def _step(key: str) -> str:
    """One step of a JSON path; only dots and brackets in a key need quotes."""
    if not {".", "["} & set(key):
        return f".{key}"
    return f'["{key}"]' if "'" in key else f"['{key}']"


def flatten_records(records: DataFrame, leaves: list[tuple[str, str, str]], col: str = "record") -> DataFrame:
    """Flatten each record by the given leaf paths; absent keys and JSON null give null."""
    cols = []
    for name, path, typ in leaves:
        value = F.try_variant_get(F.col(col), path, "variant")
        if typ == "string":
            c = F.when(J.is_array(value) | J.is_object(value), F.to_json(value)) \
                .otherwise(F.try_variant_get(value, "$", "string"))
        else:
            c = F.try_variant_get(value, "$", typ)
        cols.append(c.alias(name))
    return records.select(*cols)
