"""Period attendance: typing landed rows, loading new ids, merges, history and quality reports.

The landing table holds one row per student, meeting time and day as the
fetcher flattened it (camelCase, dates as `MM-DD-YYYY` text, partitioned by
the record's own year/month/day). The typed table has 25 columns and one row
per id. Choosing one row per id is a hash aggregation of `min(struct(order,
row))`, which combines on the map side, so repeated ids never gather in one
task; loading only new ids is a left anti join on `id`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import parse_iso_utc, parse_mdy, utc

# Typed attendance table: (column, landing source column).
TYPED_MAPPING = [
    ("id", "id"),
    ("student_id", "studentId"),
    ("meeting_time_id", "meetingTimeId"),
    ("section_id", "meetingTime_sectionId"),
    ("attendance_date", "date"),
    ("room_number", "meetingTime_roomNumber"),
    ("period_from", "meetingTime_periodFrom"),
    ("period_to", "meetingTime_periodTo"),
    ("start_time", "meetingTime_startTime"),
    ("end_time", "meetingTime_endTime"),
    ("attendance_reason", "attendanceReason"),
    ("modality", "modality"),
    ("attendance_status", "attendanceStatus"),
    ("excused_status", "excusedStatus"),
    ("is_early_dismissal", "isEarlyDismissal"),
    ("minutes_late", "minutesLate"),
    ("minutes_early", "minutesEarly"),
    ("minutes_missed", "minutesMissed"),
    ("actual_minutes", "actualMinutes"),
    ("potential_minutes", "potentialMinutes"),
    ("year", "year"),
    ("month", "month"),
    ("day", "day"),
    ("created_on", "createdOn"),
    ("modified_on", "modifiedOn"),
]
TYPED_COLUMNS = [c for c, _ in TYPED_MAPPING]

TYPED_TYPES = {
    "id": "bigint", "student_id": "bigint", "meeting_time_id": "bigint", "section_id": "bigint",
    "attendance_date": "date", "is_early_dismissal": "boolean",
    "minutes_late": "int", "minutes_early": "int", "minutes_missed": "int", "actual_minutes": "int",
    "potential_minutes": "int", "year": "int", "month": "int", "day": "int",
    "created_on": "timestamp", "modified_on": "timestamp",
}

# Landing table columns and types (the fetcher's flattened camelCase record plus partitions).
LANDING_TYPES = [
    ("id", "bigint"), ("studentId", "bigint"), ("meetingTimeId", "bigint"), ("attendanceReasonId", "bigint"),
    ("earlyDismissalAttendanceReasonId", "bigint"), ("createdBy", "bigint"), ("modifiedBy", "bigint"),
    ("minutesLate", "int"), ("minutesEarly", "int"), ("minutesMissed", "int"), ("actualMinutes", "int"),
    ("potentialMinutes", "int"), ("isEarlyDismissal", "boolean"), ("isLocked", "boolean"), ("verified", "boolean"),
    ("date", "string"), ("createdOn", "string"), ("modifiedOn", "string"), ("attendanceReason", "string"),
    ("modality", "string"), ("attendanceStatus", "string"), ("excusedStatus", "string"), ("tardyTime", "string"),
    ("dismissedTime", "string"), ("comment", "string"), ("meetingTime_id", "bigint"),
    ("meetingTime_sectionId", "bigint"), ("meetingTime_roomId", "bigint"), ("meetingTime_roomNumber", "string"),
    ("meetingTime_semesterNumbers", "string"), ("meetingTime_bellScheduleDay", "string"),
    ("meetingTime_periodFrom", "string"), ("meetingTime_periodTo", "string"), ("meetingTime_startTime", "string"),
    ("meetingTime_endTime", "string"), ("meetingTime_cycle", "string"), ("meetingTime_teacher", "string"),
    ("meetingTime_teachers", "string"), ("meetingTime_markingPeriods", "string"),
    ("meetingTime_semesterPattern", "string"), ("meetingTime_friendlyName", "string"),
    ("year", "int"), ("month", "int"), ("day", "int"), ("schoolId", "bigint"),
]

# Attendance status codes counted as absences (compared trimmed and case-insensitively).
ABSENCE_CODES = ("A", "Absent")


def type_attendance(landing: DataFrame) -> DataFrame:
    """Select and rename the 25 typed columns; parse the day and the two timestamps.

    Text is kept as landed. A date that does not parse gives null.
    """
    cols = []
    for target, source in TYPED_MAPPING:
        c = F.col(source)
        if target == "attendance_date":
            c = parse_mdy(c)
        elif target in ("created_on", "modified_on"):
            c = parse_iso_utc(c)
        elif target in TYPED_TYPES:
            c = c.cast(TYPED_TYPES[target])
        cols.append(c.alias(target))
    return landing.select(*cols)


def _pick(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """One row per key: the row smallest in `order` (all columns ride along in the struct)."""
    named = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*named, *[F.col(c) for c in cols if c not in keys])).alias("_k"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_k.{k}").alias(k) for k in cols])


def one_per_id(typed: DataFrame) -> DataFrame:
    """Per id: earliest attendance date (nulls last), then latest modification (nulls last)."""
    d, m = F.col("attendance_date"), F.col("modified_on")
    order = [d.isNull(), d, m.isNull(), -F.unix_micros(m)]
    return _pick(typed, ["id"], order, TYPED_COLUMNS)


def latest_per_id(typed: DataFrame, extra_order: list[Column] | None = None) -> DataFrame:
    """Per id: latest modification (nulls last), then `extra_order`."""
    m = F.col("modified_on")
    order = [m.isNull(), -F.unix_micros(m)] + (extra_order or [])
    return _pick(typed, ["id"], order, TYPED_COLUMNS)


def insert_new_ids(source: DataFrame, target_ids: DataFrame | None) -> DataFrame:
    """Rows of `source` whose id is not yet in the target (a left anti join on id)."""
    if target_ids is None:
        return source
    return source.join(target_ids.select("id"), "id", "left_anti")


def earliest_partition_rows(typed: DataFrame) -> DataFrame:
    """What loading partitions one at a time in date order yields, computed in one job.

    Each id keeps the row of its earliest partition and, within it, the
    latest modification (nulls last); later partitions never replace it.
    """
    m = F.col("modified_on")
    order = [F.col("year"), F.col("month"), F.col("day"), m.isNull(), -F.unix_micros(m)]
    return _pick(typed, ["id"], order, TYPED_COLUMNS)


def newest_per_id(typed: DataFrame) -> DataFrame:
    """Per id: latest modification, then greatest status, date and partition (nulls lowest), then the greatest other values."""
    first = ["modified_on", "attendance_status", "attendance_date", "year", "month", "day"]
    rest = [c for c in TYPED_COLUMNS if c not in ("id", *first)]
    # dealt out by id first: the aggregation sorts its input, which would be all rows of a large file split
    return typed.repartition("id").groupBy("id").agg(F.max(F.struct(*first, *rest)).alias("r")).select("id", "r.*").select(*TYPED_COLUMNS)


def upsert_newer(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge one-row-per-id `source` into `target`: insert new ids, replace only strictly newer rows.

    Returns the merged rows with `action` = 'inserted', 'replaced' or 'kept'.
    A full outer join on id; equal or null source times keep the target row.
    """
    t = target.select(F.col("id"), F.struct(*[F.col(c) for c in TYPED_COLUMNS]).alias("t"))
    s = source.select(F.col("id"), F.struct(*[F.col(c) for c in TYPED_COLUMNS]).alias("s"))
    j = t.join(s, "id", "full_outer")
    newer = F.coalesce(F.col("s.modified_on") > F.col("t.modified_on"), F.lit(False))
    action = (F.when(F.col("t").isNull(), "inserted")
              .when(F.col("s").isNotNull() & newer, "replaced")
              .otherwise("kept"))
    chosen = F.when(action == "kept", F.col("t")).otherwise(F.col("s"))
    return j.select(chosen.alias("r"), action.alias("action")).select("r.*", "action")


def versions(typed: DataFrame) -> DataFrame:
    """Distinct versions: one per (id, modified_on), the largest status text (nulls last) winning.

    Adds version (1-based by modification time) and valid_from / valid_to /
    is_current. The window runs per id; an id has a handful of versions.
    """
    rows = typed.where(F.col("id").isNotNull() & F.col("modified_on").isNotNull())
    status = F.col("attendance_status")
    picked = (rows.groupBy("id", "modified_on")
              .agg(F.max_by(F.struct(*[F.col(c) for c in TYPED_COLUMNS if c not in ("id", "modified_on")]),
                            F.struct(status.isNotNull(), status, F.col("attendance_date").isNotNull(),
                                     F.col("attendance_date"))).alias("r"))
              .select("id", "modified_on", "r.*"))
    w = Window.partitionBy("id").orderBy("modified_on")
    return picked.select(
        "*",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("modified_on").alias("valid_from"),
        F.lead("modified_on").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def as_of(version_rows: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """The version of each id valid at the instant (valid_from <= t < valid_to, open end)."""
    t = utc(instant)
    return version_rows.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def between(version_rows: DataFrame, start: str | dt.datetime, end: str | dt.datetime, id: int | None = None) -> DataFrame:
    """Versions valid at any instant from `start` to `end`, both included; of one id if it is given."""
    rows = version_rows if id is None else version_rows.where(F.col("id") == id)
    return rows.where((F.col("valid_from") <= utc(end)) & (F.col("valid_to").isNull() | (F.col("valid_to") > utc(start))))


def one_landed_row_per_id(landing: DataFrame) -> DataFrame:
    """id, school_id, student_id, attendance_date and is_absent of one landing row for each non-null id.

    That is the row of the earliest date, then of the latest modification, then of the smallest school and student, then
    with the greatest status. The choice is one aggregate, so an id that landed many times is reduced before the shuffle.
    """
    day, changed, status = parse_mdy(F.col("date")), parse_iso_utc(F.col("modifiedOn")), F.col("attendanceStatus")
    best = F.struct(day.isNotNull(), -F.unix_date(day), changed.isNotNull(), changed, -F.col("schoolId"), -F.col("studentId"),
                    status.isNotNull(), status)
    row = F.struct(F.col("schoolId").alias("school_id"), F.col("studentId").alias("student_id"), day.alias("attendance_date"),
                   F.coalesce(is_absence(F.regexp_replace(status, r"^\s+|\s+$", "")), F.lit(False)).alias("is_absent"))
    return landing.where("id is not null").groupBy("id").agg(F.max_by(row, best).alias("r")).select("id", "r.*")


def school_daily(rows: DataFrame) -> DataFrame:
    """Records, distinct students and absences for each school and day of `one_landed_row_per_id`."""
    return rows.where("attendance_date is not null").groupBy("school_id", "attendance_date").agg(
        F.count("*").alias("records"), F.count_distinct("student_id").alias("students"), F.count_if("is_absent").alias("absences"))


def chronic_absence(rows: DataFrame) -> DataFrame:
    """For each student: days with records, days absent (at least half of a day's records), their share, and if it is a tenth."""
    days = rows.where("attendance_date is not null").groupBy("student_id", "attendance_date").agg(
        (2 * F.count_if("is_absent") >= F.count("*")).alias("absent"))
    counted = days.groupBy("student_id").agg(F.count("*").alias("days"), F.count_if("absent").alias("absent_days"))
    return counted.select("*", (F.col("absent_days") / F.col("days")).alias("absence_rate"),
                          (10 * F.col("absent_days") >= F.col("days")).alias("chronic"))


def change_feed(version_rows: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Versions after `since`, labelled insert (first version of an id) or update."""
    return version_rows.where(F.col("modified_on") > utc(since)).select(
        "id", "modified_on",
        F.when(F.col("version") == 1, "insert").otherwise("update").alias("change_type"),
        "attendance_status")


def is_absence(status: Column, codes=ABSENCE_CODES) -> Column:
    return F.lower(F.trim(status)).isin(*[c.lower() for c in codes])


def daily_attendance(typed: DataFrame, codes=ABSENCE_CODES) -> DataFrame:
    return (typed.where(F.col("attendance_date").isNotNull())
            .groupBy("attendance_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("student_id").alias("students"),
                 F.count_if(F.coalesce(is_absence(F.col("attendance_status"), codes), F.lit(False))).alias("absences"))
            .orderBy(F.desc("attendance_date")))


def missing_dates(landing: DataFrame, start: str, end: str) -> DataFrame:
    """Calendar days in [start, end] without any landing row.

    The calendar is generated from the two bounds (its size is the number of
    days in the range) and anti-joined with the distinct parsed dates; null
    and unparsable dates are ignored rather than hiding gaps.
    """
    spark = landing.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("missing_date"))
    seen = landing.select(parse_mdy(F.col("date")).alias("missing_date")).where(
        F.col("missing_date").isNotNull()).distinct()
    return calendar.join(seen, "missing_date", "left_anti").orderBy("missing_date")


def table_coverage(landing: DataFrame) -> DataFrame:
    d = parse_mdy(F.col("date"))
    return landing.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(d).alias("distinct_dates"),
        F.max(parse_iso_utc(F.col("modifiedOn"))).alias("latest_modified"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )


def duplicate_ids(landing: DataFrame) -> DataFrame:
    return (landing.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("modifiedOn").alias("distinct_versions"))
            .where(F.col("occurrences") >= 2)
            .orderBy(F.desc("occurrences"), "id"))


def late_modification_rate(landing: DataFrame) -> DataFrame:
    d = parse_mdy(F.col("date"))
    m = parse_iso_utc(F.col("modifiedOn"))
    rows = landing.select(d.alias("d"), m.alias("m")).where(F.col("d").isNotNull() & F.col("m").isNotNull())
    other = F.to_date(F.col("m")) != F.col("d")
    return rows.agg(
        F.count(F.lit(1)).alias("rows_with_both"),
        F.count_if(other).alias("modified_other_day"),
        F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.min("m").alias("first_modified"), F.max("m").alias("last_modified"),
    ).select("rows_with_both", "modified_other_day",
             F.try_divide(F.col("modified_other_day").cast("double"), F.col("rows_with_both")).alias("share"),
             "first_date", "last_date", "first_modified", "last_modified")


def health_report(landing: DataFrame) -> DataFrame:
    """Per landed partition: rows, null ids, repeated ids, rows modified on another day, bad dates.

    Two aggregation levels: per (partition, id) first, then per partition, so
    a partition holding a third of all rows still spreads over many ids.
    """
    d = parse_mdy(F.col("date"))
    m = parse_iso_utc(F.col("modifiedOn"))
    per_id = landing.groupBy("year", "month", "day", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(d.isNotNull() & m.isNotNull() & (F.to_date(m) != d)).alias("other_day"),
        F.count_if(d.isNull()).alias("bad"),
    )
    return per_id.groupBy("year", "month", "day").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("n") >= 2)).alias("repeated_ids"),
        F.sum("other_day").alias("modified_other_day"),
        F.sum("bad").alias("bad_dates"),
    ).orderBy("year", "month", "day")


def partition_counts(landing: DataFrame) -> DataFrame:
    part = F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day"))
    return (landing.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
            .select("year", "month", "day", part.alias("partition"), "rows")
            .orderBy("year", "month", "day"))


def date_columns(columns: list[str]) -> list[str]:
    return sorted(c for c in columns if "date" in c.lower())


def table_profile(name: str, df: DataFrame | None) -> DataFrame | None:
    """Existence, column count, date-like columns and date statistics of one table (None if absent)."""
    if df is None:
        return None
    dates = date_columns(df.columns)
    first = dates[0] if dates else None
    if first is None:
        d = F.lit(None).cast("date")
    elif dict(df.dtypes)[first] == "string":
        d = parse_mdy(F.col(first))
    else:
        d = F.col(first).cast("date")
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_distinct(d).alias("distinct_dates"),
    ).select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"),
             F.lit(len(df.columns)).cast("int").alias("column_count"),
             F.array(*[F.lit(c) for c in dates]).cast("array<string>").alias("date_columns"),
             "rows", "first_date", "last_date", "distinct_dates")


def absent_profile(spark, name: str) -> DataFrame:
    return spark.range(1).select(
        F.lit(name).alias("table_name"), F.lit(False).alias("exists"), F.lit(0).cast("int").alias("column_count"),
        F.array().cast("array<string>").alias("date_columns"), F.lit(None).cast("bigint").alias("rows"),
        F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date"),
        F.lit(None).cast("bigint").alias("distinct_dates"))
