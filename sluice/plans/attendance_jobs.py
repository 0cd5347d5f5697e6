"""Attendance jobs: fetch resume, landing, typed loads, merges, history and quality reports.

Each job takes `(spark, root)` where `root` holds `<table>.parquet` files.
Jobs that write use `out`, or a fresh folder under the session's shared
checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import parse_mdy, utc
from sluice.operators import attendance as T
from sluice.operators import pages as P
from sluice.session import ensure_utc, work_dir
from sluice.sinks.load_folder import LoadFolder
from sluice.sinks.merged_table import merge_changes
from sluice.sources.tables import not_in, read_if_there, read_table

DEFAULT_AS_OF = "2025-03-29T00:00:00Z"


def landing(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "attendance_landing")


def typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows with non-null id, mapped to the 25 typed columns (all versions)."""
    return T.type_attendance(landing(spark, root).where(F.col("id").isNotNull()))


def typed_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed table a load of every partition gives: one row per non-null id."""
    return T.one_per_id(typed_rows(spark, root))


def load_typed(spark: SparkSession, landing_df: DataFrame, out: str) -> DataFrame:
    """Append landing rows to `<out>/typed`, new ids only, one row per id.

    Discovered partitions are recorded in date order in `<out>/partitions`;
    rows with a null id are rejected and counted in `<out>/load_counts`. A
    second run finds every id present and appends nothing.
    """
    target = read_if_there(spark, f"{out}/typed")
    parts = not_in(T.partition_counts(landing_df), read_if_there(spark, f"{out}/partitions"), ["year", "month", "day"])
    parts.withColumn("registered_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/partitions")
    rows = T.one_per_id(T.type_attendance(landing_df.where(F.col("id").isNotNull())))
    new = T.insert_new_ids(rows, target).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new.write.mode("append").parquet(f"{out}/typed")
        inserted = new.count()
    finally:
        new.unpersist()
    rejected = landing_df.where(F.col("id").isNull()).count()
    spark.createDataFrame([(rejected, inserted)], "rejected_null_ids long, inserted long") \
        .withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/load_counts")
    return spark.read.parquet(f"{out}/typed")


def load_attendance_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all landed partitions into an empty typed table, inserting ids not yet present."""
    out = out or work_dir(spark, "attendance")
    return load_typed(spark, landing(spark, root), out)


def catch_up_attendance_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every landed partition not yet loaded, as if one at a time in date order.

    The partitions already recorded in `<out>/loaded_partitions` are skipped.
    The remaining ones are loaded in a single job with the per-partition rule
    (an id keeps the row of its earliest partition, the latest modification
    within it; ids already in the table are never replaced), and each loaded
    partition is recorded. Re-running finds nothing left to load.
    """
    out = out or work_dir(spark, "attendance")
    land = landing(spark, root)
    done = read_if_there(spark, f"{out}/loaded_partitions")
    if done is not None:
        land = land.join(done.select("year", "month", "day"), ["year", "month", "day"], "left_anti")
    target = read_if_there(spark, f"{out}/typed")
    rows = T.earliest_partition_rows(T.type_attendance(land.where(F.col("id").isNotNull())))
    new = T.insert_new_ids(rows, target)
    new.write.mode("append").parquet(f"{out}/typed")
    T.partition_counts(land).withColumn("loaded_at", F.current_timestamp()) \
        .write.mode("append").parquet(f"{out}/loaded_partitions")
    return spark.read.parquet(f"{out}/typed")


def upsert_attendance(spark: SparkSession, root: str, cutoff: str = "2025-02-15T00:00:00Z",
                      out: str | None = None) -> DataFrame:
    """Merge later changes into the typed table: new ids inserted, strictly newer rows replace.

    The target holds the rows modified before `cutoff` (latest per id); the
    source holds the rest (latest per id; ties: later partition, then larger
    status). The merged table is written to a new location with the counts
    of inserted, replaced and kept ids beside it.
    """
    out = out or work_dir(spark, "attendance")
    rows = typed_rows(spark, root)
    c = utc(cutoff)
    target = T.latest_per_id(rows.where(F.col("modified_on") < c))
    src = rows.where(~F.coalesce(F.col("modified_on") < c, F.lit(False)))
    source = _latest_status_ties(src)
    merged = T.upsert_newer(target, source).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged.drop("action").write.mode("overwrite").parquet(f"{out}/merged")
        merged.groupBy("action").count().write.mode("append").parquet(f"{out}/merge_counts")
    finally:
        merged.unpersist()
    return spark.read.parquet(f"{out}/merged")


def merge_attendance_changes(spark: SparkSession, root: str, out: str | None = None, ends: tuple[str | None, ...] = (
        "2025-02-01T00:00:00Z", "2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z", None)) -> DataFrame:
    """Merge landed rows into the typed table of the load folder `out`, run by run, and return the merge log.

    Each run takes the rows modified before its end and not before the last run's; None takes the rest. Only days with a
    changed row are written again. `left_out` counts the rows without an id or a time of modification, which take no part.
    """
    folder, rows = LoadFolder(spark, out or work_dir(spark, "attendance")), T.type_attendance(landing(spark, root))
    usable, start = rows.where("id is not null and modified_on is not null"), None
    for end in ends:
        some = usable if start is None else usable.where(F.col("modified_on") >= utc(start))
        some = some if end is None else some.where(F.col("modified_on") < utc(end))
        left_out = {} if start else {"left_out": rows.agg(F.count_if(F.col("id").isNull()).alias("without_id"),
                                                          F.count_if(F.col("id").isNotNull() & F.col("modified_on").isNull()).alias("without_time"))}
        merge_changes(folder, "typed", T.newest_per_id(some), left_out)
        start = end
    return folder.read("merge_log")


def _latest_status_ties(rows: DataFrame) -> DataFrame:
    """Per id: latest modified_on (nulls last), then later partition, then larger attendance_status."""
    m, s = F.col("modified_on"), F.col("attendance_status")
    key = F.struct(m.isNotNull().alias("a"), m.alias("b"), F.col("year").alias("c"), F.col("month").alias("d"),
                   F.col("day").alias("e"), s.isNotNull().alias("f"), s.alias("g"))
    picked = rows.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in T.TYPED_COLUMNS if c != "id"]), key)
                                    .alias("r"))
    return picked.select("id", *[F.col(f"r.{c}").alias(c) for c in T.TYPED_COLUMNS if c != "id"])


def changed_since(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    floor = F.lit(utc(as_of)) - F.expr(f"INTERVAL {int(days)} DAYS")
    return typed_table(spark, root).where(F.col("modified_on") >= floor)


def attendance_scd2(spark: SparkSession, root: str) -> DataFrame:
    v = T.versions(typed_rows(spark, root))
    return v.select("id", "version", "attendance_status", "attendance_date", "valid_from", "valid_to", "is_current")


def attendance_as_of(spark: SparkSession, root: str, instant: str = "2025-02-15T00:00:00Z") -> DataFrame:
    v = T.as_of(T.versions(typed_rows(spark, root)), instant)
    return v.select("id", "attendance_status", "attendance_date", "modified_on")


def attendance_change_feed(spark: SparkSession, root: str, since: str = "2025-03-01T00:00:00Z") -> DataFrame:
    return T.change_feed(T.versions(typed_rows(spark, root)), since)


def daily_attendance(spark: SparkSession, root: str) -> DataFrame:
    return T.daily_attendance(typed_table(spark, root))


def missing_attendance_dates(spark: SparkSession, root: str, start: str = "2025-01-06",
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    end = (dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")) - dt.timedelta(days=1)).date().isoformat()
    return T.missing_dates(landing(spark, root), start, end)


def table_coverage(spark: SparkSession, root: str) -> DataFrame:
    return T.table_coverage(landing(spark, root))


def duplicate_attendance_ids(spark: SparkSession, root: str) -> DataFrame:
    return T.duplicate_ids(landing(spark, root))


def late_modification_rate(spark: SparkSession, root: str) -> DataFrame:
    return T.late_modification_rate(landing(spark, root))


def attendance_health_report(spark: SparkSession, root: str) -> DataFrame:
    return T.health_report(landing(spark, root))


def attendance_partitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed partitions in order with row counts; newly found ones are registered in `<out>/partitions`."""
    out = out or work_dir(spark, "attendance")
    parts = T.partition_counts(landing(spark, root))
    known = read_if_there(spark, f"{out}/partitions")
    new = parts if known is None else parts.join(known.select("year", "month", "day"),
                                                 ["year", "month", "day"], "left_anti")
    new.withColumn("registered_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/partitions")
    return parts


def compare_attendance_tables(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the landing table, the typed table and the archive table (absent when not landed)."""
    from sluice.sources.tables import table_exists
    land = landing(spark, root)
    profiles = [T.table_profile("landing", land), T.table_profile("typed", typed_table(spark, root))]
    archive = read_table(spark, root, "attendance_archive") if table_exists(spark, root, "attendance_archive") \
        else None
    profiles.append(T.table_profile("archive", archive) if archive is not None
                    else T.absent_profile(spark, "archive"))
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def page_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every status-200 page, whatever the paging, with its page's run and school."""
    pages = read_table(spark, root, "attendance_pages").where(F.col("status_code") == 200)
    return pages.select("run_id", "school_id", "page_no",
                        F.posexplode(P.page_records(F.col("body"))).alias("record_index", "record"))


def union_at_cutover(spark: SparkSession, root: str, cutover: str = "2025-02-03") -> DataFrame:
    """Old typed rows before the cut-over date plus every record of the new feed, matched by name."""
    old = typed_table(spark, root).where(F.col("attendance_date") < F.to_date(F.lit(cutover)))
    recs = page_table_rows(spark, root)
    new_landing = recs.select(*P.landing_columns(F.col("record"), F.col("school_id")))
    new = T.type_attendance(new_landing)
    return old.withColumn("origin", F.lit("old")).unionByName(new.withColumn("origin", F.lit("new")))


def skip_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Fetched records whose school and calendar date are not yet landed."""
    recs = page_table_rows(spark, root)
    recs = recs.select("run_id", "school_id",
                       F.try_variant_get("record", "$.id", "bigint").alias("id"),
                       F.try_variant_get("record", "$.date", "string").alias("date"))
    return drop_landed(recs, landing(spark, root), "school_id").select("run_id", "school_id", "id", "date")


def drop_landed(records: DataFrame, landed: DataFrame, school_col: str) -> DataFrame:
    """Left anti join on (school, calendar date); null dates never match, so they are kept.

    The landed side is the distinct (school, day) pairs; AQE broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    keys = landed.select(F.col("schoolId").alias("_school"), parse_mdy(F.col("date")).alias("_day")) \
        .where(F.col("_day").isNotNull()).distinct()
    tagged = records.withColumn("_day", parse_mdy(F.col("date"))).withColumn("_school", F.col(school_col))
    return tagged.join(keys, ["_school", "_day"], "left_anti").drop("_school", "_day")


def flatten_nested_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every status-200 page flattened to parent_child columns (arrays kept as JSON)."""
    recs = page_table_rows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    leaves = P.flatten_schema(recs)
    return P.flatten_records(recs, leaves)


def snake_case_landing(spark: SparkSession, root: str, keep: str = "last") -> DataFrame:
    """The landing table's column renames to snake_case, with collisions resolved by `keep`."""
    from sluice.operators.reshape import snake_case_plan
    plan = snake_case_plan(landing(spark, root).columns, keep=keep)
    return spark.createDataFrame(plan, "source_name string, target_name string, kept boolean")


def write_attendance_clustered(spark: SparkSession, root: str, table: str | None = None,
                               buckets: int = 8, out: str | None = None) -> DataFrame:
    """Create the typed table, if absent, bucketed by student and sorted by attendance date.

    Without a name, the table is named after the landing root, so each root
    has its own clustered table and creating it again changes nothing.
    """
    import hashlib
    from sluice.sinks.clustered import create_clustered
    table = table or "attendance_typed_clustered_" + hashlib.sha1(root.encode()).hexdigest()[:10]
    if not spark.catalog.tableExists(table):
        out = out or work_dir(spark, "attendance")
        create_clustered(typed_table(spark, root), table, f"{out}/{table}", "student_id", "attendance_date", buckets)
    return spark.table(table)


def approx_daily_students(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct students per attendance date (HyperLogLog++)."""
    d = parse_mdy(F.col("date"))
    return (landing(spark, root).select(d.alias("attendance_date"), "studentId")
            .where(F.col("attendance_date").isNotNull())
            .groupBy("attendance_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("studentId", rsd).alias("approx_students")))


def approx_minutes_late_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of minutes late among tardy rows, per school."""
    q = F.percentile_approx("minutesLate", [0.5, 0.9, 0.99], accuracy)
    return (landing(spark, root).where(F.col("minutesLate") > 0)
            .groupBy("schoolId")
            .agg(F.count(F.lit(1)).alias("tardy_rows"), q.alias("q"))
            .select("schoolId", "tardy_rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


# DuckDB SQL over the tables as views, stating what two of the reports return.
ATTENDANCE_PARTITIONS_SQL = """
SELECT year, month, day,
       printf('%04d-%02d-%02d', year, month, day) AS partition,
       count(*) AS rows
FROM attendance_landing
GROUP BY year, month, day
ORDER BY year, month, day
"""

DUPLICATE_ATTENDANCE_IDS_SQL = """
SELECT id, count(*) AS occurrences, count(DISTINCT modifiedOn) AS distinct_versions
FROM attendance_landing
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) >= 2
ORDER BY occurrences DESC, id
"""


def attendance_school_daily(spark: SparkSession, root: str) -> DataFrame:
    """Records, students and absences for each school and day, for district dashboards."""
    return T.school_daily(T.one_landed_row_per_id(landing(spark, root)))


def chronic_absence(spark: SparkSession, root: str) -> DataFrame:
    """Days absent of every student over all schools, and who misses a tenth of their days or more."""
    return T.chronic_absence(T.one_landed_row_per_id(landing(spark, root)))


def attendance_versions_between(spark: SparkSession, root: str, start: str = "2025-02-01T00:00:00Z",
                                end: str = "2025-03-01T00:00:00Z", id: int | None = None) -> DataFrame:
    """Audit trail: every version of every record (or of one) that was valid at some time within a range."""
    return T.between(T.versions(typed_rows(spark, root)), start, end, id).select(
        "id", "version", "attendance_status", "attendance_date", "valid_from", "valid_to")
