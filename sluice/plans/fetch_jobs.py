"""Resumable attendance fetch over captured API pages, and the nightly job built on it.

The captured `attendance_pages` table stands in for the API: a fetch of run
r and school s reads that school's pages of the run in page order under the
paging rules of `sluice.operators.pages`. Schools already in the progress
ledger for the run are skipped; finished schools (empty ones included) get a
ledger row written after their data; schools answering 401 are reported as
failed and stay pending.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import attendance as T
from sluice.operators import pages as P
from sluice.plans.attendance_jobs import drop_landed, landing, load_typed
from sluice.session import ensure_utc, work_dir
from sluice.sources.paged_api import Fetch, api_pages
from sluice.sources.tables import read_if_there, read_table

FETCH_COLUMNS = ["run_id", "schoolId", "id", "studentId", "meetingTimeId", "meetingTime_id",
                 "meetingTime_friendlyName", "attendanceStatus", "date", "year", "month", "day"]

def pending_schools(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, school_id) pairs of listed schools without a ledger row for that run.

    Every listed school is expected once per run, so the result itself is runs times schools, less what is done.
    The run ids are gathered into one row, which every school row is expanded by.
    """
    ensure_utc(spark)
    runs = read_table(spark, root, "attendance_pages").agg(F.collect_set("run_id").alias("runs"))
    listed = read_table(spark, root, "schools").where(F.col("school_id").isNotNull()).select("school_id").distinct()
    expected = listed.join(runs).select(F.explode("runs").alias("run_id"), "school_id")
    done = read_table(spark, root, "fetch_ledger").select("run_id", "school_id").distinct()
    return expected.join(done, ["run_id", "school_id"], "left_anti")


def pending_pages(spark: SparkSession, root: str, ledger: DataFrame | None) -> DataFrame:
    """(run_id, school_id) pairs that have pages and a listed school, but no row in the landed or the given ledger."""
    done = read_table(spark, root, "fetch_ledger").select("run_id", "school_id")
    if ledger is not None:
        done = done.unionByName(ledger.select("run_id", "school_id"))
    captured = read_table(spark, root, "attendance_pages").select("run_id", "school_id").distinct()
    return captured.join(read_table(spark, root, "schools"), "school_id", "left_semi").join(
        done, ["run_id", "school_id"], "left_anti")


def fetched_records(pages: DataFrame, todo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records as landing rows with run_id, per-(run, school) outcome) for the pending schools."""
    todo_pages = pages.join(todo, ["run_id", "school_id"], "left_semi")
    consumed = P.consumed_pages(todo_pages)
    outcome = consumed.groupBy("run_id", "school_id").agg(
        F.first("failed").alias("failed"),
        F.sum(F.coalesce(F.size("records"), F.lit(0))).alias("records"),
        F.count(F.lit(1)).alias("pages"),
    )
    recs = P.explode_records(consumed.where(~F.col("failed")))
    rows = recs.select("run_id", *P.landing_columns(F.col("record"), F.col("school_id")))
    return rows, outcome


def fetch_and_land(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Fetch pending schools from captured pages and land what is new."""
    ensure_utc(spark)
    todo = pending_pages(spark, root, read_if_there(spark, f"{out}/ledger"))
    return land_pages(spark, root, out, read_table(spark, root, "attendance_pages"), todo)


def fetch_from_api(spark: SparkSession, root: str, out: str, run_id: str, fetch: Fetch, tries: int = 3, pause: float = 1.0) -> DataFrame:
    """Fetch the schools that run `run_id` still has to do from the API, and land what is new.

    `fetch` gets a school and a page number, and returns the status code and the body. The pages are kept in `<out>/pages`, in a
    folder for each attempt. Only the ids of listed schools reach the driver.
    """
    ensure_utc(spark)
    done = read_table(spark, root, "fetch_ledger").select("run_id", "school_id")
    ledger = read_if_there(spark, f"{out}/ledger")
    done = (done if ledger is None else done.unionByName(ledger.select("run_id", "school_id"))).where(F.col("run_id") == run_id)
    schools = read_table(spark, root, "schools").where("school_id is not null").select("school_id").distinct().join(done, "school_id", "left_anti")
    path = f"{out}/pages/attempt={uuid.uuid4().hex}"
    api_pages(spark, [r.school_id for r in schools.orderBy("school_id").collect()], fetch, tries, pause).withColumn(
        "run_id", F.lit(run_id)).write.parquet(path)
    pages = spark.read.parquet(path)
    return land_pages(spark, root, out, pages, pages.select("run_id", "school_id").distinct())


def land_pages(spark: SparkSession, root: str, out: str, pages: DataFrame, todo: DataFrame) -> DataFrame:
    """Take the records of the schools in `todo`, drop landed school-days, land by record date, then update the ledger.

    Landing goes to `<out>/landing_parquet` and `<out>/landing_json`
    (separate roots, partitioned by the record's year/month/day). Ledger rows
    for finished schools are appended to `<out>/ledger` after the data is
    written; failed schools go to `<out>/failed`. Returns the landed records.
    """
    rows, outcome = fetched_records(pages, todo)
    rows, outcome = rows.persist(StorageLevel.MEMORY_AND_DISK), outcome.persist(StorageLevel.MEMORY_AND_DISK)
    cols, new = [c for c, _ in T.LANDING_TYPES], {}
    try:
        for form in ("json", "parquet"):  # each root is asked what it has: a run may have stopped between the two
            landed = landing(spark, root).select("schoolId", "date")
            prior = read_if_there(spark, f"{out}/landing_{form}", form, "schoolId long, date string")
            new[form] = drop_landed(rows, landed if prior is None else landed.unionByName(prior.select("schoolId", "date")), "schoolId")
            new[form].select(*cols).write.mode("append").partitionBy("year", "month", "day").format(form).save(f"{out}/landing_{form}")
        finished = outcome.where(~F.col("failed"))
        finished.select("school_id", F.current_timestamp().alias("completed_at"), "records", "run_id") \
            .write.mode("append").parquet(f"{out}/ledger")
        outcome.where(F.col("failed")).select("run_id", "school_id", "pages") \
            .write.mode("append").parquet(f"{out}/failed")
        new["parquet"].select(*FETCH_COLUMNS).write.mode("overwrite").parquet(f"{out}/last_fetch")
    finally:
        outcome.unpersist()
        rows.unpersist()
    return spark.read.parquet(f"{out}/last_fetch")


def fetch_attendance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resume the paged fetch for pending schools and land what is new."""
    return fetch_and_land(spark, root, out or work_dir(spark, "fetch"))


def run_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per fetch run: schools attempted, with and without data, failed; records and pages read.

    The ledger is ignored: every school with pages in the run is counted.
    The summary is appended to `<out>/run_history`.
    """
    ensure_utc(spark)
    pages = read_table(spark, root, "attendance_pages")
    consumed = P.consumed_pages(pages)
    per_school = consumed.groupBy("run_id", "school_id").agg(
        F.first("failed").alias("failed"),
        F.sum(F.coalesce(F.size("records"), F.lit(0))).alias("records"),
        F.count(F.lit(1)).alias("pages"),
    )
    summary = per_school.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count_if(~F.col("failed") & (F.col("records") > 0)).alias("with_data"),
        F.count_if(~F.col("failed") & (F.col("records") == 0)).alias("without_data"),
        F.count_if(F.col("failed")).alias("failed"),
        F.sum(F.when(~F.col("failed"), F.col("records")).otherwise(0)).cast("bigint").alias("records"),
        F.sum("pages").cast("bigint").alias("pages"),
    )
    out = out or work_dir(spark, "fetch")
    path = work_dir(spark, "run-summary")
    summary.write.parquet(path)
    summary = spark.read.parquet(path)
    summary.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/run_history")
    return summary


def attendance_nightly_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly job: resume pending fetches, land new records, load new ids into the typed table.

    The typed table is rebuilt from the whole enlarged landing (landed table
    plus everything this job has landed) into `<out>/typed`, new ids only; a
    summary row goes to `<out>/run_history`. Running it again right after
    lands nothing, records no ledger rows and adds no typed rows.
    """
    out = out or work_dir(spark, "nightly")
    fetched = fetch_and_land(spark, root, out)
    enlarged = landing(spark, root)
    landed_here = read_if_there(spark, f"{out}/landing_parquet")
    if landed_here is not None:
        enlarged = enlarged.unionByName(
            landed_here.select(*[F.col(c).cast(t).alias(c) for c, t in T.LANDING_TYPES]))
    typed = load_typed(spark, enlarged, out)
    spark.createDataFrame([(fetched.count(),)], "fetched long").withColumn(
        "finished_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/run_history")
    return typed


# DuckDB SQL over the tables as views, stating the pending (run, school) pairs.
PENDING_SCHOOLS_SQL = """
SELECT r.run_id, s.school_id
FROM (SELECT DISTINCT run_id FROM attendance_pages) r,
     (SELECT DISTINCT school_id FROM schools WHERE school_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM fetch_ledger l WHERE l.run_id = r.run_id AND l.school_id = s.school_id)
"""
