"""Recruiting jobs: webhook intake and the backfill of live tables from raw copies."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import recruiting as H
from sluice.session import ensure_utc, work_dir
from sluice.sinks.load_folder import LoadFolder
from sluice.sources.tables import read_if_there, read_table


def parse_request_body(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return H.request_payloads(read_table(spark, root, "hook_requests"))


def receive_recruiting_hooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Envelope every captured request; archive raw bodies; land NDJSON by arrival hour; feed accepted events.

    In the load folder `out`, raw events go to `raw_archive` by arrival date (with the request id), envelopes to
    `landing` as NDJSON by arrival year, month, day and hour, and accepted events to `feed`. Any failed
    write fails the job, so no request is acknowledged without being stored. `received` has the requests that are done, which
    another run leaves out. Returns the events of all requests.
    """
    ensure_utc(spark)
    folder = LoadFolder(spark, out or work_dir(spark, "recruiting"))
    every = read_table(spark, root, "hook_requests")
    hooks = folder.untaken(every, "request_id", "received")
    events = H.enveloped_events(hooks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        t = F.col("received_at")
        envelope = events.select(
            F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"), "source",
            F.col("request_id").alias("lambda_request_id"), "environment",
            F.try_parse_json("payload_json").alias("payload"), "status",
            F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"), F.hour(t).alias("hour"))
        folder.commit({
            "raw_archive": hooks.select("request_id", "received_at", "event", F.to_date("received_at").alias("arrival_date")),
            "landing": envelope,
            "feed": events.where(F.col("status") == "accepted"),
            "received": hooks.select("request_id").distinct(),
        }, feeds={"raw_archive": ("parquet", ["arrival_date"]), "landing": ("json", ["year", "month", "day", "hour"])})
    finally:
        events.unpersist()
    return H.enveloped_events(every).drop("payload_json")


def backfill_recruiting(spark: SparkSession, root: str, dry_run: bool = False, out: str | None = None) -> DataFrame:
    """Insert raw rows whose id is missing from the live copy, for every table; report per table.

    Inserted rows are appended to `<out>/live` (partitioned by table,
    columns matched by name). A table with no live copy is reported as an
    error and the other tables still load. A dry run reports with inserted 0.
    """
    ensure_utc(spark)
    out = out or work_dir(spark, "recruiting")
    raw = read_table(spark, root, "recruit_raw")
    live = read_table(spark, root, "recruit_live")
    before = read_if_there(spark, f"{out}/live")
    if before is not None:  # rows that an earlier run inserted
        live = live.unionByName(before.select(*live.columns))
    inserts, report = H.backfill(raw, live)
    path = work_dir(spark, "backfill-report")
    report.write.parquet(path)  # before the insert, which would change the counts
    report = spark.read.parquet(path)
    if not dry_run:
        inserts.select(*live.columns).write.mode("append").partitionBy("table_name").parquet(f"{out}/live")
    inserted = F.when(F.col("status") == "ok", F.lit(0) if dry_run else F.col("missing_ids"))
    return report.select("table_name", "raw_rows", "rejected", "missing_ids",
                         inserted.cast("bigint").alias("inserted"), "status").orderBy("table_name")
