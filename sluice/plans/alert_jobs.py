"""Device-alert jobs over a folder of landed tables.

Each job takes `(spark, root)`, where `root` holds the landed tables as
`<root>/<table>.parquet`, and returns a DataFrame. Reports derive the alert
table from `alert_lines` in the same plan, so Catalyst prunes every column a
report does not read. Jobs that write take an output folder, or use a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import alert_reports as R
from sluice.operators import alert_trends as T
from sluice.operators import alerts as A
from sluice.operators import intake as I
from sluice.session import ensure_utc, work_dir
from sluice.sinks.alert_table import write_alert_load
from sluice.sinks.load_folder import LoadFolder
from sluice.sinks.name_numbers import numbered, with_ids
from sluice.sources.tables import read_table

# Reporting instant used when a caller gives none: end of the landed span.
DEFAULT_AS_OF = "2025-03-29T00:00:00Z"

#: A caller's change to the rows of the alert table before they are written.
Transform = Callable[[DataFrame], DataFrame]


def alert_load(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> A.AlertLoad:
    ensure_utc(spark)
    return A.stage_alert_lines(read_table(spark, root, "alert_lines"), as_of)


def alert_table(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                with_keys: bool = False) -> DataFrame:
    """The typed alert table derived from every landed line."""
    return alert_load(spark, root, as_of).rows(with_keys=with_keys)


def ingest_alert_lines(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                       out: str | None = None, transform: Transform | None = None) -> DataFrame:
    """Load the landed lines of all new files into the alert table; set bad lines aside; note unknown schemas.

    Appends to `table` of the load folder `out`, and writes rejected lines with file, line and reason to `rejections`,
    notices to `notices`, and the lines of each file by outcome to `history_file_path`. Returns the alert table.
    """
    out = out or work_dir(spark, "alerts")
    load_new_alert_files(read_table(spark, root, "alert_lines"), out, as_of, transform)
    return LoadFolder(spark, out).read("table")


def load_new_alert_files(lines: DataFrame, out: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                         transform: Transform | None = None) -> DataFrame:
    """Load the files of `lines` (file_path, line_no, line) that no earlier run has loaded into the alert table of `out`.

    Returns the load history: each file with the run that loaded it, and its lines by outcome.
    """
    ensure_utc(lines.sparkSession)
    folder = write_alert_load(lines, lambda new: A.stage_alert_lines(new, as_of), "file_path", out, transform=transform)
    return folder.read("history_file_path").select("file_path", "load_run", "lines", "loaded", "skipped", "rejected")


def reload_alert_table(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                       out: str | None = None) -> DataFrame:
    """Empty the alert table and reload it from all landed lines.

    Readers see the old content until the new one is complete; running it twice
    gives the same table. Completeness figures go to `<out>/completeness`.
    """
    out = out or work_dir(spark, "alerts")
    ensure_utc(spark)
    table = write_alert_load(read_table(spark, root, "alert_lines"), lambda lines: A.stage_alert_lines(lines, as_of), "file_path", out, True).read("table")
    R.load_completeness(table).write.mode("append").parquet(f"{out}/completeness")
    return table


def replay_alert_archive(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                         out: str | None = None) -> DataFrame:
    """Replay archived documents into the alert table, tagged as historical, raw JSON kept."""
    ensure_utc(spark)
    out = out or work_dir(spark, "alerts")
    return write_alert_load(read_table(spark, root, "alert_archive"), lambda docs: A.stage_archive_documents(docs, as_of), "object_key", out).read("table")


def receive_device_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in device alert webhooks, here the documents of the alert archive, and return one event for each request.

    In the load folder `out`, accepted requests land in `landing` as NDJSON by arrival year, month, day and hour; rejected ones
    keep their body in `rejected`, and `notices` has alerts of unknown schema. Raw bodies go to a load folder of their own,
    `<out>/archive`, by arrival date. If that fails, `archive_failures` says why, the landing goes on without a raw
    location, and the next run archives what is missing. A failed landing fails the job, and can be repeated.
    """
    ensure_utc(spark)
    out = out or work_dir(spark, "alerts")
    every = read_table(spark, root, "alert_archive").select(F.col("object_key").alias("request_id"), F.col("stored_at").alias("arrived_at"), F.col("document").alias("text"))
    archive, location, failure = LoadFolder(spark, f"{out}/archive"), f"{out}/archive/bodies/arrival_date=", None
    missing = archive.untaken(every, "request_id", "archived")
    try:
        archive.commit({"bodies": missing.withColumn("arrival_date", F.to_date("arrived_at")), "archived": missing.select("request_id")},
                       feeds={"bodies": ("parquet", ["arrival_date"])})
    except Exception as error:  # whatever the store raises: alerts must not wait for their archive
        location, failure = None, str(error)[:1000]
    folder = LoadFolder(spark, out)
    new = I.alert_requests(folder.untaken(every, "request_id", "received"))
    unknown = A.schema_version(F.col("alert"))[0] == "unknown"
    folder.commit({
        "landing": I.landed_events(new, location),
        "rejected": new.where("status = 'rejected'").select("request_id", "arrived_at", "text"),
        "notices": new.where((F.col("status") == "accepted") & unknown).select("request_id", F.to_json("alert").alias("payload")),
        "received": new.select("request_id"),
        "archive_failures": spark.createDataFrame([(failure,)] if failure else [], "reason string"),
    }, feeds={"landing": ("json", ["year", "month", "day", "hour"])})
    return I.alert_events(I.alert_requests(every))


def repair_alert_columns(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                         out: str | None = None) -> DataFrame:
    """Re-derive the 29 alert columns of a name-matched load where device name or alert type is null.

    The table is rewritten to a new location (Parquet cannot be updated in
    place); the repaired-row count is written beside it.
    """
    ensure_utc(spark)
    out = out or work_dir(spark, "alerts")
    lines = read_table(spark, root, "alert_lines")
    lines = with_ids(lines, numbered(lines.select("file_path"), f"{out}/numbers_file_path"), "file_path", "line_no")
    naive = A.naive_rows(lines, as_of).drop("file_path", "line_no")
    repaired = A.repair_columns(naive).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        repaired.drop("repaired").write.mode("overwrite").parquet(f"{out}/repaired_table")
        repaired.agg(F.count_if("repaired").alias("repaired_rows")).write.mode("append").parquet(
            f"{out}/repair_counts")
    finally:
        repaired.unpersist()
    return spark.read.parquet(f"{out}/repaired_table")


def compact_alert_rows(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                       out: str | None = None) -> DataFrame:
    """Append every line of new files that is a JSON object to `compact` in the load folder `out`, and the others to `compact_failed`."""
    ensure_utc(spark)
    folder = LoadFolder(spark, out or work_dir(spark, "alerts"))
    lines = folder.untaken(read_table(spark, root, "alert_lines"), "file_path", "compact_history")
    folder.commit({
        "compact": A.compact_rows(lines, as_of),
        "compact_failed": lines.where(~A.J.is_object(A.J.parse(F.col("line")))).select("file_path", "line_no", "line"),
        "compact_history": lines.select("file_path").distinct(),
    })
    return folder.read("compact").drop("file_path", "line_no")


def explode_alert_triggers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append one row per trigger of new files to `triggers` in the load folder `out`, which also holds file and line."""
    ensure_utc(spark)
    folder = LoadFolder(spark, out or work_dir(spark, "alerts"))
    lines = folder.untaken(read_table(spark, root, "alert_lines"), "file_path", "trigger_history")
    folder.commit({"triggers": A.explode_triggers(lines), "trigger_history": lines.select("file_path").distinct()})
    return folder.read("triggers").drop("file_path", "line_no")


def classify_alert_schema(spark: SparkSession, root: str) -> DataFrame:
    load = alert_load(spark, root)
    return A.classify(load.staged, load.keys)


def check_shared_secret(spark: SparkSession, root: str, expected_secret: str) -> DataFrame:
    """Flag alert lines whose shared secret is missing or differs from the expected one, which the caller has to know."""
    load = alert_load(spark, root)
    return A.secret_check(load.staged, load.keys, expected_secret)


def validate_alert_contract(spark: SparkSession, root: str) -> DataFrame:
    load = alert_load(spark, root)
    return A.validate_contract(load.staged, load.keys)


def recent_alerts(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return R.recent_alerts(alert_table(spark, root, as_of), as_of)


def temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    return R.temperature_alerts(alert_table(spark, root))


def alerts_by_device(spark: SparkSession, root: str) -> DataFrame:
    return R.alerts_by_device(alert_table(spark, root))


def alert_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.alert_type_summary(alert_table(spark, root))


def hourly_temperature(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly temperature statistics per device since midnight seven days before `as_of`."""
    return R.hourly_temperature(alert_table(spark, root, as_of), R.day_floor(as_of, 7))


def device_health(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return R.device_health(alert_table(spark, root, as_of), R.day_floor(as_of, 7))


def load_completeness(spark: SparkSession, root: str) -> DataFrame:
    return R.load_completeness(alert_table(spark, root))


def range_count(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF,
                day: str = "2025-02-14", start: str = "2025-02-01T00:00:00Z",
                end: str = "2025-02-28T23:59:59.999999Z") -> DataFrame:
    """Alert rows and time bounds since midnight before `as_of`, on one day, and in a range."""
    day_start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    day_end = day_start + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
    ranges = [("since_midnight", R.day_floor(as_of, 1), None),
              ("one_day", day_start, day_end),
              ("range", start, end)]
    return R.range_count(alert_table(spark, root, as_of), ranges)


def latest_alerts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return R.latest_alerts(alert_table(spark, root), n)


def threshold_alerts(spark: SparkSession, root: str, limit_celsius: float = 30.0) -> DataFrame:
    return R.threshold_alerts(alert_table(spark, root), limit_celsius)


DEDUP_COLUMNS = ["lambda_request_id", "alert_id", "device_serial", "alert_type_id", "occurred_at"]


def dedup_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Drop redelivered alerts: one row per non-empty alert id, all rows without an id."""
    rows = alert_table(spark, root, with_keys=True)
    return R.dedup_alerts(rows, DEDUP_COLUMNS).select(*DEDUP_COLUMNS, "copies")


def device_alert_digest(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Weekly per-device digest over deduplicated alerts in [as_of - 7 days, as_of)."""
    rows = alert_table(spark, root, as_of, with_keys=True)
    keep = ["device_serial", "alert_level", "trigger_type", "trigger_sensor_value", "occurred_at",
            "alert_type_id", "alert_id", "lambda_request_id"]
    kept = R.dedup_alerts(rows, keep)
    end = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    return R.device_alert_digest(kept, end - dt.timedelta(days=7), end)


def device_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages of devices, from the alerts that begin and end them, each with its length."""
    return T.device_outages(alert_table(spark, root))


def network_daily_trends(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and mean temperature by network and day, with figures over seven days. Redelivered alerts count once."""
    rows = alert_table(spark, root, with_keys=True)
    return T.network_daily_trends(R.dedup_alerts(rows, ["network_id", "occurred_at", "trigger_type", "trigger_sensor_value"]))
