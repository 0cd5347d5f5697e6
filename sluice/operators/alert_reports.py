"""Reports over the typed alert table.

Every report is a plain aggregation or filter; Spark aggregates partially on
the map side before the shuffle, so a device or alert type holding a third of
all rows costs one partial row per task, not a hot reducer. Instants such as
`as_of` are arguments; day floors are midnight UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import parse_iso_utc, utc, utc_day_start

TEMPERATURE = "temperature"


def alerts_by_device(table: DataFrame) -> DataFrame:
    """Alert rows per device name; null names form one group."""
    return table.groupBy("device_name").agg(F.count(F.lit(1)).alias("alert_count"))


def alert_type_summary(table: DataFrame) -> DataFrame:
    """Count, first and last occurrence per alert type, most frequent first."""
    return (table.groupBy("alert_type")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.min("occurred_at").alias("first_seen"),
                 F.max("occurred_at").alias("last_seen"))
            .orderBy(F.desc("alert_count"), F.asc_nulls_first("alert_type")))


def hourly_temperature(table: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    """Mean, min and max temperature per device and UTC hour, from `since` on (None: all time)."""
    rows = table.where(F.col("trigger_type") == TEMPERATURE)
    if since is not None:
        rows = rows.where(F.col("occurred_at") >= utc(since))
    else:
        rows = rows.where(F.col("occurred_at").isNotNull())
    v = F.col("trigger_sensor_value")
    return (rows.groupBy("device_name", F.date_trunc("hour", "occurred_at").alias("hour"))
            .agg(F.avg(v).alias("avg_temp_celsius"), F.min(v).alias("min_temp_celsius"),
                 F.max(v).alias("max_temp_celsius"), F.count(v).alias("readings")))


def device_health(table: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Alert count and last alert per device, model and network since `since`."""
    return (table.where(F.col("occurred_at") >= utc(since))
            .groupBy("device_name", "device_model", "network_name")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.max("occurred_at").alias("last_alert"))
            .orderBy(F.desc("alert_count"), "device_name", "device_model", "network_name"))


def load_completeness(table: DataFrame) -> DataFrame:
    """Total rows, non-null counts of key columns and the event-time range."""
    return table.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("device_name").alias("with_device_name"),
        F.count("alert_type").alias("with_alert_type"),
        F.count("trigger_type").alias("with_trigger_type"),
        F.count("payload_json").alias("with_payload_json"),
        F.min("occurred_at").alias("first_occurred"),
        F.max("occurred_at").alias("last_occurred"),
    )


def range_count(table: DataFrame, ranges: list[tuple[str, str | dt.datetime, str | dt.datetime | None]]) -> DataFrame:
    """Rows and time bounds per labelled range [start, end] (end None: open), in one scan.

    Each label is a conditional aggregate, so all ranges share a single pass
    and a range without rows still reports 0.
    """
    t = F.col("occurred_at")
    aggs = []
    for label, start, end in ranges:
        cond = t >= utc(start)
        if end is not None:
            cond = cond & (t <= utc(end))
        aggs += [F.count_if(cond).alias(f"{label}__rows"),
                 F.min(F.when(cond, t)).alias(f"{label}__first"),
                 F.max(F.when(cond, t)).alias(f"{label}__last")]
    wide = table.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"{label}__rows").alias("rows"),
                                 F.col(f"{label}__first").alias("first_at"),
                                 F.col(f"{label}__last").alias("last_at"))
                        for label, _, _ in ranges])
    return wide.select(F.inline(stacked))


def latest_alerts(table: DataFrame, n: int = 20) -> DataFrame:
    """The newest `n` alerts by event time, ranked 1..n (a top-k: Spark keeps n rows per task)."""
    order = [F.desc("occurred_at"), F.asc_nulls_last("lambda_request_id"), F.asc_nulls_last("device_serial"),
             F.asc_nulls_last("alert_type_id"), F.asc_nulls_last("alert_level")]
    top = (table.where(F.col("occurred_at").isNotNull())
           .select("occurred_at", "lambda_request_id", "device_serial", "alert_type_id", "alert_level")
           .orderBy(*order).limit(n))
    # The window ranks at most n rows that the limit already reduced, so one partition is fine.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def threshold_alerts(table: DataFrame, limit_celsius: float = 30.0) -> DataFrame:
    """Notices for critical alerts and for temperature readings above the limit (strictly)."""
    def notice(when, reason: str, value) -> F.Column:
        return F.when(when, F.struct(F.lit(reason).alias("reason"), value.cast("double").alias("value")))

    sensor = F.col("trigger_sensor_value")
    notices = F.array_compact(F.array(
        notice(F.col("alert_level") == "critical", "critical", F.lit(None)),
        notice((F.col("trigger_type") == TEMPERATURE) & (sensor > limit_celsius), "temperature", sensor)))
    base = ["lambda_request_id", "device_serial", "alert_type_id", "occurred_at"]
    return table.select(*base, F.inline(notices)).select("reason", *base, "value")


def recent_alerts(table: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Alerts at or after `as_of` minus `days`, newest first, with nine descriptive columns."""
    floor = F.lit(utc(as_of)) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (table.where(F.col("occurred_at") >= floor)
            .select("device_name", "device_model", "network_name", "alert_type", "alert_level",
                    "trigger_type", "trigger_sensor_value", "occurred_at", "ingestion_timestamp")
            .orderBy(F.desc("occurred_at")))


def fahrenheit(celsius) -> F.Column:
    """Celsius to Fahrenheit, computed in decimal and rounded half away from zero to 2 places."""
    c = F.col(celsius) if isinstance(celsius, str) else celsius
    exact = c.cast("decimal(30,12)") * F.lit(9) / F.lit(5) + F.lit(32)
    return F.round(exact, 2).cast("double")


def temperature_alerts(table: DataFrame) -> DataFrame:
    """Temperature triggers with the reading in Celsius and Fahrenheit, newest first."""
    return (table.where(F.col("trigger_type") == TEMPERATURE)
            .select("device_name", "network_name",
                    F.col("trigger_sensor_value").alias("temperature_celsius"),
                    fahrenheit("trigger_sensor_value").alias("temperature_fahrenheit"),
                    "occurred_at", "alert_config_name", "started_alerting")
            .orderBy(F.desc("occurred_at")))


def dedup_alerts(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-null alert_id plus every row without an id, with `copies`.

    The kept row is the earliest envelope timestamp (nulls last), then the
    smallest lambda_request_id, file_path and line_no. Implemented as a hash
    aggregation of `min(struct(order, payload))`, which combines partially on
    the map side: a heavily redelivered id never lands whole on one task, and
    rows without an id skip the shuffle entirely.
    """
    ts = parse_iso_utc(F.col("timestamp"))
    order = [ts.isNull().alias("o1"), ts.alias("o2"), F.col("lambda_request_id").isNull().alias("o3"),
             F.col("lambda_request_id").alias("o4"), F.col("file_path").alias("o5"), F.col("line_no").alias("o6")]
    cols = [c for c in keep if c != "alert_id"]
    with_id = rows.where(F.col("alert_id").isNotNull())
    kept = (with_id.groupBy("alert_id")
            .agg(F.min(F.struct(*order, *[F.col(c) for c in cols])).alias("k"),
                 F.count(F.lit(1)).alias("copies"))
            .select("alert_id", *[F.col(f"k.{c}").alias(c) for c in cols], "copies"))
    without_id = rows.where(F.col("alert_id").isNull()).select(
        "alert_id", *cols, F.lit(1).cast("bigint").alias("copies"))
    return kept.unionByName(without_id)


def device_alert_digest(kept: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Per device over deduplicated alerts in [start, end): counts, critical counts, peak temperature, last alert."""
    t = F.col("occurred_at")
    rows = kept.where((t >= utc(start)) & (t < utc(end)))
    return rows.groupBy("device_serial").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_level") == "critical").alias("critical_alerts"),
        F.max(F.when(F.col("trigger_type") == TEMPERATURE, F.col("trigger_sensor_value"))).alias("max_temperature"),
        F.max(t).alias("last_alert"),
        F.count_distinct("alert_type_id").alias("alert_types"),
    )


def day_floor(as_of: dt.datetime | str, days_back: int) -> dt.datetime:
    """Midnight UTC `days_back` days before the day of `as_of`."""
    return utc_day_start(as_of, days_back)
