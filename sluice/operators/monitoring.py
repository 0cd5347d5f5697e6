"""Monitoring: metric roll-ups, latest values, quiet hours, log filters and error signatures.

Metric points are `(entity, metric, ts, value)`; log lines are `(log_group,
log_stream, ts_millis, message)`. Roll-ups are tumbling-window aggregations
that combine partially before the shuffle; top-k reports use limits that
Spark evaluates per task before merging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import utc

BUCKET = "5 minutes"
WAREHOUSE = "warehouse-main"
QUIET_CONNECTIONS = 5
QUIET_CPU = 20
BYTES_PER_MB = 1048576


def bucket_rollup(points: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Per (entity, metric, bucket): non-null points, their sum (0 when none) and mean (null when none)."""
    v = F.col("value")
    return (points.groupBy("entity", "metric", F.window("ts", bucket).start.alias("bucket_start"))
            .agg(F.count(v).alias("points"), F.coalesce(F.sum(v), F.lit(0.0)).alias("sum_value"),
                 F.avg(v).alias("avg_value")))


def lookback_totals(points: DataFrame, as_of: str | dt.datetime, hours: int = 24) -> DataFrame:
    """Per series, totals over [as_of - hours, as_of); a series without points there gets 0, 0, null."""
    end = utc(as_of)
    start = F.lit(end) - F.expr(f"INTERVAL {int(hours)} HOURS")
    inside = (F.col("ts") >= start) & (F.col("ts") < end)
    v = F.when(inside, F.col("value"))
    return (points.groupBy("entity", "metric")
            .agg(F.count(v).alias("points"), F.coalesce(F.sum(v), F.lit(0.0)).alias("sum_value"),
                 F.avg(v).alias("avg_value"))
            .select("entity", "metric", F.lit(None).cast("timestamp").alias("bucket_start"),
                    "points", "sum_value", "avg_value"))


def latest_value(rollup: DataFrame) -> DataFrame:
    """Newest bucket with data per series: the sum for record counts (`...Records`), else the mean."""
    value = F.when(F.col("metric").endswith("Records"), F.col("sum_value")).otherwise(F.col("avg_value"))
    return (rollup.where(F.col("points") > 0)
            .groupBy("entity", "metric")
            .agg(F.max_by(F.struct("bucket_start", value.alias("value")), "bucket_start").alias("l"))
            .select("entity", "metric", "l.bucket_start", "l.value"))


def quiet_hours(points: DataFrame, as_of: str | dt.datetime, days: int = 7, entity: str = WAREHOUSE) -> DataFrame:
    """Per UTC hour of day: mean of hourly means of connections, CPU and network (MB), and quiet flag."""
    end = utc(as_of)
    start = F.lit(end) - F.expr(f"INTERVAL {int(days)} DAYS")
    names = {"DatabaseConnections": "avg_connections", "CPUUtilization": "avg_cpu",
             "NetworkReceiveThroughput": "avg_network"}
    rows = points.where((F.col("entity") == entity) & F.col("metric").isin(*names)
                        & (F.col("ts") >= start) & (F.col("ts") < end))
    hourly = rows.groupBy("metric", F.date_trunc("hour", "ts").alias("clock_hour")).agg(
        F.avg("value").alias("hourly"))
    by_hour = (hourly.groupBy(F.hour("clock_hour").alias("hour"))
               .pivot("metric", list(names)).agg(F.avg("hourly")))
    for metric, alias in names.items():
        by_hour = by_hour.withColumnRenamed(metric, alias)
    hours = points.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(by_hour, "hour", "left")
    conn, cpu = F.col("avg_connections"), F.col("avg_cpu")
    return out.select(
        "hour", "avg_connections", "avg_cpu",
        (F.col("avg_network") / F.lit(BYTES_PER_MB)).alias("avg_network_mb"),
        F.coalesce((conn < QUIET_CONNECTIONS) & (cpu < QUIET_CPU), F.lit(False)).alias("quiet"),
    ).orderBy("hour")


def literal_count(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal substring."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / F.lit(len(needle))).cast("long")


def whole_number_count(text: Column, number: str) -> Column:
    """Occurrences of a number not inside a longer run of digits or letters ('1500' is not 500)."""
    return F.regexp_count(text, F.lit(rf"(?<![0-9A-Za-z]){number}(?![0-9A-Za-z])"))


def error_signatures(logs: DataFrame) -> DataFrame:
    """Known error signatures and status codes; two signatures count only with a companion string."""
    m = F.col("message")
    agg = logs.agg(
        F.sum(literal_count(m, "'NoneType' object has no attribute 'get'")).alias("none_body"),
        F.sum(literal_count(m, "request_id")).alias("request_id_hits"),
        F.bool_or(m.contains("AttributeError")).alias("has_attribute_error"),
        F.sum(literal_count(m, "AccessDenied")).alias("access_denied_hits"),
        F.bool_or(F.lower(m).contains("sendmessage")).alias("has_send_message"),
        F.sum(whole_number_count(m, "500")).alias("status_500"),
        F.sum(whole_number_count(m, "200")).alias("status_200"),
    )
    gated = lambda hits, gate: F.when(F.coalesce(F.col(gate), F.lit(False)), F.coalesce(F.col(hits), F.lit(0))) \
        .otherwise(0)
    rows = F.array(
        F.struct(F.lit("none_body").alias("signature"), F.coalesce(F.col("none_body"), F.lit(0)).alias("occurrences")),
        F.struct(F.lit("context_error").alias("signature"), gated("request_id_hits", "has_attribute_error").alias("occurrences")),
        F.struct(F.lit("queue_permission").alias("signature"), gated("access_denied_hits", "has_send_message").alias("occurrences")),
        F.struct(F.lit("status_500").alias("signature"), F.coalesce(F.col("status_500"), F.lit(0)).alias("occurrences")),
        F.struct(F.lit("status_200").alias("signature"), F.coalesce(F.col("status_200"), F.lit(0)).alias("occurrences")),
    )
    return agg.select(F.inline(rows)).select("signature", F.col("occurrences").cast("bigint"))


def window_millis(as_of: str | dt.datetime, hours: int) -> tuple[Column, Column]:
    end = F.unix_millis(utc(as_of))
    return end - F.lit(int(hours) * 3600 * 1000), end


def filter_logs(logs: DataFrame, as_of, hours: int = 72, patterns=("ERROR", "Task timed out"), n: int = 50) -> DataFrame:
    """The last `n` log events matching any pattern within the look-back window."""
    start, end = window_millis(as_of, hours)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col("message").contains(p)
    order = [F.desc("ts_millis"), F.asc("log_stream"), F.asc("message")]
    top = (logs.where((F.col("ts_millis") >= start) & (F.col("ts_millis") < end) & cond)
           .select("log_stream", "ts_millis", "message").orderBy(*order).limit(n))
    # The window ranks at most n rows that the limit already reduced.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "log_stream", F.timestamp_millis("ts_millis").alias("ts"), "message")


def latest_log_streams(logs: DataFrame, as_of, hours: int = 24, streams: int = 5, events: int = 10) -> DataFrame:
    """The most recently active streams and up to `events` newest events of each, in the window."""
    start, end = window_millis(as_of, hours)
    rows = logs.where((F.col("ts_millis") >= start) & (F.col("ts_millis") < end))
    top = (rows.groupBy("log_stream").agg(F.max("ts_millis").alias("last"))
           .orderBy(F.desc("last"), "log_stream").limit(streams))
    top = top.select("log_stream", F.row_number().over(Window.orderBy(F.desc("last"), "log_stream"))
                     .cast("int").alias("stream_rank"))
    # `top` has at most `streams` rows, so broadcasting it is bounded.
    picked = rows.join(F.broadcast(top), "log_stream")
    w = Window.partitionBy("log_stream").orderBy(F.desc("ts_millis"), F.asc("message"))
    ranked = picked.select("log_stream", "stream_rank", F.row_number().over(w).cast("int").alias("event_rank"),
                           F.timestamp_millis("ts_millis").alias("ts"), "message")
    return ranked.where(F.col("event_rank") <= events).orderBy("stream_rank", "event_rank")
