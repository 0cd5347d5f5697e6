"""Monitoring jobs over metric points and function logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import monitoring as M
from sluice.session import ensure_utc
from sluice.sources.tables import read_table

DEFAULT_AS_OF = "2025-03-29T00:00:00Z"
RECEIVER_LOGS = "/fn/recruit-hook-receiver"
DEVICE_LOGS = "/fn/device-hook-receiver"


def _points(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "metric_points")


def metric_rollup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """5-minute buckets per series plus one look-back total row per series (bucket_start null)."""
    points = _points(spark, root)
    return M.bucket_rollup(points).unionByName(M.lookback_totals(points, as_of))


def latest_metric(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_value(M.bucket_rollup(_points(spark, root)))


def quiet_hours(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.quiet_hours(_points(spark, root), as_of)


def _logs(spark: SparkSession, root: str, group: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "log_lines").where(F.col("log_group") == group)


def error_signatures(spark: SparkSession, root: str, group: str = RECEIVER_LOGS) -> DataFrame:
    return M.error_signatures(_logs(spark, root, group))


def filter_logs(spark: SparkSession, root: str, group: str = DEVICE_LOGS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.filter_logs(_logs(spark, root, group), as_of)


def latest_log_streams(spark: SparkSession, root: str, group: str = DEVICE_LOGS,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.latest_log_streams(_logs(spark, root, group), as_of)


# DuckDB SQL over the tables as views, stating the error signature counts.
ERROR_SIGNATURES_SQL = """
WITH m AS (SELECT message FROM log_lines WHERE log_group = '/fn/recruit-hook-receiver'),
c AS (
  SELECT
    coalesce(sum((length(message) - length(replace(message, '''NoneType'' object has no attribute ''get''', '')))
                 // length('''NoneType'' object has no attribute ''get''')), 0) AS none_body,
    coalesce(sum((length(message) - length(replace(message, 'request_id', ''))) // 10), 0) AS request_id_hits,
    coalesce(bool_or(contains(message, 'AttributeError')), false) AS has_attr,
    coalesce(sum((length(message) - length(replace(message, 'AccessDenied', ''))) // 12), 0) AS denied_hits,
    coalesce(bool_or(contains(lower(message), 'sendmessage')), false) AS has_send,
    coalesce(sum(len(regexp_extract_all(' ' || message || ' ', '[^0-9A-Za-z]500[^0-9A-Za-z]'))), 0) AS s500,
    coalesce(sum(len(regexp_extract_all(' ' || message || ' ', '[^0-9A-Za-z]200[^0-9A-Za-z]'))), 0) AS s200
  FROM m)
SELECT 'none_body' AS signature, none_body::BIGINT AS occurrences FROM c
UNION ALL SELECT 'context_error', CASE WHEN has_attr THEN request_id_hits ELSE 0 END::BIGINT FROM c
UNION ALL SELECT 'queue_permission', CASE WHEN has_send THEN denied_hits ELSE 0 END::BIGINT FROM c
UNION ALL SELECT 'status_500', s500::BIGINT FROM c
UNION ALL SELECT 'status_200', s200::BIGINT FROM c
"""
