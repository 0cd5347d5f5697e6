"""Monitoring reports against brute-force computations."""

import collections
import datetime as dt
import re

from sluice.operators.monitoring import filter_logs
from sluice.plans import monitoring_jobs as M
from tests.conftest import read_rows


def test_error_signatures(spark, sf):
    groups = read_rows(sf, "log_lines", "log_group, message")
    msgs = [m for g, m in groups if g == "/fn/recruit-hook-receiver"]
    want = {
        "none_body": sum(m.count("'NoneType' object has no attribute 'get'") for m in msgs),
        "context_error": sum(m.count("request_id") for m in msgs) if any("AttributeError" in m for m in msgs) else 0,
        "queue_permission": sum(m.count("AccessDenied") for m in msgs)
        if any("sendmessage" in m.lower() for m in msgs) else 0,
        "status_500": sum(len(re.findall(r"(?<![0-9A-Za-z])500(?![0-9A-Za-z])", m)) for m in msgs),
        "status_200": sum(len(re.findall(r"(?<![0-9A-Za-z])200(?![0-9A-Za-z])", m)) for m in msgs),
    }
    got = {r["signature"]: r["occurrences"] for r in M.error_signatures(spark, sf).collect()}
    assert got == want


def test_metric_buckets(spark, sf):
    pts = read_rows(sf, "metric_points", "entity, metric, epoch(ts)::bigint // 300 * 300, value")
    want = collections.defaultdict(list)
    for e, m, b, v in pts:
        want[(e, m, b)].append(v)
    got = [r for r in M.metric_rollup(spark, sf).collect() if r["bucket_start"] is not None]
    assert len(got) == len(want)
    for r in got:
        vals = [v for v in want[(r["entity"], r["metric"], int(r["bucket_start"].replace(
            tzinfo=dt.timezone.utc).timestamp()))] if v is not None]
        assert r["points"] == len(vals)
        assert abs(r["sum_value"] - sum(vals)) < 1e-6


def test_quiet_hours_has_every_hour(spark, sf):
    rows = M.quiet_hours(spark, sf).collect()
    assert [r["hour"] for r in rows] == list(range(24))
    for r in rows:
        if r["avg_connections"] is None or r["avg_cpu"] is None:
            assert r["quiet"] is False


END = dt.datetime(2025, 3, 29)


def mean(values):
    return sum(values) / len(values) if values else None


def near(a, b):
    return a is b or abs(a - b) <= 1e-9 * max(1, abs(b))


def test_latest_metric(spark, sf):
    buckets = collections.defaultdict(list)
    for entity, metric, bucket, value in read_rows(sf, "metric_points", "entity, metric, epoch(ts)::bigint // 300 * 300, value"):
        if value is not None:
            buckets[entity, metric, bucket].append(value)
    newest = {(e, m): max(b for x, y, b in buckets if (x, y) == (e, m)) for e, m, _ in buckets}
    found = {(r.entity, r.metric): r for r in M.latest_metric(spark, sf).collect()}
    assert found.keys() == newest.keys()
    for (entity, metric), bucket in newest.items():
        r, values = found[entity, metric], buckets[entity, metric, bucket]
        assert r.bucket_start == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=bucket)
        assert near(r.value, sum(values) if metric.endswith("Records") else mean(values))


def test_quiet_hours_are_means_of_hourly_means(spark, sf):
    hourly = collections.defaultdict(list)
    for entity, metric, ts, value in read_rows(sf, "metric_points", "entity, metric, ts::timestamp, value"):
        if entity == "warehouse-main" and value is not None and END - dt.timedelta(days=7) <= ts < END:
            hourly[metric, ts.replace(minute=0, second=0, microsecond=0)].append(value)
    figure = lambda metric, hour: mean([mean(v) for (m, t), v in hourly.items() if m == metric and t.hour == hour])
    seen = 0
    for r in M.quiet_hours(spark, sf).collect():
        connections, cpu, network = (figure(m, r.hour) for m in ("DatabaseConnections", "CPUUtilization", "NetworkReceiveThroughput"))
        assert near(r.avg_connections, connections) and near(r.avg_cpu, cpu) and near(r.avg_network_mb, network and network / 2**20)
        assert r.quiet == (connections is not None and cpu is not None and connections < 5 and cpu < 20)
        seen += connections is not None
    assert seen


def device_logs(sf, hours):
    end = int(END.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = read_rows(sf, "log_lines", "log_group, log_stream, ts_millis, message")
    return [r[1:] for r in rows if r[0] == "/fn/device-hook-receiver" and end - hours * 3_600_000 <= r[2] < end]


def at(millis):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)


def test_last_errors_in_logs(spark, sf):
    logs = spark.read.parquet(f"{sf}/log_lines.parquet").where("log_group = '/fn/device-hook-receiver'")
    for hours, words in ((72, ("ERROR", "Task timed out")), (2400, ("ERROR", "Task timed out")), (2400, ("e",))):
        errors = [r for r in device_logs(sf, hours) if any(w in r[2] for w in words)]
        errors.sort(key=lambda r: (-r[1], r[0], r[2]))
        found = [tuple(r) for r in filter_logs(logs, END, hours, words).orderBy("rank").collect()]
        assert found == [(i, s, at(t), m) for i, (s, t, m) in enumerate(errors[:50], 1)]
    assert len(found) == 50


def test_latest_log_streams(spark, sf):
    streams = collections.defaultdict(list)
    for stream, millis, message in device_logs(sf, 24):
        streams[stream].append((-millis, message))
    first = sorted(streams, key=lambda s: (min(streams[s])[0], s))[:5]
    want = [(s, i, j, at(-t), m) for i, s in enumerate(first, 1) for j, (t, m) in enumerate(sorted(streams[s])[:10], 1)]
    assert [tuple(r) for r in M.latest_log_streams(spark, sf).collect()] == want and want
