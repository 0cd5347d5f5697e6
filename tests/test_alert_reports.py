"""Reports over the alert table against plain Python over its rows, whose typing has tests of its own."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import alerts as A
from sluice.plans import alert_jobs

AS_OF = dt.datetime(2025, 3, 29)
WEEK = AS_OF - dt.timedelta(days=7)


@pytest.fixture(scope="module")
def alerts(spark, sf):
    return alert_jobs.alert_table(spark, sf).collect()


def rows(df):
    return [tuple(r) for r in df.collect()]


def alike(found, want):
    assert sorted(map(str, found)) == sorted(map(str, want)) and want


def test_counts_by_type_and_device(spark, sf, alerts):
    types, devices = defaultdict(list), defaultdict(list)
    for r in alerts:
        types[r.alert_type].append(r.occurred_at)
        if r.occurred_at and r.occurred_at >= WEEK:
            devices[r.device_name, r.device_model, r.network_name].append(r.occurred_at)
    known = lambda times: [t for t in times if t]
    found = rows(alert_jobs.alert_type_summary(spark, sf))
    alike(found, [(k, len(v), min(known(v), default=None), max(known(v), default=None)) for k, v in types.items()])
    assert [r[1] for r in found] == sorted((r[1] for r in found), reverse=True)
    alike(rows(alert_jobs.device_health(spark, sf)), [(*k, len(v), max(v)) for k, v in devices.items()])


def test_completeness_and_ranges(spark, sf, alerts):
    times = [r.occurred_at for r in alerts if r.occurred_at]
    filled = [sum(r[c] is not None for r in alerts) for c in ("device_name", "alert_type", "trigger_type", "payload_json")]
    assert rows(alert_jobs.load_completeness(spark, sf)) == [(len(alerts), *filled, min(times), max(times))]
    day = dt.timedelta(days=1)
    ranges = {"since_midnight": (AS_OF - day, dt.datetime.max), "one_day": (dt.datetime(2025, 2, 14), dt.datetime(2025, 2, 15) - dt.timedelta(microseconds=1)),
              "range": (dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1) - dt.timedelta(microseconds=1))}
    inside = {name: [t for t in times if a <= t <= b] for name, (a, b) in ranges.items()}
    alike(rows(alert_jobs.range_count(spark, sf)), [(n, len(t), min(t, default=None), max(t, default=None)) for n, t in inside.items()])


def test_recent_temperature_and_latest(spark, sf, alerts):
    columns = ("device_name", "device_model", "network_name", "alert_type", "alert_level", "trigger_type", "trigger_sensor_value", "occurred_at", "ingestion_timestamp")
    recent = rows(alert_jobs.recent_alerts(spark, sf))
    alike(recent, [tuple(r[c] for c in columns) for r in alerts if r.occurred_at and r.occurred_at >= WEEK])
    assert [r[7] for r in recent] == sorted((r[7] for r in recent), reverse=True)
    warm = alert_jobs.temperature_alerts(spark, sf).collect()
    alike([(r.device_name, r.temperature_celsius, r.occurred_at) for r in warm],
          [(r.device_name, r.trigger_sensor_value, r.occurred_at) for r in alerts if r.trigger_type == "temperature"])
    assert all(r.temperature_celsius is None or abs(r.temperature_fahrenheit - (r.temperature_celsius * 1.8 + 32)) < 0.0051 for r in warm)
    last = lambda x: (x is None, x or "")
    newest = sorted((r for r in alerts if r.occurred_at),
                    key=lambda r: (dt.datetime.max - r.occurred_at, last(r.lambda_request_id), last(r.device_serial), last(r.alert_type_id), last(r.alert_level)))
    assert rows(alert_jobs.latest_alerts(spark, sf)) == [
        (i, r.occurred_at, r.lambda_request_id, r.device_serial, r.alert_type_id, r.alert_level) for i, r in enumerate(newest[:20], 1)]


def test_secrets_and_contract(spark):
    # alerts and secrets made up for this test
    good = {"organizationId": "o", "networkId": "n", "deviceSerial": "s", "alertType": "t", "occurredAt": "2025-01-01T00:00:00Z", "sharedSecret": "Key 1"}
    cases = [(good, True, []), ({**good, "sharedSecret": "key 1"}, False, []), ({**good, "sharedSecret": None, "networkId": " "}, False, ["missing:networkId"]),
             ({"payload": {**good, "occurredAt": "soon", "alertData": {"alertConfigId": "7", "startedAlerting": 1}}, "sharedSecret": "no"}, True,
              ["type:alertConfigId", "type:occurredAt", "type:startedAlerting"]),
             ({**good, "deviceName": "é" * 101}, True, ["width:deviceName"]), ([], None, None)]
    lines = spark.createDataFrame([("f", i, json.dumps(c[0])) for i, c in enumerate(cases)], "file_path string, line_no int, line string")
    load = A.stage_alert_lines(lines, "2025-03-29T00:00:00Z")
    want = {i: c[1:] for i, c in enumerate(cases) if c[1] is not None}
    assert {r.line_no: r.secret_ok for r in A.secret_check(load.staged, load.keys, "Key 1").collect()} == {i: ok for i, (ok, _) in want.items()}
    assert {r.line_no: r.violations for r in A.validate_contract(load.staged, load.keys).collect()} == {i: v for i, (_, v) in want.items()}


def test_repair_fills_broken_rows_only(spark, odd, tmp_path):
    before = A.naive_rows(spark.read.parquet(f"{odd}/alert_lines.parquet"), AS_OF).drop("id", "file_path", "line_no")
    place = lambda r: (r.payload_json, r.lambda_request_id, r.timestamp)
    broken = [r for r in before.collect() if r.payload_json is not None and (r.device_name is None or r.alert_type is None)]
    after = alert_jobs.repair_alert_columns(spark, odd, out=str(tmp_path))
    assert after.count() == before.count() == after.select("id").distinct().count()
    repaired = defaultdict(list)
    for r in after.collect():
        repaired[place(r)].append(r)
    for r in broken:
        alert = json.loads(r.payload_json)
        for fixed in repaired[place(r)]:
            for column, key in (("device_serial", "deviceSerial"), ("alert_type_id", "alertTypeId"), ("network_id", "networkId")):
                text = alert.get(key)
                assert fixed[column] == (text if isinstance(text, str) and text.strip() else None if text is None or isinstance(text, str) else fixed[column])
    whole = before.where(F.col("payload_json").isNull() | (F.col("device_name").isNotNull() & F.col("alert_type").isNotNull()))
    assert broken and whole.exceptAll(after.select(before.columns)).count() == 0
