"""Alert loading and reports against a brute-force reading of the same lines."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sluice.operators import alerts as A
from sluice.plans import alert_jobs
from tests.conftest import read_rows

AS_OF = "2025-03-29T00:00:00Z"
WIDTH = {name: width for name, _, _, width in A.ALERT_FIELDS}


def cut(s, width):
    if s is None or s.strip() == "":
        return None
    while width is not None and len(s.encode()) > width:
        s = s[:-1]
    return s


def ts(s):
    if not isinstance(s, str) or not s.strip():
        return None
    d = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None) if d.tzinfo else d


def brute_load(lines):
    """Status per (file, line) and the expected values of a few columns of loaded rows."""
    out = {}
    for fp, ln, line in lines:
        if line.strip() == "":
            out[(fp, ln)] = ("skipped", None)
            continue
        try:
            rec = json.loads(line)
        except ValueError:
            out[(fp, ln)] = ("rejected", None)
            continue
        if not isinstance(rec, dict):
            out[(fp, ln)] = ("rejected", None)
            continue
        alert = rec["payload"] if isinstance(rec.get("payload"), dict) else rec
        data = alert.get("alertData") if isinstance(alert.get("alertData"), dict) else {}
        trig = data.get("triggerData") if isinstance(data.get("triggerData"), list) else []
        first = trig[0] if trig and isinstance(trig[0], dict) else {}
        t = first.get("trigger") if isinstance(first.get("trigger"), dict) else {}
        started = data.get("startedAlerting")
        if isinstance(started, str):
            started = {"true": True, "false": False}.get(started.strip().lower())
        tags = alert.get("networkTags")
        out[(fp, ln)] = ("loaded", {
            "device_name": cut(alert.get("deviceName"), WIDTH["device_name"]),
            "network_name": cut(alert.get("networkName"), WIDTH["network_name"]),
            "alert_id": cut(alert.get("alertId"), 100),
            "occurred_at": ts(alert.get("occurredAt")),
            "sent_at": ts(alert.get("sentAt")),
            "alert_config_id": data.get("alertConfigId"),
            "started_alerting": started,
            "trigger_type": cut(t.get("type"), 50),
            "trigger_sensor_value": t.get("sensorValue"),
            "lambda_request_id": cut(rec.get("lambda_request_id"), 100),
            "network_tags": [] if tags is None else tags,
        })
    return out


@pytest.fixture(scope="module")
def lines(sf):
    return read_rows(sf, "alert_lines", "file_path, line_no, line")


def test_ingest_matches_brute_force(spark, sf, lines):
    expected = brute_load(lines)
    load = alert_jobs.alert_load(spark, sf)
    got = {(r["file_path"], r["line_no"]): r for r in load.staged.select(
        "file_path", "line_no", "status", "device_name", "network_name", "alert_id", "occurred_at", "sent_at",
        "alert_config_id", "started_alerting", "trigger_type", "trigger_sensor_value", "lambda_request_id",
        "network_tags").collect()}
    assert set(got) == set(expected)
    for key, (status, values) in expected.items():
        row = got[key]
        assert row["status"] == status, key
        if values:
            for col, want in values.items():
                have = json.loads(row[col]) if col == "network_tags" else row[col]
                assert have == want, (key, col, have, want)


def test_counts_add_up_and_ids_unique(spark, sf, lines):
    load = alert_jobs.alert_load(spark, sf)
    c = load.counts().first()
    assert c["loaded"] + c["skipped"] + c["rejected"] == c["total"] == len(lines)
    rows = load.rows()
    assert rows.select("id").distinct().count() == rows.count()


def test_ingest_job_writes_all_outputs(spark, sf, tmp_path):
    out = str(tmp_path / "alerts")
    table = alert_jobs.ingest_alert_lines(spark, sf, out=out)
    counts = spark.read.parquet(f"{out}/load_counts").first()
    assert table.count() == counts["loaded"]
    assert spark.read.parquet(f"{out}/rejections").count() == counts["rejected"]
    assert spark.read.parquet(f"{out}/notices").where("kind = 'unknown_schema'").count() > 0
    again = alert_jobs.reload_alert_table(spark, sf, out=out)
    assert again.count() == counts["loaded"]


def test_classify_edge_cases(spark):
    # Made-up alert lines for the schema rules.
    docs = [
        ("a", 1, '{"version": "0.1"}'),
        ("a", 2, '{"version": 0.1}'),
        ("a", 3, '{"organizationId": null, "networkId": null, "deviceSerial": null, "alertType": null}'),
        ("a", 4, '{}'),
        ("a", 5, '{"payload": "{\\"version\\": \\"0.1\\"}", "timestamp": "x"}'),
        ("a", 6, '[1, 2]'),
        ("a", 7, '   '),
    ]
    df = spark.createDataFrame(docs, "file_path string, line_no int, line string")
    load = A.stage_alert_lines(df, AS_OF)
    got = {r["line_no"]: (r["schema_version"], r["missing_keys"]) for r in A.classify(load.staged, load.keys).collect()}
    assert got[1][0] == "v0.1" and got[2][0] == "unknown" and got[3] == ("v0.1", []) and got[4][0] == "unknown"
    assert got[5][0] == "unknown"
    assert 6 not in got and 7 not in got
    status = {r["line_no"]: r["status"] for r in load.staged.select("line_no", "status").collect()}
    assert status[6] == "rejected" and status[7] == "skipped"


def test_typing_edge_cases(spark):
    # Made-up payloads: blanks, byte widths, exact longs, text booleans, bad times.
    docs = [
        ("b", 1, json.dumps({"payload": {"deviceName": "\t", "deviceModel": "aé€" * 30, "alertTypeId": "x",
                                         "alertData": {"alertConfigId": 900719925474099301, "startedAlerting": "true",
                                                       "triggerData": [{"trigger": None}, {"trigger": {"type": "t"}}]}}})),
        ("b", 2, json.dumps({"occurredAt": "not a time"})),
        ("b", 3, json.dumps({"alertData": {"startedAlerting": "maybe"}})),
    ]
    df = spark.createDataFrame(docs, "file_path string, line_no int, line string")
    load = A.stage_alert_lines(df, AS_OF)
    rows = {r["line_no"]: r for r in load.staged.collect()}
    r1 = rows[1]
    assert r1["status"] == "loaded" and r1["device_name"] is None
    assert len(r1["device_model"].encode()) <= 50 and r1["device_model"].startswith("aé€")
    assert r1["alert_config_id"] == 900719925474099301 and r1["started_alerting"] is True
    assert r1["trigger_type"] is None and r1["network_tags"] == "[]"
    assert rows[2]["status"] == "rejected" and rows[2]["column_name"] == "occurred_at"
    assert rows[3]["status"] == "rejected" and rows[3]["column_name"] == "started_alerting"
    kinds = {r["kind"] for r in load.notices().where("line_no = 1").collect()}
    assert kinds == {"unknown_schema", "flatten_error"}


def test_reports_against_brute_force(spark, sf, lines):
    expected = brute_load(lines)
    loaded = [v for s, v in expected.values() if s == "loaded"]
    by_device = collections.Counter(v["device_name"] for v in loaded)
    got = {r["device_name"]: r["alert_count"] for r in alert_jobs.alerts_by_device(spark, sf).collect()}
    assert got == dict(by_device)
    floor = dt.datetime(2025, 3, 22)
    hours = collections.defaultdict(list)
    for v in loaded:
        if v["trigger_type"] == "temperature" and v["occurred_at"] and v["occurred_at"] >= floor:
            hours[(v["device_name"], v["occurred_at"].replace(minute=0, second=0, microsecond=0))].append(
                v["trigger_sensor_value"])
    got = {(r["device_name"], r["hour"]): r for r in alert_jobs.hourly_temperature(spark, sf).collect()}
    assert set(got) == set(hours)
    for k, vals in hours.items():
        vals = [x for x in vals if x is not None]
        assert got[k]["readings"] == len(vals)
        if vals:
            assert got[k]["max_temp_celsius"] == max(vals)
            assert abs(got[k]["avg_temp_celsius"] - sum(vals) / len(vals)) < 1e-9


def test_dedup_keeps_first_delivery(spark, sf, lines):
    expected = brute_load(lines)
    env = {}
    for fp, ln, line in lines:
        try:
            rec = json.loads(line)
            env[(fp, ln)] = rec.get("timestamp") if isinstance(rec, dict) else None
        except ValueError:
            pass
    groups = collections.defaultdict(list)
    free = 0
    for key, (status, v) in expected.items():
        if status != "loaded":
            continue
        if v["alert_id"] is None:
            free += 1
            continue
        t = ts(env.get(key))
        groups[v["alert_id"]].append(((t is None, t or dt.datetime.min, v["lambda_request_id"] is None,
                                       v["lambda_request_id"] or "", key), v))
    got = alert_jobs.dedup_alerts(spark, sf).collect()
    assert len(got) == len(groups) + free
    by_id = {r["alert_id"]: r for r in got if r["alert_id"] is not None}
    for aid, rows in groups.items():
        first = min(rows, key=lambda x: x[0])[1]
        assert by_id[aid]["lambda_request_id"] == first["lambda_request_id"]
        assert by_id[aid]["copies"] == len(rows)


def test_temperature_fahrenheit_rounding(spark):
    from sluice.operators.alert_reports import fahrenheit
    df = spark.createDataFrame([(20.0,), (-40.0,), (21.115,), (None,)], "c double")
    got = [r[0] for r in df.select(fahrenheit(F.col("c"))).collect()]
    assert got[:2] == [68.0, -40.0] and got[3] is None
    assert got[2] == 70.01
