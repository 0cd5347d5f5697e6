"""Jobs that append to a table of their own: what they write, equal after a second run; and reports against plain counts."""

import base64
import json
from collections import Counter, defaultdict

import pytest
from sluice.operators import pages as P
from sluice.plans import alert_jobs, archive_jobs, fetch_jobs, transport_jobs


def rows(df):
    return sorted(map(str, df.collect()))


def parsed(text):
    """A JSON object, or None."""
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


@pytest.fixture(scope="module")
def lines(spark, sf):
    return spark.read.parquet(f"{sf}/alert_lines.parquet").collect()


def test_compact_table_and_failed_lines(spark, sf, tmp_path, lines):
    first = alert_jobs.compact_alert_rows(spark, sf, out=str(tmp_path))
    good = [r for r in lines if parsed(r.line) is not None]
    assert first.count() == len(good)
    assert Counter(r.device_serial for r in first.collect()) == Counter(
        (p.get("deviceSerial") or "") if isinstance(p := parsed(r.line).get("payload"), dict) else "" for r in good)
    again = alert_jobs.compact_alert_rows(spark, sf, out=str(tmp_path))
    assert rows(again) == rows(first)
    failed = spark.read.parquet(f"{tmp_path}/compact_failed").collect()
    assert Counter(r.line for r in failed) == Counter(r.line for r in lines if parsed(r.line) is None)


def test_exploded_triggers(spark, sf, tmp_path, lines):
    want = Counter()
    for r in lines:
        payload = (parsed(r.line) or {}).get("payload")
        if isinstance(payload, dict):
            data = payload.get("alertData")
            triggers = data.get("triggerData") if isinstance(data, dict) else None
            for i, t in enumerate(triggers) if isinstance(triggers, list) and triggers else [(None, {})]:
                want[payload.get("alertId"), i, t.get("conditionId")] += 1
    found = alert_jobs.explode_alert_triggers(spark, sf, out=str(tmp_path))
    assert Counter((r.alert_id, r.trigger_index, r.condition_id) for r in found.collect()) == want
    assert alert_jobs.explode_alert_triggers(spark, sf, out=str(tmp_path)).count() == sum(want.values())


def test_lenient_output(spark, tmp_path):
    # records made up for this test
    texts = {"a": b'{"x":1,"processed_at":"old"}', "b": b"[1]", "c": b"plain", "d": None}
    data = [(k, "%%%" if t is None else base64.b64encode(t).decode()) for k, t in texts.items()]
    spark.createDataFrame(data, "record_id string, data string").write.parquet(f"{tmp_path}/delivery_records.parquet")
    for _ in range(2):
        transport_jobs.decode_delivery_lenient(spark, str(tmp_path), "2025-03-29T00:00:00Z", str(tmp_path))
    found = {r.record_id: r for r in spark.read.parquet(f"{tmp_path}/lenient").collect()}
    stamped = json.loads(found["a"].output)
    assert stamped["x"] == 1 and stamped["processed_at"].startswith("2025-03-29T00:00:00")
    assert (json.loads(found["b"].output), json.loads(found["c"].output)) == ([1], {"raw_data": "plain"})
    assert (found["d"].result, found["d"].output, found["d"].data, found["a"].data) == ("ProcessingFailed", None, "%%%", None)
    assert spark.read.parquet(f"{tmp_path}/lenient").count() == 4


def test_fetch_fills_the_root_that_a_stopped_run_left_short(spark, sf, tmp_path):
    root = f"{tmp_path}/root"  # the captured pages, with nothing landed and no school finished
    for name, kept in (("attendance_pages", "true"), ("schools", "true"), ("fetch_ledger", "false"), ("attendance_landing", "false")):
        spark.read.parquet(f"{sf}/{name}.parquet").where(kept).write.parquet(f"{root}/{name}.parquet")
    whole = fetch_jobs.fetch_attendance(spark, root, f"{tmp_path}/whole").count()
    assert whole > 0
    # a run that stopped after the first write: only the JSON files are there
    spark.read.json(f"{tmp_path}/whole/landing_json").write.partitionBy("year", "month", "day").json(f"{tmp_path}/short/landing_json")
    assert fetch_jobs.fetch_attendance(spark, root, f"{tmp_path}/short").count() == whole
    for form in ("json", "parquet"):
        assert spark.read.format(form).load(f"{tmp_path}/short/landing_{form}").count() == whole
    assert fetch_jobs.fetch_attendance(spark, root, f"{tmp_path}/short").count() == 0


def test_flattening_takes_any_key_and_large_numbers(spark):
    texts = ['{"a":{"x y":1,"p.q":2},"n":12345678901234567890,"e":{},"l":[1]}']  # made up for this test
    records = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("parse_json(t) as record")
    found = P.flatten_records(records, P.flatten_schema(records)).first().asDict()
    assert {k: str(v) for k, v in found.items()} == {
        "a_x y": "1", "a_p.q": "2", "n": "12345678901234567890", "e": "{}", "l": "[1]"}


def test_archive_errors_are_texts_that_do_not_parse(spark, tmp_path):
    documents = ["", "\n", "[1]", '{"a":', '{"alertType":"x"}']  # made up for this test
    spark.createDataFrame([(str(i), d) for i, d in enumerate(documents)], "object_key string, document string").selectExpr(
        "object_key", "timestamp'2025-01-06' as stored_at", "document").write.parquet(f"{tmp_path}/alert_archive.parquet")
    totals = archive_jobs.alert_archive_profile(spark, str(tmp_path)).where("section = 'totals'").collect()
    assert {r.name: r.records for r in totals} == {"documents": 5, "errors": 1}


def test_threshold_notices(spark, sf):
    table = alert_jobs.alert_table(spark, sf).collect()
    want = Counter(("critical", r.lambda_request_id, None) for r in table if r.alert_level == "critical") + Counter(
        ("temperature", r.lambda_request_id, r.trigger_sensor_value) for r in table
        if r.trigger_type == "temperature" and (r.trigger_sensor_value or 0) > 30)
    found = alert_jobs.threshold_alerts(spark, sf)
    assert Counter((r.reason, r.lambda_request_id, r.value) for r in found.collect()) == want
