"""Profiles of archived alerts against plain Python over the same documents."""

import datetime as dt
import json
from collections import Counter

import pytest

from sluice.plans import archive_jobs
from tests.conftest import read_rows

KINDS = {str: "string", bool: "boolean", int: "integer", float: "float", type(None): "null", dict: "object", list: "array"}


@pytest.fixture(scope="module")
def records(sf):
    found = {}
    for key, document in read_rows(sf, "alert_archive", "object_key, document"):
        try:
            value = json.loads(document)
        except ValueError:
            continue
        if isinstance(value, dict):
            found[key] = value["payload"] if isinstance(value.get("payload"), dict) else value
    return found


def test_types_of_fields(spark, sf, records):
    want = Counter((key, KINDS[type(value)]) for r in records.values() for key, value in r.items())
    found = archive_jobs.field_types(spark, sf).collect()
    assert {(r.key, r.json_type): r.records for r in found} == want
    assert all(r.nested == ((r.key, "object") in want) for r in found)


def test_distributions(spark, sf, records):
    def day(alert):
        try:
            return dt.datetime.fromisoformat(alert["occurredAt"]).astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
        except (KeyError, ValueError, TypeError):
            return "unknown"

    want = Counter()
    for r in records.values():
        want["alert_type", r.get("alertType") or "unknown"] += 1
        want["date", day(r)] += 1
        data = r.get("alertData")
        if isinstance(data, dict) and isinstance(data.get("triggerData"), list) and data["triggerData"]:
            trigger = data["triggerData"][0].get("trigger") or {}
            want["trigger_type", trigger.get("type") or "unknown"] += 1
    found = archive_jobs.value_distribution(spark, sf).collect()
    assert {(r.dimension, r.value): r.records for r in found} == want
    assert all(r.share == pytest.approx(r.records / len(records)) for r in found)


def test_first_alert_of_each_type(spark, sf, records):
    first = {}
    for key in sorted(records, key=str.encode, reverse=True):
        first[records[key].get("alertType") or "unknown"] = (key, records[key])
    assert {r.alert_type: (r.object_key, json.loads(r.payload)) for r in archive_jobs.sample_per_type(spark, sf).collect()} == first
