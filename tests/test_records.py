"""Transport-record decoding, intake parsing and archive profiling against brute force."""

import base64
import binascii
import collections
import json
import zlib

from sluice.plans import archive_jobs, recruiting_jobs, transport_jobs
from tests.conftest import read_rows


def strict(data):
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "ProcessingFailed", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "ProcessingFailed", None
    if text.strip() == "":
        return "Dropped", None
    lines = [l for l in text.split("\n") if l.strip()]
    try:
        [json.loads(l) for l in lines]
    except ValueError:
        return "ProcessingFailed", None
    return "Ok", len(lines)


def lenient(data):
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "ProcessingFailed", None
    if raw[:2] == b"\x1f\x8b":
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            raw = d.decompress(raw) + d.flush()
        except zlib.error:
            return "ProcessingFailed", None
        if not d.eof:
            return "ProcessingFailed", None
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            return "ProcessingFailed", None
    else:
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
    try:
        v = json.loads(text)
        return "Ok", "object" if isinstance(v, dict) else "json"
    except ValueError:
        return "Ok", "wrapped"


def test_decode_strict(spark, sf, tmp_path):
    recs = read_rows(sf, "delivery_records", "record_id, data")
    got = {r["record_id"]: r for r in transport_jobs.decode_delivery_records(spark, sf, out=str(tmp_path)).collect()}
    for rid, data in recs:
        result, lines = strict(data)
        assert got[rid]["result"] == result, rid
        assert got[rid]["lines"] == lines
        if result != "Ok":
            assert got[rid]["out_data"] == data


def test_decode_lenient(spark, sf):
    recs = read_rows(sf, "delivery_records", "record_id, data")
    got = {r["record_id"]: (r["result"], r["kind"]) for r in transport_jobs.decode_delivery_lenient(spark, sf).collect()}
    assert got == {rid: lenient(data) for rid, data in recs}


def payload_of(event):
    try:
        ev = json.loads(event)
    except ValueError:
        return None
    if not isinstance(ev, dict) or "body" not in ev:
        return ev
    body = ev["body"]
    if body is None:
        return {}
    if isinstance(body, str):
        if body.strip() == "":
            return {}
        try:
            return json.loads(body)
        except ValueError:
            return None
    return body


def test_parse_request_body(spark, sf):
    hooks = read_rows(sf, "hook_requests", "request_id, event")
    want = collections.Counter("ok" if payload_of(e) is not None else "rejected" for _, e in hooks)
    got = collections.Counter(r["status"] for r in recruiting_jobs.parse_request_body(spark, sf).collect())
    assert got == want


def test_backfill_counts(spark, sf, tmp_path):
    raw = read_rows(sf, "recruit_raw", "table_name, id")
    live = read_rows(sf, "recruit_live", "table_name, id")
    live_ids = {(t, i) for t, i in live}
    live_tables = {t for t, _ in live}
    got = {r["table_name"]: r for r in recruiting_jobs.backfill_recruiting(spark, sf, out=str(tmp_path)).collect()}
    for t in {t for t, _ in raw}:
        missing = {i for tt, i in raw if tt == t and i is not None and (t, i) not in live_ids}
        if t in live_tables:
            assert got[t]["status"] == "ok" and got[t]["missing_ids"] == len(missing) == got[t]["inserted"]
        else:
            assert got[t]["status"] == "error" and got[t]["inserted"] is None


def test_field_presence_and_missing(spark, sf):
    docs = read_rows(sf, "alert_archive", "document")
    recs = []
    for (d,) in docs:
        try:
            v = json.loads(d)
        except ValueError:
            continue
        if isinstance(v, dict):
            recs.append(v["payload"] if isinstance(v.get("payload"), dict) else v)
    keys = collections.Counter(k for r in recs for k in r)
    got = {r["key"]: r["records"] for r in archive_jobs.field_presence(spark, sf).collect()}
    assert got == dict(keys)
    miss = {r["key"]: r["missing"] for r in archive_jobs.missing_required(spark, sf).collect()}
    assert miss == {k: len(recs) - keys.get(k, 0)
                    for k in ["version", "organizationId", "networkId", "deviceSerial", "alertType"]}
