"""Attendance jobs against brute-force computations over the same landing rows."""

import collections
import datetime as dt

import pytest

from sluice.operators import attendance as T
from sluice.plans import attendance_jobs as J
from sluice.plans import fetch_jobs
from tests.conftest import read_rows


def mdy(s):
    if s is None:
        return None
    try:
        m, d, y = (int(x) for x in s.strip().split("-"))
        return dt.date(y, m, d)
    except ValueError:
        return None


def iso(s):
    if not s:
        return None
    d = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def land(sf):
    return read_rows(sf, "attendance_landing", "id, studentId, date, modifiedOn, attendanceStatus, year, month, day")


def test_one_row_per_id_earliest_date_then_latest_change(spark, sf, land):
    best = {}
    for id_, _, d, m, status, *_ in land:
        if id_ is None:
            continue
        key = (mdy(d) is None, mdy(d) or dt.date.min, iso(m) is None, -(iso(m) or dt.datetime.min).timestamp())
        if id_ not in best or key < best[id_][0]:
            best[id_] = (key, mdy(d), iso(m))
    got = {r["id"]: r for r in J.typed_table(spark, sf).collect()}
    assert set(got) == set(best)
    for id_, (_, d, m) in best.items():
        assert got[id_]["attendance_date"] == d and got[id_]["modified_on"] == m


def test_load_is_insert_only_and_rerun_adds_nothing(spark, sf, tmp_path):
    out = str(tmp_path / "att")
    first = J.load_attendance_typed(spark, sf, out=out).count()
    second = J.load_attendance_typed(spark, sf, out=out).count()
    assert first == second == J.typed_table(spark, sf).count()
    counts = spark.read.parquet(f"{out}/load_counts").orderBy("loaded_at").collect()
    assert counts[-1]["inserted"] == 0


def test_missing_dates_and_partitions(spark, sf, land):
    seen = {mdy(d) for _, _, d, *_ in land if mdy(d)}
    days = [dt.date(2025, 1, 6) + dt.timedelta(n) for n in range((dt.date(2025, 3, 28) - dt.date(2025, 1, 6)).days + 1)]
    got = [r[0] for r in J.missing_attendance_dates(spark, sf).collect()]
    assert got == [d for d in days if d not in seen]
    parts = collections.Counter((y, m, d) for *_, y, m, d in land)
    got = J.attendance_partitions(spark, sf).collect()
    assert [(r["year"], r["month"], r["day"]) for r in got] == sorted(parts)
    assert all(r["rows"] == parts[(r["year"], r["month"], r["day"])] for r in got)
    assert got[0]["partition"] == "%04d-%02d-%02d" % sorted(parts)[0]


def test_duplicates_and_health(spark, sf, land):
    n = collections.Counter(r[0] for r in land if r[0] is not None)
    got = {r["id"]: r["occurrences"] for r in J.duplicate_attendance_ids(spark, sf).collect()}
    assert got == {k: v for k, v in n.items() if v >= 2}
    health = J.attendance_health_report(spark, sf).collect()
    assert sum(r["rows"] for r in health) == len(land)
    assert sum(r["null_ids"] for r in health) == sum(1 for r in land if r[0] is None)


def test_versions_history(spark, sf, land):
    per_id = collections.defaultdict(set)
    for id_, _, _, m, *_ in land:
        if id_ is not None and iso(m):
            per_id[id_].add(iso(m))
    scd = J.attendance_scd2(spark, sf).collect()
    assert len(scd) == sum(len(v) for v in per_id.values())
    current = [r for r in scd if r["is_current"]]
    assert len(current) == len(per_id)
    for r in current:
        assert r["valid_from"] == max(per_id[r["id"]]) and r["version"] == len(per_id[r["id"]])


def test_upsert_rules(spark):
    # Made-up target and source rows: equal, later, null and new source times.
    cols = T.TYPED_COLUMNS

    def row(id_, status, modified):
        base = {c: None for c in cols}
        base.update(id=id_, attendance_status=status, modified_on=modified)
        return tuple(base[c] for c in cols)
    schema = ", ".join(f"{c} {T.TYPED_TYPES.get(c, 'string')}" for c in cols)
    t0 = dt.datetime(2025, 2, 1)
    target = spark.createDataFrame([row(1, "P", t0), row(2, "P", t0), row(3, "P", t0), row(4, "P", t0)], schema)
    source = spark.createDataFrame([row(1, "A", t0), row(2, "A", t0 + dt.timedelta(hours=1)), row(3, "A", None),
                                    row(5, "T", t0)], schema)
    got = {r["id"]: (r["attendance_status"], r["action"]) for r in T.upsert_newer(target, source).collect()}
    assert got == {1: ("P", "kept"), 2: ("A", "replaced"), 3: ("P", "kept"), 4: ("P", "kept"), 5: ("T", "inserted")}


def test_pending_schools_and_fetch(spark, sf):
    schools = {r[0] for r in read_rows(sf, "schools", "school_id") if r[0] is not None}
    runs = {r[0] for r in read_rows(sf, "attendance_pages", "run_id")}
    done = {(r[0], r[1]) for r in read_rows(sf, "fetch_ledger", "run_id, school_id")}
    want = {(r, s) for r in runs for s in schools} - done
    got = {(r["run_id"], r["school_id"]) for r in fetch_jobs.pending_schools(spark, sf).collect()}
    assert got == want
    fetched = fetch_jobs.fetch_attendance(spark, sf)
    assert {(r["run_id"], r["schoolId"]) for r in fetched.collect()} <= want
