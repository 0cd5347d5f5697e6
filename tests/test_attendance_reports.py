"""Attendance reports by school and student, against plain Python."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from sluice.operators import attendance as T
from sluice.plans import attendance_jobs


def test_school_days_add_up_to_days(spark, sf):
    by_school = attendance_jobs.attendance_school_daily(spark, sf).groupBy("attendance_date").agg(F.sum("records"), F.sum("absences"))
    by_day = attendance_jobs.daily_attendance(spark, sf).select("attendance_date", "records")
    found = {r[0]: r[1] for r in by_school.collect()}
    assert found and found == {r[0]: r[1] for r in by_day.collect()}


def test_chronic_absence_counts_days(spark, sf):
    rows = T.one_landed_row_per_id(attendance_jobs.landing(spark, sf))
    days = defaultdict(lambda: defaultdict(list))
    for r in rows.collect():
        if r.attendance_date:
            days[r.student_id][r.attendance_date].append(r.is_absent)
    want = {s: (len(d), n := sum(2 * sum(x) >= len(x) for x in d.values()), 10 * n >= len(d)) for s, d in days.items()}
    assert {r.student_id: (r.days, r.absent_days, r.chronic) for r in T.chronic_absence(rows).collect()} == want


def test_one_row_per_id_and_its_ties(spark):
    # landed rows made up for this test
    rows = [(1, "03-07-2025", "2025-03-08T00:00:00Z", 5, 9, "P"), (1, "3-6-2025", None, 5, 9, "P"), (1, "03-06-2025", "2025-03-07T00:00:00Z", 5, 8, "P"),
            (1, "03-06-2025", "2025-03-07T00:00:00Z", 5, 8, " absent\t"[:7]), (2, None, None, 1, 1, None), (None, "03-06-2025", None, 1, 1, "A")]
    df = spark.createDataFrame(rows, "id long, date string, modifiedOn string, schoolId long, studentId long, attendanceStatus string")
    found = {r.id: (r.student_id, r.attendance_date, r.is_absent) for r in T.one_landed_row_per_id(df).collect()}
    assert found == {1: (8, dt.date(2025, 3, 6), False), 2: (1, None, False)}


def test_versions_between(spark, sf):
    all_versions = attendance_jobs.attendance_scd2(spark, sf).collect()
    start, end = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    want = {(r.id, r.version) for r in all_versions if r.valid_from <= end and (r.valid_to is None or r.valid_to > start)}
    found = attendance_jobs.attendance_versions_between(spark, sf)
    assert {(r.id, r.version) for r in found.collect()} == want and found.where("id = -1").count() == 0
