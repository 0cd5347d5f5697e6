"""The paged API source against a page-by-page walk, with a fetcher that serves pages from memory."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import fetch_jobs
from sluice.sources.paged_api import api_pages
from sluice.sources.tables import read_if_there


def page(ids, paging=None, date="02-03-2025"):
    listed = [{"id": i, "studentId": i, "date": date, "meetingTime": {"id": 5}} for i in ids]
    return json.dumps(listed if paging is None else {"periodAttendanceList": listed, "pagingInfo": paging})


# answers made up for this test: (status, body) of each school's pages
ANSWERS = {
    1: [(200, page(range(100, 150), {"pageCount": 2})), (200, page(range(150, 160), {"pageCount": 2})), (200, page([999], {"pageCount": 2}))],
    2: [(200, page(range(200, 250))), (200, page(range(250, 253))), (200, page([999]))],  # bare lists; the short one is the last
    3: [(404, "no such school")],
    4: [(401, "refused")],
    5: [(200, page(range(500, 550), {"totalPages": 9})), (200, page([], {"totalPages": 9})), (200, page([999], {"totalPages": 9}))],
    6: [(200, '{"periodAttendanceList": [{"id": 600}]}'), (200, page([999]))],  # no paging info
    7: [(200, page(range(700, 750), {"pageCount": 2})), (503, "busy"), (200, page([999]))],
    8: [(200, "<html>"), (200, page([999]))],
}
PAGES = {1: 2, 2: 2, 3: 1, 4: 1, 5: 2, 6: 1, 7: 2, 8: 1}


def serve(folder, passes=()):
    """A fetcher that notes each request in a file. The first two requests for a page of the schools in `passes` fail."""

    def fetch(school, page_no):
        with open(os.path.join(folder, f"{school}-{page_no}"), "a+") as notes:
            notes.write("x")
            notes.seek(0)
            asked = len(notes.read())
        if school in passes and asked < 3:
            if asked == 1:
                raise ConnectionError("made up for this test")
            return 401, "try again"
        return ANSWERS[school][page_no - 1]

    return fetch


def requests(folder):
    return {tuple(map(int, name.split("-"))): os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)}


def test_pages_equal_a_walk_with_bounded_retries(spark, tmp_path):
    pages = api_pages(spark, list(ANSWERS), serve(str(tmp_path), passes=(2,)), pause=0.0)
    assert pages.rdd.getNumPartitions() == len(ANSWERS)
    found = {(r.school_id, r.page_no): (r.status_code, r.body) for r in pages.collect()}
    assert found == {(school, n + 1): ANSWERS[school][n] for school, many in PAGES.items() for n in range(many)}
    asked = requests(tmp_path)
    assert asked.keys() == found.keys()
    assert all(asked[key] == (3 if key[0] == 2 or found[key][0] in (401, 503) else 1) for key in asked)
    assert api_pages(spark, [], serve(str(tmp_path))).count() == 0


@pytest.fixture
def root(spark, tmp_path):
    """A district with the schools above, of which run r has already done the first."""
    path = f"{tmp_path}/root"
    spark.createDataFrame([(i,) for i in ANSWERS] + [(None,)], "school_id long").write.parquet(f"{path}/schools.parquet")
    spark.createDataFrame([(1, "r"), (2, "other")], "school_id long, run_id string").write.parquet(f"{path}/fetch_ledger.parquet")
    spark.createDataFrame([], "schoolId long, date string").write.parquet(f"{path}/attendance_landing.parquet")
    return path


def test_a_fetch_lands_finished_schools_and_leaves_failed_ones_pending(spark, root, tmp_path):
    out, first, second = f"{tmp_path}/out", tmp_path / "first", tmp_path / "second"
    first.mkdir()
    second.mkdir()
    landed = fetch_jobs.fetch_from_api(spark, root, out, "r", serve(str(first)), pause=0.0)
    ids = {*range(200, 253), *range(500, 550), 600}
    assert sorted(r.id for r in landed.collect()) == sorted(ids)
    assert {school for school, _ in requests(first)} == {2, 3, 4, 5, 6, 7, 8}
    ledger = {r.school_id: r.records for r in read_if_there(spark, f"{out}/ledger").collect()}
    assert ledger == {2: 53, 3: 0, 5: 50, 6: 1, 8: 0}
    assert fetch_jobs.fetch_from_api(spark, root, out, "r", serve(str(second)), pause=0.0).count() == 0
    assert {school for school, _ in requests(second)} == {4, 7}
    assert spark.read.parquet(f"{out}/landing_parquet").where(F.col("id") == 999).count() == 0
