"""Paging rules of the attendance fetch against a page-by-page walk in Python."""

import collections
import json

from sluice.plans import fetch_jobs
from tests.conftest import read_rows


def walk(pages, page_size=50):
    """Per (run, school): (failed, records, pages consumed), requesting pages in order."""
    out = {}
    for key, rows in pages.items():
        rows = sorted(rows)
        if any(status == 401 for _, status, _ in rows):
            out[key] = (True, 0, len(rows))
            continue
        records, used = 0, 0
        for page_no, status, body in rows:
            used += 1
            if status != 200:
                break
            try:
                v = json.loads(body)
            except ValueError:
                break
            if isinstance(v, list):
                recs, declared, bare, paging = v, None, True, None
            elif isinstance(v, dict):
                recs = v.get("periodAttendanceList") if isinstance(v.get("periodAttendanceList"), list) else []
                paging = v.get("pagingInfo")
                declared = (paging or {}).get("pageCount", (paging or {}).get("totalPages")) \
                    if isinstance(paging, dict) else None
                bare = False
            else:
                break
            records += len(recs)
            if (not recs or (declared is not None and page_no >= declared)
                    or (bare and len(recs) < page_size) or (not bare and not isinstance(paging, dict))):
                break
        out[key] = (False, records, used)
    return out


def test_run_summary_matches_page_walk(spark, sf, tmp_path):
    pages = collections.defaultdict(list)
    for run, school, page_no, status, body in read_rows(sf, "attendance_pages",
                                                        "run_id, school_id, page_no, status_code, body"):
        pages[(run, school)].append((page_no, status, body))
    walked = walk(pages)
    got = {r["run_id"]: r for r in fetch_jobs.run_summary(spark, sf, out=str(tmp_path)).collect()}
    for run in {k[0] for k in walked}:
        per = [v for k, v in walked.items() if k[0] == run]
        row = got[run]
        assert row["schools"] == len(per)
        assert row["failed"] == sum(1 for f, _, _ in per if f)
        assert row["with_data"] == sum(1 for f, n, _ in per if not f and n > 0)
        assert row["records"] == sum(n for f, n, _ in per if not f)
        assert row["pages"] == sum(p for _, _, p in per)
