"""Queries compared with SQL stating their results, run by DuckDB over the same tables."""

import duckdb
import pytest

from sluice.plans import attendance_jobs, fetch_jobs, monitoring_jobs

TABLES = ["attendance_landing", "attendance_pages", "schools", "fetch_ledger", "log_lines"]

CASES = [
    (attendance_jobs.attendance_partitions, attendance_jobs.ATTENDANCE_PARTITIONS_SQL),
    (attendance_jobs.duplicate_attendance_ids, attendance_jobs.DUPLICATE_ATTENDANCE_IDS_SQL),
    (fetch_jobs.pending_schools, fetch_jobs.PENDING_SCHOOLS_SQL),
    (monitoring_jobs.error_signatures, monitoring_jobs.ERROR_SIGNATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in job(spark, root).collect())
    assert got == want
