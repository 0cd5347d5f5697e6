"""Loads that count as a whole: stopped at any write and repeated, reloaded, and with a caller's change to the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans import alert_jobs, recruiting_jobs, transport_jobs


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def lines(spark, odd):
    return spark.read.parquet(f"{odd}/alert_lines.parquet")


@pytest.fixture(scope="module")
def whole(spark, odd, tmp_path_factory):
    return rows(alert_jobs.ingest_alert_lines(spark, odd, out=str(tmp_path_factory.mktemp("whole"))))


def test_reload_takes_the_place_of_loads_and_replays(spark, odd, whole, tmp_path):
    out = str(tmp_path)
    replayed = alert_jobs.replay_alert_archive(spark, odd, out=out).count()
    assert alert_jobs.ingest_alert_lines(spark, odd, out=out).count() == replayed + len(whole)
    assert rows(alert_jobs.reload_alert_table(spark, odd, out=out)) == whole
    assert alert_jobs.ingest_alert_lines(spark, odd, out=out).count() == len(whole)
    assert alert_jobs.replay_alert_archive(spark, odd, out=out).count() == replayed + len(whole)


def test_a_callers_change_reaches_the_table(spark, odd, tmp_path):
    upper = lambda table: table.withColumn("device_name", F.upper("device_name")).withColumn("extra", F.lit(1))
    changed = alert_jobs.ingest_alert_lines(spark, odd, out=str(tmp_path), transform=upper)
    assert changed.where("device_name != upper(device_name)").count() == 0 < changed.where("device_name is not null").count()
    assert "extra" not in changed.columns


def test_intake_and_delivery_take_each_request_once(spark, sf, tmp_path):
    for job, tables in ((recruiting_jobs.receive_recruiting_hooks, ("raw_archive", "landing", "feed")),
                        (transport_jobs.decode_delivery_records, ("delivered", "errors", "decoded"))):
        out = f"{tmp_path}/{job.__name__}"
        result = rows(job(spark, sf, out=out))
        size = lambda: [spark.read.load(f"{out}/{t}", "json" if t == "landing" else "parquet").count() for t in tables]
        first = size()
        assert rows(job(spark, sf, out=out)) == result and size() == first and min(first) > 0
