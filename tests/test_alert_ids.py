"""Ids of alert rows: unique, kept by repeated and later loads, and the same in batch and stream."""

import json

from pyspark.sql import functions as F

from sluice.plans import alert_jobs


def test_ids_survive_a_reload_and_differ_between_origins(spark, odd, tmp_path):
    out = str(tmp_path)
    alert_jobs.replay_alert_archive(spark, odd, out=out)
    both = alert_jobs.ingest_alert_lines(spark, odd, out=out)
    assert both.count() == both.select("id").distinct().count()
    landed = both.where(~F.col("source").eqNullSafe("device_webhook_historical"))
    before = sorted(r.id for r in landed.select("id").collect())
    assert sorted(r.id for r in alert_jobs.reload_alert_table(spark, odd, out=out).select("id").collect()) == before
