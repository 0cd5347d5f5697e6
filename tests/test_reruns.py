"""Jobs that append, run twice on one output folder, and JSON values that must not pass."""

import json

from pyspark.sql import functions as F

from sluice.functions import json_values as J
from sluice.operators import alerts as A
from sluice.plans import alert_jobs, attendance_jobs, fetch_jobs, recruiting_jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_only_one_whole_json_value_parses(spark):
    # texts made up for this test, some of them broken on purpose
    texts = {'{"a":1}': '{"a":1}', '{"a":1}] junk': None, '{"a":1}\n{"b":2}': None, "1,2": None, '{"a":1,"a":2}': '{"a":2}', "": None,
             " [1] ": "[1]", '{"a"': None, '"x"': '"x"'}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", F.to_json(J.parse(F.col("t"))).alias("v")).collect()} == texts


def test_number_kinds(spark):
    df = spark.createDataFrame([('[1, 1.0, 100.0, 1e3, 0.5, 123456789012345678901, true, "1"]',)], "t string")
    kinds = df.select(*[J.kind(J.field(J.parse(F.col("t")), f"$[{i}]")).alias(f"k{i}") for i in range(8)]).first()
    assert list(kinds) == ["integer", "float", "float", "float", "float", "integer", "boolean", "string"]


def test_wrong_numbers_reject_an_alert(spark):
    # alerts made up for this test
    values = [12, 12.7, True, 9007199254740993, None]
    lines = spark.createDataFrame([("f", i, json.dumps({"alertData": {"alertConfigId": v}})) for i, v in enumerate(values)], "file_path string, line_no int, line string")
    staged = A.stage_alert_lines(lines, "2025-03-29T00:00:00Z").staged.orderBy("line_no").collect()
    assert [(r.status, r.alert_config_id) for r in staged] == [
        ("loaded", 12), ("rejected", None), ("rejected", None), ("loaded", 9007199254740993), ("loaded", None)]


def test_alert_loads_take_each_input_once(spark, sf, tmp_path):
    for job in (alert_jobs.ingest_alert_lines, alert_jobs.replay_alert_archive):
        out = f"{tmp_path}/{job.__name__}"
        first = rows(job(spark, sf, out=out))
        rejected = rows(spark.read.parquet(f"{out}/rejections"))
        assert rows(job(spark, sf, out=out)) == first and rows(spark.read.parquet(f"{out}/rejections")) == rejected


def test_other_jobs_add_nothing_on_a_second_run(spark, sf, tmp_path):
    out = f"{tmp_path}/typed"
    first = attendance_jobs.load_attendance_typed(spark, sf, out).count()
    parts = spark.read.parquet(f"{out}/partitions").count()
    assert attendance_jobs.load_attendance_typed(spark, sf, out).count() == first
    assert spark.read.parquet(f"{out}/partitions").count() == parts
    summary = rows(fetch_jobs.run_summary(spark, sf, f"{tmp_path}/fetch"))
    assert rows(fetch_jobs.run_summary(spark, sf, f"{tmp_path}/fetch")) == summary
    inserted = recruiting_jobs.backfill_recruiting(spark, sf, out=f"{tmp_path}/live").agg(F.sum("inserted")).first()[0]
    again = recruiting_jobs.backfill_recruiting(spark, sf, out=f"{tmp_path}/live").agg(F.sum("inserted")).first()[0]
    assert inserted > 0 and again == 0
    live = spark.read.parquet(f"{tmp_path}/live/live")
    assert live.count() == inserted == live.select("table_name", "id").distinct().count()


def test_recruiting_payloads_land_as_json(spark, sf, tmp_path):
    recruiting_jobs.receive_recruiting_hooks(spark, sf, str(tmp_path))
    lines = [json.loads(r.value) for r in spark.read.option("recursiveFileLookup", True).text(f"{tmp_path}/landing").collect()]
    accepted = [x for x in lines if x["status"] == "accepted"]
    assert accepted and all(isinstance(x["payload"], dict) for x in accepted)
    assert spark.read.parquet(f"{tmp_path}/feed").where("payload_json is null").count() == 0
