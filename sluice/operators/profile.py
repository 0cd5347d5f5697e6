"""Profiling archived alert payloads: key presence, value types, distributions, samples.

Records are documents that parse as JSON objects; a record is its `payload`
when that is an object, else the document itself. Every statistic is a
grouped aggregate over exploded top-level keys, so the whole archive is
profiled in parallel (no file cap) and only the small result is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import json_values as J
from sluice.functions.text import is_blank
from sluice.functions.times import parse_iso_utc

REQUIRED_KEYS = ["version", "organizationId", "networkId", "deviceSerial", "alertType"]
OPTIONAL_BELOW_PCT = 95.0


def archive_records(docs: DataFrame) -> DataFrame:
    """object_key and `rec` (VARIANT) for every document that is a JSON object."""
    v = J.parse(F.col("document"))
    return docs.select("object_key", v.alias("doc")).where(J.is_object(F.col("doc"))) \
        .select("object_key", J.unwrap(F.col("doc")).alias("rec"))


def _entries(records: DataFrame) -> DataFrame:
    return records.select(F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("key", "value"))


def field_presence(records: DataFrame, total: int) -> DataFrame:
    counts = _entries(records).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    pct = F.col("records") * F.lit(100.0) / F.lit(total)
    return counts.select("key", "records", pct.alias("pct"), (pct < OPTIONAL_BELOW_PCT).alias("optional"))


def field_types(records: DataFrame) -> DataFrame:
    typed = _entries(records).select("key", J.kind(F.col("value")).alias("json_type"))
    counts = typed.groupBy("key", "json_type").agg(F.count(F.lit(1)).alias("records"))
    # The window runs over the aggregated (key, type) rows: a handful per key.
    nested = F.bool_or(F.col("json_type") == "object").over(Window.partitionBy("key"))
    return counts.select("key", "json_type", "records", nested.alias("nested"))


def _distribution_values(records: DataFrame) -> DataFrame:
    rec = F.col("rec")
    alert_type = F.coalesce(F.try_variant_get(rec, "$.alertType", "string"), F.lit("unknown"))
    data = J.field(rec, "$.alertData")
    triggers = F.try_variant_get(data, "$.triggerData", "array<variant>")
    has_triggers = J.is_object(data) & F.coalesce(F.size(triggers) > 0, F.lit(False))
    trigger_type = F.when(has_triggers, F.coalesce(
        F.try_variant_get(rec, "$.alertData.triggerData[0].trigger.type", "string"), F.lit("unknown")))
    day = F.date_format(parse_iso_utc(F.try_variant_get(rec, "$.occurredAt", "string")), "yyyy-MM-dd")
    pairs = F.array(
        F.struct(F.lit("alert_type").alias("dimension"), alert_type.alias("value")),
        F.struct(F.lit("trigger_type").alias("dimension"), trigger_type.alias("value")),
        F.struct(F.lit("date").alias("dimension"), F.coalesce(day, F.lit("unknown")).alias("value")),
    )
    return records.select(F.inline(pairs)).where(F.col("value").isNotNull())


def value_distribution(records: DataFrame, total: int) -> DataFrame:
    counts = _distribution_values(records).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("dimension", "value", "records",
                         (F.col("records") / F.lit(float(total))).alias("share"))


def missing_required(records: DataFrame, total: int, required=REQUIRED_KEYS) -> DataFrame:
    """Records lacking each required key; a key never seen still gets its row (one conditional count each)."""
    keys = F.try_variant_get("rec", "$", "map<string,variant>")
    aggs = [F.count_if(F.coalesce(~F.map_contains_key(keys, k), F.lit(True))).alias(k) for k in required]
    wide = records.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("missing")) for k in required])
    return wide.select(F.inline(rows))


def sample_per_type(records: DataFrame) -> DataFrame:
    """The record of the smallest object key per alert type ('unknown' when absent)."""
    alert_type = F.coalesce(F.try_variant_get("rec", "$.alertType", "string"), F.lit("unknown"))
    first = records.groupBy(alert_type.alias("alert_type")).agg(
        F.min(F.struct("object_key", F.to_json("rec").alias("payload"))).alias("f"))
    return first.select("alert_type", "f.object_key", "f.payload")


def profile_report(docs: DataFrame, records: DataFrame, total: int) -> DataFrame:
    """Presence, type, distribution and missing-key rows together, plus document and error totals."""
    presence = field_presence(records, total).select(
        F.lit("presence").alias("section"), F.col("key").alias("name"),
        F.when(F.col("optional"), "optional").otherwise("required").alias("detail"), "records")
    types = field_types(records).select(F.lit("type").alias("section"), F.col("key").alias("name"),
                                        F.col("json_type").alias("detail"), "records")
    dist = value_distribution(records, total).select(F.lit("distribution").alias("section"),
                                                     F.col("dimension").alias("name"),
                                                     F.col("value").alias("detail"), "records")
    missing = missing_required(records, total).select(F.lit("missing").alias("section"), F.col("key").alias("name"),
                                                      F.lit(None).cast("string").alias("detail"),
                                                      F.col("missing").alias("records"))
    totals = docs.agg(F.count(F.lit(1)).alias("documents"),
                      F.count_if(~is_blank(F.col("document")) & J.parse(F.col("document")).isNull()).alias("errors"))
    totals = totals.select(F.inline(F.array(
        F.struct(F.lit("totals").alias("section"), F.lit("documents").alias("name"),
                 F.lit(None).cast("string").alias("detail"), F.col("documents").alias("records")),
        F.struct(F.lit("totals").alias("section"), F.lit("errors").alias("name"),
                 F.lit(None).cast("string").alias("detail"), F.col("errors").alias("records")))))
    return presence.unionByName(types).unionByName(dist).unionByName(missing).unionByName(totals)
