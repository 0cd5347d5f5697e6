"""Recruiting webhooks and table backfills.

A captured request's `event` is JSON. Its payload is the `body`: a text body
is parsed (null, empty or blank text is `{}`, invalid JSON rejects the
request), an object body is used as is, a null body is `{}`, and an event
without a body key is itself the payload. Backfills insert raw rows whose id
is missing from the live copy with one anti join over (table, id) for every
table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import json_values as J
from sluice.functions.text import is_blank

SOURCE = "recruiting_webhook"
ENVIRONMENT = "production"


def parse_bodies(hooks: DataFrame) -> DataFrame:
    """request_id, received_at, status ('ok' or 'rejected') and payload (VARIANT) per request."""
    event = J.parse(F.col("event"))
    df = hooks.select("request_id", "received_at", event.alias("ev"))
    body = J.field(F.col("ev"), "$.body")
    body_kind_text = F.try_variant_get(body, "$", "string")
    is_text = F.schema_of_variant(body) == "STRING"
    empty = F.parse_json(F.lit("{}"))
    parsed_text = F.when(is_blank(body_kind_text), empty).otherwise(J.parse(body_kind_text))
    payload = (F.when(F.col("ev").isNull(), F.lit(None))
               .when(body.isNull(), F.col("ev"))
               .when(J.is_json_null(body), empty)
               .when(is_text, parsed_text)
               .otherwise(body))
    df = df.select("request_id", "received_at", payload.alias("payload"))
    return df.select("request_id", "received_at",
                     F.when(F.col("payload").isNull(), "rejected").otherwise("ok").alias("status"), "payload")


def request_payloads(hooks: DataFrame) -> DataFrame:
    p = parse_bodies(hooks)
    keys = F.coalesce(F.array_sort(J.object_keys(F.col("payload"))), F.array().cast("array<string>"))
    return p.select("request_id", "received_at", "status",
                    F.when(F.col("status") == "ok", keys).alias("payload_keys"),
                    F.to_json("payload").alias("payload"))


def enveloped_events(hooks: DataFrame) -> DataFrame:
    """Accepted or rejected requests with the action, application and candidate ids, and the envelope."""
    p = parse_bodies(hooks)
    ok = F.col("status") == "ok"
    return p.select(
        "request_id", "received_at",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        F.when(ok, F.try_variant_get("payload", "$.action", "string")).alias("action"),
        F.when(ok, F.try_variant_get("payload", "$.payload.application.id", "bigint")).alias("application_id"),
        F.when(ok, F.try_variant_get("payload", "$.payload.application.candidate.id", "bigint")).alias("candidate_id"),
        F.lit(SOURCE).alias("source"), F.lit(ENVIRONMENT).alias("environment"),
        F.to_json("payload").alias("payload_json"),
    )


def backfill(raw: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to insert, per-table report) for every table of the raw copy.

    A table without live rows is an error and inserts nothing. Inserted rows
    are one per missing id: the raw row with the latest updated_at.
    """
    live_tables = live.select("table_name").distinct().withColumn("has_live", F.lit(True))
    live_ids = live.select("table_name", "id").distinct()
    valid = raw.where(F.col("id").isNotNull())
    missing = valid.join(live_ids, ["table_name", "id"], "left_anti").join(live_tables, "table_name", "left") \
        .where(F.col("has_live"))
    cols = [c for c in raw.columns if c not in ("table_name", "id")]
    inserts = (missing.groupBy("table_name", "id")
               .agg(F.max_by(F.struct(*cols), F.struct(F.col("updated_at"), *[F.col(c) for c in cols])).alias("r"))
               .select("table_name", "id", *[F.col(f"r.{c}").alias(c) for c in cols]))
    per_table = raw.groupBy("table_name").agg(F.count(F.lit(1)).alias("raw_rows"),
                                              F.count_if(F.col("id").isNull()).alias("rejected"))
    missing_counts = inserts.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_missing"))
    report = (per_table.join(live_tables, "table_name", "left").join(missing_counts, "table_name", "left")
              .select("table_name", "raw_rows", "rejected",
                      F.when(F.col("has_live"), F.coalesce(F.col("n_missing"), F.lit(0))).cast("bigint")
                      .alias("missing_ids"),
                      F.when(F.col("has_live"), "ok").otherwise("error").alias("status")))
    return inserts, report
