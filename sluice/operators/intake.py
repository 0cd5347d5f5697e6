"""Device alert webhooks: each request's body in an envelope, with the alert's fields beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import json_values as J
from sluice.functions.text import is_blank
from sluice.operators.alerts import ALERT_FIELDS, schema_version

SOURCE, ENVIRONMENT = "device_webhook", "production"
#: Columns of an event that hold a field of the alert as text, exactly as sent.
EVENT_FIELDS = ["device_serial", "device_name", "alert_id", "alert_type_id", "alert_level", "occurred_at", "trigger_type"]


def alert_requests(requests: DataFrame) -> DataFrame:
    """request_id, arrived_at, text, status and `alert` of requests (request_id, arrived_at, text).

    The alert is the text's `payload` if that is an object, or else the whole. Blank text counts as an empty object, and text
    that isn't JSON rejects the request.
    """
    whole = F.when(F.coalesce(is_blank(F.col("text")), F.lit(True)), F.parse_json(F.lit("{}"))).otherwise(J.parse(F.col("text")))
    parsed = requests.select("request_id", "arrived_at", "text", whole.alias("whole"))
    return parsed.select("request_id", "arrived_at", "text", F.when(F.col("whole").isNull(), "rejected").otherwise("accepted").alias("status"),
                         J.unwrap(F.col("whole")).alias("alert"))


def alert_events(requests: DataFrame) -> DataFrame:
    """One row for each of `alert_requests`; a rejected one has nothing but its id and status."""
    paths, ok = {name: path for name, path, _, _ in ALERT_FIELDS}, F.col("status") == "accepted"
    values = {"source": F.lit(SOURCE), "environment": F.lit(ENVIRONMENT), "arrival_hour": F.date_trunc("hour", "arrived_at"),
              "schema_version": schema_version(F.col("alert"))[0]}
    values |= {name: J.as_text(J.field(F.col("alert"), paths[name])) for name in EVENT_FIELDS}
    return requests.select("request_id", "status", *[F.when(ok, value).alias(name) for name, value in values.items()])


def landed_events(requests: DataFrame, location: str | None) -> DataFrame:
    """Accepted requests as lines of the hourly feed: envelope, payload, where the raw body lies, and the 29 alert fields."""
    at = F.col("arrived_at")
    return requests.where("status = 'accepted'").select(
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"), F.lit(SOURCE).alias("source"),
        F.col("request_id").alias("lambda_request_id"), F.lit(ENVIRONMENT).alias("environment"),
        F.concat(F.lit(location).cast("string"), F.date_format(at, "yyyy-MM-dd")).alias("s3_raw_location"), F.col("alert").alias("payload"),
        *[J.field(F.col("alert"), path).alias(name) for name, path, _, _ in ALERT_FIELDS],
        F.year(at).alias("year"), F.month(at).alias("month"), F.dayofmonth(at).alias("day"), F.hour(at).alias("hour"))
