"""Parsing of the time and date texts found in landing data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 date-time text to TIMESTAMP; text without a zone is UTC.

    The zone is made explicit before the cast, so the result does not depend
    on the session zone. Anything that is not an ISO date-time gives null.
    """
    t = F.trim(text)
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_ISO_SHAPE), zoned.try_cast("timestamp"))


def parse_mdy(text: Column) -> Column:
    """Month-day-year text (`03-07-2025` or unpadded `3-7-2025`) to DATE; other text gives null."""
    return F.try_to_date(F.trim(text), "M-d-yyyy")


def utc(ts: str | dt.datetime) -> Column:
    """A literal UTC instant, e.g. utc('2025-03-29T00:00:00Z')."""
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        ts = ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(ts).cast("timestamp") if ts.endswith("Z") else F.lit(ts + "Z").cast("timestamp")


def to_utc_datetime(ts: str | dt.datetime) -> dt.datetime:
    if isinstance(ts, dt.datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))


def iso_text(ts: str | dt.datetime) -> str:
    """Canonical ISO text of a UTC instant, e.g. '2025-03-29T00:00:00Z'."""
    d = to_utc_datetime(ts).astimezone(dt.timezone.utc)
    if d.microsecond:
        return d.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return d.strftime("%Y-%m-%dT%H:%M:%SZ")


def utc_day_start(ts: str | dt.datetime, days_back: int = 0) -> dt.datetime:
    """Midnight UTC of the instant's day, minus `days_back` days."""
    d = to_utc_datetime(ts).astimezone(dt.timezone.utc)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - dt.timedelta(days=days_back)
