"""Alerts over time: outages of devices, and daily figures of networks.

Both look at neighbouring rows of one device or network. They do so within days first, and between days by one row a day, so
no task has to hold all rows of a device that sends most of the alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.operators.alert_reports import TEMPERATURE

#: Kinds of outage, with the alert types that begin and end them.
OUTAGES = {
    "reporting": ("stopped_reporting", "started_reporting"),
    "cellular": ("cellular_down", "cellular_up"),
    "service": ("pcc_outage_begin", "pcc_outage_end"),
}
_DEVICE = ["device_serial", "kind"]


def _with_neighbour(events: DataFrame, name: str, earlier: bool) -> DataFrame:
    """Adds the event (at, ends) of the same device and kind that comes before each event, or the one after it."""
    way, edge = (F.asc, F.max) if earlier else (F.desc, F.min)
    event = F.struct("at", "ends")
    days = events.groupBy(*_DEVICE, "day").agg(edge(event).alias("edge"))
    days = days.select(*_DEVICE, "day", F.lag("edge").over(W.partitionBy(*_DEVICE).orderBy(way("day"))).alias("other_day"))
    same_day = F.lag(event).over(W.partitionBy(*_DEVICE, "day").orderBy(way("at"), way("ends")))
    return events.join(days, [*_DEVICE, "day"]).withColumn(name, F.coalesce(same_day, "other_day")).drop("other_day")


def device_outages(table: DataFrame) -> DataFrame:
    """One row for each outage of a device: from the first alert that begins it to the next one that ends it.

    At one instant, beginnings come before ends. An outage without an end is still open: `ended_at` and `seconds` are null. Repeated
    alerts and ends without a beginning change nothing. Alerts without device or time take no part.
    """
    types = {begin: (kind, False) for kind, (begin, _) in OUTAGES.items()} | {end: (kind, True) for kind, (_, end) in OUTAGES.items()}
    kind, ends = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for name, (of, is_end) in types.items():
        kind = F.when(F.col("alert_type_id") == name, of).otherwise(kind)
        ends = F.when(F.col("alert_type_id") == name, is_end).otherwise(ends)
    events = (table.where(F.col("alert_type_id").isin(*types) & F.col("device_serial").isNotNull() & F.col("occurred_at").isNotNull())
              .select("device_serial", kind.alias("kind"), F.to_date("occurred_at").alias("day"), F.col("occurred_at").alias("at"), ends.alias("ends"))
              .distinct())
    # An event matters if it changes the state that the one before it left; what is left then begins and ends in turn.
    changes = _with_neighbour(events, "before", True).where(F.col("ends") != F.coalesce(F.col("before.ends"), F.lit(True))).drop("before")
    outages = _with_neighbour(changes, "after", False).where(~F.col("ends"))
    micros = F.unix_micros("after.at") - F.unix_micros("at")
    return outages.select(*_DEVICE, F.col("at").alias("started_at"), F.col("after.at").alias("ended_at"), (micros / 1e6).alias("seconds"))


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def network_daily_trends(alerts: DataFrame) -> DataFrame:
    """Alerts and mean temperature of each network and UTC day, and of the seven days up to it, quiet days included.

    `alerts` has each alert once. Days run from a network's first alert to its last. All readings weigh the same. Alerts without
    network or time take no part.
    """
    reading = F.when(F.col("trigger_type") == TEMPERATURE, F.col("trigger_sensor_value"))
    daily = (alerts.where(F.col("network_id").isNotNull() & F.col("occurred_at").isNotNull())
             .groupBy("network_id", F.to_date("occurred_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("alerts"), F.sum(reading).alias("total"), F.count(reading).alias("readings")))
    # Each day with alerts also makes the quiet days up to the next one.
    next_day = F.lead("day").over(W.partitionBy("network_id").orderBy("day"))
    days = daily.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day")).select("*", F.posexplode(F.sequence("day", "until")).alias("quiet", "date"))
    own = lambda name: F.when(F.col("quiet") == 0, F.col(name)).otherwise(0).alias(name)
    days = days.select("network_id", F.col("date").alias("day"), own("alerts"), own("total"), own("readings"))
    week = W.partitionBy("network_id").orderBy("day").rowsBetween(-6, 0)
    return days.select("network_id", "day", "alerts", _mean(F.col("total"), F.col("readings")).alias("avg_temp_celsius"),
                       F.sum("alerts").over(week).alias("alerts_7d"),
                       _mean(F.sum("total").over(week), F.sum("readings").over(week)).alias("avg_temp_7d"))
