"""Outages and daily trends against plain loops over the same alerts."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import alert_trends as T
from sluice.plans import alert_jobs


def plain_outages(rows):
    events = defaultdict(set)
    for device, name, at in rows:
        for kind, pair in T.OUTAGES.items():
            if device is not None and at is not None and name in pair:
                events[device, kind].add((at, pair.index(name)))
    found = []
    for key, times in events.items():
        start = None
        for at, ends in sorted(times):
            if not ends and start is None:
                start = at
            elif ends and start is not None:
                found.append((*key, start, at, (at - start).total_seconds()))
                start = None
        if start is not None:
            found.append((*key, start, None, None))
    return found


def test_outages(spark, sf):
    table = alert_jobs.alert_table(spark, sf).select("device_serial", "alert_type_id", "occurred_at")
    want = plain_outages(map(tuple, table.collect()))
    assert want and sorted(map(str, map(tuple, alert_jobs.device_outages(spark, sf).collect()))) == sorted(map(str, want))
    # made-up alerts: many on few instants of few days, so that ties, repeats and changes over midnight are frequent
    rng, names = random.Random(1), [name for pair in T.OUTAGES.values() for name in pair] + ["motion", None]
    rows = [(rng.choice(["a", "b", None]), rng.choice(names), rng.choice([None, *(dt.datetime(2025, 1, 1) + dt.timedelta(hours=6 * i, microseconds=i) for i in range(40))]))
            for _ in range(400)]
    found = T.device_outages(spark.createDataFrame(rows, "device_serial string, alert_type_id string, occurred_at timestamp"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_outages(rows)))


def test_daily_trends(spark, sf):
    table = alert_jobs.alert_table(spark, sf, with_keys=True)
    alerts = alert_jobs.R.dedup_alerts(table, ["network_id", "occurred_at", "trigger_type", "trigger_sensor_value"])
    count, heat = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(list))
    for r in alerts.where(F.col("network_id").isNotNull() & F.col("occurred_at").isNotNull()).collect():
        count[r.network_id][r.occurred_at.date()] += 1
        if r.trigger_type == "temperature" and r.trigger_sensor_value is not None:
            heat[r.network_id][r.occurred_at.date()].append(r.trigger_sensor_value)
    mean = lambda values: pytest.approx(sum(values) / len(values)) if values else None
    found = {(r.network_id, r.day): tuple(r)[2:] for r in alert_jobs.network_daily_trends(spark, sf).collect()}
    expected = 0
    for network, days in count.items():
        day = min(days)
        while day <= max(days):
            week = [day - dt.timedelta(days=i) for i in range(7)]
            temperatures = [x for d in week for x in heat[network].get(d, [])]
            assert found[network, day] == (days.get(day, 0), mean(heat[network].get(day, [])), sum(days.get(d, 0) for d in week), mean(temperatures))
            day, expected = day + dt.timedelta(days=1), expected + 1
    assert len(found) == expected > 0
