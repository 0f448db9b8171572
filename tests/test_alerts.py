"""Alert evaluation on hand-built minute series with known incidents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators import alerts, metrics
from tests.incident_walk import loop_walk

# Made-up series: per listed minute, ten entries of which the given number are errors.
SERIES = {
    "too-short": {**{m: 2 for m in range(0, 4)}, 4: 0},
    "on-threshold": {m: 1 for m in range(0, 10)},
    "broken-run": {**{m: 2 for m in range(0, 3)}, **{m: 2 for m in range(4, 7)}},
    "recovers": {**{m: 2 for m in range(0, 6)}, 6: 0},
    "goes-silent": {m: 2 for m in range(0, 5)},
    "short-gap": {**{m: 2 for m in range(0, 5)}, 20: 2, 21: 0},
    "ongoing": {m: 2 for m in range(50, 60)},
}
T0 = dt.datetime(2024, 1, 1)
AS_OF = "2024-01-01T01:00:00Z"
EXPECTED = {
    ("recovers", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=7), "recovered"),
    ("goes-silent", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=35), "auto_closed"),
    ("short-gap", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=22), "recovered"),
    ("ongoing", T0 + dt.timedelta(minutes=55), None, "open"),
}


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for project, minutes in SERIES.items():
        for m, errors in minutes.items():
            for i in range(10):
                ts = T0 + dt.timedelta(minutes=m, seconds=i * 5)
                rows.append((project, ts, "ERROR" if i < errors else "INFO"))
    return spark.createDataFrame(rows, "project_id string, timestamp timestamp, severity string")


def test_incidents_of_known_series(spark, records):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    buckets = metrics.error_rate(records, ["project_id"])
    got = {(r.project_id, r.opened_at, r.closed_at, r.status)
           for r in alerts.error_rate_incidents(buckets, ["project_id"], AS_OF).collect()}
    assert got == EXPECTED


def test_sustained_breach_needs_five_strictly_breaching_minutes(spark, records):
    buckets = metrics.error_rate(records, ["project_id"])
    fired = alerts.sustained_breach(buckets, ["project_id"]).collect()
    per_project = {}
    for r in fired:
        per_project.setdefault(r.project_id, []).append(r.window_start)
    assert set(per_project) == {"recovers", "goes-silent", "short-gap", "ongoing"}
    assert min(per_project["ongoing"]) == T0 + dt.timedelta(minutes=54)
    assert all(r.run_start <= r.window_start for r in fired)


def test_streaming_walk_agrees_with_batch_rules():
    as_of = dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 60
    got = set()
    for project, minutes in SERIES.items():
        ms = [base + m for m in minutes]
        for o, c, s in loop_walk(ms, minutes.values(), [10] * len(ms), width=60, threshold=0.1, duration=300,
                                 auto_close=1800, as_of=as_of):
            to_dt = (lambda x: None if x is None else dt.datetime.fromtimestamp(x, dt.timezone.utc).replace(tzinfo=None))
            got.add((project, to_dt(o), to_dt(c), s))
    assert got == EXPECTED


def test_incidents_equal_the_loop_on_real_buckets(spark, sf001):
    """Job and plain loop over hourly series of the stored records, tuned so incidents are frequent."""
    from logweave.plans.monitoring import _history
    buckets = (metrics.error_rate(_history(spark, sf001), ["resource_type"], seconds=3600)
               .withColumnRenamed("resource_type", "project_id"))
    params = dict(threshold=0.04, duration_seconds=7200, auto_close=10800)
    as_of = "2024-04-01T00:00:00Z"
    batch = {(r.project_id, r.opened_at, r.closed_at, r.status) for r in
             alerts.error_rate_incidents(buckets, ["project_id"], as_of, width=3600, **params).collect()}
    as_of_s = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc).timestamp()
    walked = set()
    pdf = buckets.select("project_id", (F.unix_seconds("window_start") / 3600).cast("long").alias("m"),
                         "errors", "total").toPandas()
    for project, g in pdf.groupby("project_id", dropna=False):
        project = None if isinstance(project, float) else project
        for o, c, s in loop_walk(g["m"].tolist(), g["errors"].tolist(), g["total"].tolist(), width=3600,
                                 as_of=as_of_s, threshold=0.04, duration=7200, auto_close=10800):
            conv = (lambda x: None if x is None else dt.datetime.fromtimestamp(x, dt.timezone.utc).replace(tzinfo=None))
            walked.add((project, conv(o), conv(c), s))
    assert len(batch) > 5
    assert batch == walked
