"""Volume anomaly detection finds injected spikes and leaves ordinary hours alone."""

import datetime as dt

from logweave.plans.monitoring import hourly_volume_anomalies

T0 = dt.datetime(2024, 1, 1)


def test_injected_spikes_are_the_only_anomalies(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = []
    # Made-up traffic: a steady project with one volume spike, and a project with an error burst.
    for h in range(72):
        n = 200 if h == 30 else 5 + (h % 3)
        rows += [("steady", T0 + dt.timedelta(hours=h, minutes=i % 60), "INFO") for i in range(n)]
        errors = 9 if h == 50 else (1 if h % 4 == 0 else 0)
        rows += [("bursty", T0 + dt.timedelta(hours=h, minutes=i), "ERROR" if i < errors else "INFO")
                 for i in range(10)]
    rows += [(None, T0 + dt.timedelta(hours=h), "INFO") for h in range(0, 72, 2)]
    records = spark.createDataFrame(rows, "project_id string, timestamp timestamp, severity string")
    flagged = {(r.project_id, r.hour_start) for r in hourly_volume_anomalies(records).where("is_anomaly").collect()}
    assert flagged == {("steady", T0 + dt.timedelta(hours=30)), ("bursty", T0 + dt.timedelta(hours=50))}


def test_silence_of_a_steady_project_is_an_anomaly(spark):
    # Made-up traffic: one project stops for good, one pauses, one only ever logs now and then.
    hour = lambda h, i: T0 + dt.timedelta(hours=h, minutes=i)
    rows = [("stops", hour(h, i)) for h in range(40) for i in range(20)]
    rows += [("pauses", hour(h, i)) for h in range(72) if h not in (50, 51) for i in range(20 + h % 3)]
    rows += [("rare", hour(h, 0)) for h in range(0, 72, 9)]
    records = spark.createDataFrame(rows, "project_id string, timestamp timestamp").selectExpr("*", "'INFO' AS severity")
    flagged = {(r.project_id, r.hour_start) for r in hourly_volume_anomalies(records).where("is_anomaly").collect()}
    assert flagged == {("stops", hour(h, 0)) for h in range(40, 72)} | {("pauses", hour(h, 0)) for h in (50, 51)}
    assert hourly_volume_anomalies(records.limit(0)).count() == 0


def test_long_outages_that_end_are_anomalies(spark):
    # Made-up traffic over 91 days: one project has two outages of ten days, one logs by day only.
    out = {*range(480, 720), *range(1200, 1440)}
    rows = [("outages", T0 + dt.timedelta(hours=h, minutes=i)) for h in range(91 * 24) if h not in out for i in range(12 + h % 3)]
    rows += [("daytime", T0 + dt.timedelta(hours=h)) for h in range(91 * 24) if h % 24 < 12]
    records = spark.createDataFrame(rows, "project_id string, timestamp timestamp").selectExpr("*", "'INFO' AS severity")
    found = hourly_volume_anomalies(records).where("is_anomaly and entries = 0 and project_id = 'outages'").collect()
    assert {r.hour_start for r in found} == {T0 + dt.timedelta(hours=h) for h in out}
    assert hourly_volume_anomalies(records).where("project_id = 'daytime' and entries = 0 and hour_start < '2024-03-31'").count() == 0


def test_wrong_clocks_add_no_silence(spark):
    # Made-up traffic: a project stops, another has one record from the year 2300.
    rows = [(p, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h, seconds=5)) for h in range(72) for p in ("ahead", "stops") if p == "ahead" or h < 60]
    rows.append(("ahead", dt.datetime(2300, 1, 1), T0 + dt.timedelta(hours=70)))
    records = spark.createDataFrame(rows, "project_id string, timestamp timestamp, ingestion_time timestamp").selectExpr("*", "'INFO' AS severity")
    found = [(r.project_id, r.hour_start) for r in hourly_volume_anomalies(records).where("entries = 0").collect()]
    assert sorted(found) == [("stops", T0 + dt.timedelta(hours=h)) for h in range(60, 72)]
