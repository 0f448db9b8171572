"""The incident report on made-up minutes whose incidents are known."""

import datetime as dt

from logweave.plans.monitoring import describe_incidents

T0 = dt.datetime(2024, 1, 1)


def test_report_covers_whole_incidents(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = []
    for project in ("shop", None):
        for m in range(0, 10):
            # Minutes 2 to 7 fail; the incident opens at the end of minute 6 and closes at that of minute 8.
            bad = 2 <= m <= 7
            at = T0 + dt.timedelta(minutes=m)
            rows += [(project, at + dt.timedelta(seconds=i), "INFO", "fine", None) for i in range(3)]
            rows += [(project, at, "ERROR", f"Code  {m} failed", "t1"), (project, at, "ERROR", "", f"t{m}")] if bad else []
    rows += [("shop", T0 + dt.timedelta(minutes=4), "ERROR", "a rare one", None)]
    records = spark.createDataFrame(rows, "project_id string, timestamp timestamp, severity string, message string, trace_id string")
    got = {r.project_id: r for r in describe_incidents(records).collect()}
    assert set(got) == {"shop", None}
    for project, extra in (("shop", 1), (None, 0)):
        r = got[project]
        assert (r.started_at, r.opened_at, r.closed_at) == tuple(T0 + dt.timedelta(minutes=m) for m in (2, 7, 9))
        assert (r.status, r.entries, r.errors, r.error_traces) == ("recovered", 7 * 3 + 12 + extra, 12 + extra, 7)
        assert (r.top_pattern, r.top_occurrences) == ("code # failed", 6)
        assert r.peak_error_rate == (0.5 if extra else 0.4)
    assert describe_incidents(records.limit(0)).count() == 0
