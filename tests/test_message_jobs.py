"""Jobs over broker messages against brute-force pandas computations built on the row-wise ingest rules."""

import hashlib
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from logweave.plans import ingest
from logweave.streaming import jobs as streaming_jobs
from tests import rowwise_rules as ref

SEVERITY_RANK = {"DEBUG": 1, "INFO": 2, "NOTICE": 3, "WARNING": 4, "ERROR": 5, "CRITICAL": 6, "ALERT": 7, "EMERGENCY": 8}


def rank(sev):
    return 0 if sev is None else SEVERITY_RANK.get(sev.strip().upper(), 0)


def utc(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(folder):
    return pq.read_table(f"{folder}/log_messages.parquet").to_pandas()


@pytest.fixture(scope="module")
def msgs(raw):
    first = raw.drop_duplicates("msg_id").copy()
    outcomes = [ref.classify(bytes(d)) for d in first["data"]]
    first["reason"] = [o["reason"] for o in outcomes]
    first["outcome"] = outcomes
    first["publish_time"] = first["publish_time"].map(utc)
    return first


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_route_filter(spark, folder, msgs):
    got = {r["msg_id"]: (r["route"], r["passes"]) for r in rows_of(ingest.route_filter(spark, folder))}
    want = {}
    for m, route, o in zip(msgs.msg_id, msgs.route, msgs.outcome):
        if o["reason"] == "parse_error":
            continue
        passes = rank(o["severity"]) >= 4 or o["resource_type"] in ("k8s_container", "cloud_run_revision")
        want[m] = (route, passes)
    assert got == want


def test_sink_route_audit(spark, folder, msgs):
    got = {r["source_project"]: (r["sink_valid"], r["failing"]) for r in rows_of(ingest.sink_route_audit(spark, folder))}
    want = {}
    for src, route, o in zip(msgs.source_project, msgs.route, msgs.outcome):
        if route != "sink" or o["reason"] == "parse_error":
            continue
        passes = rank(o["severity"]) >= 4 or o["resource_type"] in ("k8s_container", "cloud_run_revision")
        v, f = want.get(src, (0, 0))
        want[src] = (v + 1, f + (0 if passes else 1))
    assert got == want


def test_dead_letter_summary(spark, folder, msgs):
    got = {(r["source_project"], r["reject_reason"], r["arrival_date"]): (r["messages"], r["bytes"])
           for r in rows_of(ingest.dead_letter_summary(spark, folder))}
    want = {}
    for src, pt, data, reason in zip(msgs.source_project, msgs.publish_time, msgs.data, msgs.reason):
        if reason is None:
            continue
        k = (src, reason, pt.date())
        n, b = want.get(k, (0, 0))
        want[k] = (n + 1, b + len(data))
    assert got == want


def test_ingest_volume_daily(spark, folder, raw, msgs):
    got = {(r["source_project"], r["route"], r["arrival_date"]): (r["messages"], r["bytes"], r["redelivered"], r["parse_errors"])
           for r in rows_of(ingest.ingest_volume_daily(spark, folder))}
    copies = raw.groupby("msg_id").size()
    want = {}
    for m, src, route, pt, data, reason in zip(msgs.msg_id, msgs.source_project, msgs.route, msgs.publish_time,
                                              msgs.data, msgs.reason):
        k = (src, route, pt.date())
        a = want.get(k, (0, 0, 0, 0))
        want[k] = (a[0] + 1, a[1] + len(data), a[2] + int(copies[m]) - 1, a[3] + (reason == "parse_error"))
    assert got == want


def _lateness(msgs):
    out = []
    for src, pt, o in zip(msgs.source_project, msgs.publish_time, msgs.outcome):
        if o["reason"] is None:
            ts = pd.Timestamp(o["timestamp"])
            out.append((src, pt, ts, (pt - ts) / pd.Timedelta(microseconds=1) / 1e6))
    return out


def test_late_arrivals(spark, folder, msgs):
    got = {(r["source_project"], r["arrival_date"]): (r["stored"], r["late"], r["ahead"], round(r["max_lateness_seconds"], 6))
           for r in rows_of(ingest.late_arrivals(spark, folder))}
    want = {}
    for src, pt, ts, lat in _lateness(msgs):
        k = (src, pt.date())
        a = want.get(k, (0, 0, 0, -math.inf))
        want[k] = (a[0] + 1, a[1] + (lat > 600), a[2] + (ts > pt), max(a[3], lat))
    want = {k: (a, b, c, round(d, 6)) for k, (a, b, c, d) in want.items()}
    assert got == want


def test_ingest_lag_quantiles_within_one_percent(spark, folder, msgs):
    per = {}
    for src, _, _, lat in _lateness(msgs):
        per.setdefault(src, []).append(lat)
    got = {r["source_project"]: r for r in rows_of(ingest.ingest_lag_quantiles(spark, folder))}
    assert set(got) == set(per)
    for src, values in per.items():
        values.sort()
        assert got[src]["records"] == len(values)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got[src][col] - exact) <= 0.01 * abs(exact) + 1e-6, (src, col, got[src][col], exact)


def test_duplicate_deliveries(spark, folder, msgs):
    got = {r["payload_md5"]: (r["msg_ids"], r["first_publish_time"], r["last_publish_time"], r["routes"], r["sources"])
           for r in rows_of(ingest.duplicate_deliveries(spark, folder))}
    groups = {}
    for m, data, pt, route, src in zip(msgs.msg_id, msgs.data, msgs.publish_time, msgs.route, msgs.source_project):
        groups.setdefault(bytes(data), []).append((pt, route, src))
    want = {}
    for data, items in groups.items():
        if len(items) < 2:
            continue
        pts = [p for p, _, _ in items]
        want[hashlib.md5(data).hexdigest()] = (len(items), min(pts).to_pydatetime().replace(tzinfo=None),
                                               max(pts).to_pydatetime().replace(tzinfo=None),
                                               ",".join(sorted({r for _, r, _ in items})), len({s for _, _, s in items}))
    assert got == want


def test_registry_coverage(spark, folder, msgs):
    sources = pq.read_table(f"{folder}/log_sources.parquet").to_pandas()
    got = {r["project_id"]: r for r in rows_of(ingest.registry_coverage(spark, folder))}
    reg = {p: (None if pd.isna(ret) else utc(ret)) for p, ret in zip(sources.project_id, sources.retired_at)}
    projects = set(reg) | set(msgs.source_project)
    assert set(got) == projects
    for p in projects:
        mine = msgs[msgs.source_project == p]
        r = got[p]
        assert r["registered"] == (p in reg)
        assert r["messages"] == len(mine)
        if len(mine):
            assert utc(r["first_seen"]) == mine.publish_time.min() and utc(r["last_seen"]) == mine.publish_time.max()
        else:
            assert r["first_seen"] is None and r["last_seen"] is None
        retired = reg.get(p)
        after = int((mine.publish_time >= retired).sum()) if retired is not None else 0
        assert r["after_retirement"] == after
        status = ("unregistered" if p not in reg else "silent" if len(mine) == 0
                  else "retired" if retired is not None else "active")
        assert r["status"] == status


def test_minute_severity_slice(spark, folder, msgs):
    got = {(r["window_start"], r["shard"], r["severity"]): r["entries"]
           for r in rows_of(ingest.minute_severity_slice(spark, folder))}
    want = {}
    for o in msgs.outcome:
        if o["reason"] is None:
            ts = o["timestamp"].replace(second=0, microsecond=0, tzinfo=None)
            k = (ts, o["shard"], o["severity"])
            want[k] = want.get(k, 0) + 1
    assert got == want


def test_streaming_ingest_counters_total_equal_batch(spark, folder, msgs):
    got = rows_of(streaming_jobs.streaming_ingest_counters(spark, folder))
    want = {}
    for pt, reason in zip(msgs.publish_time, msgs.reason):
        k = pt.floor("min").to_pydatetime().replace(tzinfo=None)
        a = want.get(k, (0, 0, 0, 0))
        want[k] = (a[0] + 1, a[1] + (reason != "parse_error"), a[2] + (reason == "parse_error"),
                   a[3] + (reason == "invalid_timestamp"))
    assert {r["minute"]: (r["messages"], r["valid_logs"], r["parse_errors"], r["timestamp_rejects"]) for r in got} == want
