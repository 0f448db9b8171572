"""Stored-record reports and policy alerts against brute-force Python computations."""

import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from logweave.plans import monitoring, stored

LEVELS = ["DEBUG", "INFO", "NOTICE", "WARNING", "ERROR", "CRITICAL", "ALERT", "EMERGENCY"]
WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def rank(sev):
    if sev is None:
        return 0
    f = sev.strip(WS).upper()
    return LEVELS.index(f) + 1 if f in LEVELS else 0


def as_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def field_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def logs(folder):
    df = pq.read_table(f"{folder}/central_logs.parquet").to_pandas()
    df = df.astype(object).where(df.notna(), None)
    df["rank"] = [rank(s) for s in df.severity]
    df["log_date"] = [pd.Timestamp(t).tz_convert("UTC").date() for t in df.timestamp]
    df["ts"] = [pd.Timestamp(t).tz_convert("UTC").tz_localize(None).to_pydatetime() for t in df.timestamp]
    return df


def collect(df):
    return [r.asDict() for r in df.collect()]


def test_trace_summary(spark, folder, logs):
    got = {r["trace_id"]: r for r in collect(stored.trace_summary(spark, folder))}
    want = {}
    for tid, g in logs[logs.trace_id.notna()].groupby("trace_id"):
        errs = g[g["rank"] >= 5]
        first = None
        if len(errs):
            key = sorted(((t, m is None, m or "") for t, m in zip(errs.ts, errs.message)),
                         key=lambda k: (k[0], k[1], k[2].encode()))[0]
            first = None if key[1] else key[2]
        want[tid] = (len(g), g.project_id.dropna().nunique(), min(g.ts), max(g.ts), len(errs), first)
    assert set(got) == set(want)
    for tid, w in want.items():
        r = got[tid]
        assert (r["entries"], r["projects"], r["first_ts"], r["last_ts"], r["errors"], r["first_error"]) == w
        assert math.isclose(r["duration_seconds"], (w[3] - w[2]).total_seconds(), abs_tol=1e-6)


def pattern(msg):
    m = msg.strip(WS)
    m = re.sub("[" + re.escape(WS) + "]+", " ", m)
    m = re.sub("[0-9]+", "#", m)
    return m.lower()


def test_top_error_messages(spark, folder, logs):
    got = {(r["project_id"], r["rank"]): (r["pattern"], r["occurrences"]) for r in collect(stored.top_error_messages(spark, folder))}
    errs = logs[(logs["rank"] >= 5) & logs.message.notna()]
    errs = errs[errs.message != ""]
    want = {}
    counts = {}
    for p, m in zip(errs.project_id, errs.message):
        counts.setdefault(p, {}).setdefault(pattern(m), 0)
        counts[p][pattern(m)] += 1
    for p, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
        for i, (pat, n) in enumerate(ranked, 1):
            want[(p, i)] = (pat, n)
    assert got == want


def test_top_error_locations(spark, folder, logs):
    got = {(r["project_id"], r["rank"]): (r["file"], r["line"], r["errors"]) for r in collect(stored.top_error_locations(spark, folder))}
    counts = {}
    for p, sl, rk in zip(logs.project_id, logs.source_location, logs["rank"]):
        obj = as_object(sl)
        if rk < 5 or obj is None or obj.get("file") is None:
            continue
        key = (field_text(obj["file"]), field_text(obj.get("line")))
        counts.setdefault(p, {}).setdefault(key, 0)
        counts[p][key] += 1
    want = {}
    for p, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1] is None, (kv[0][1] or "").encode()))[:5]
        for i, ((f, ln), n) in enumerate(ranked, 1):
            want[(p, i)] = (f, ln, n)
    assert got == want


def test_component_volume(spark, folder, logs):
    got = {(r["log_date"], r["component"], r["version"]): (r["entries"], r["errors"]) for r in collect(stored.component_volume(spark, folder))}
    want = {}
    for d, lab, rk in zip(logs.log_date, logs.labels, logs["rank"]):
        obj = as_object(lab) or {}
        k = (d, field_text(obj.get("component")), field_text(obj.get("version")))
        e, x = want.get(k, (0, 0))
        want[k] = (e + 1, x + (rk >= 5))
    assert got == want


def test_stored_row_audit(spark, folder, logs):
    got = {(r["log_date"], r["rule"]): r["rows"] for r in collect(stored.stored_row_audit(spark, folder))}
    want = {}
    for d, lab, sl, msg, it, ts in zip(logs.log_date, logs.labels, logs.source_location, logs.message,
                                       logs.ingestion_time, logs.timestamp):
        broken = []
        if lab is not None and as_object(lab) is None:
            broken.append("bad_labels")
        if sl is not None and as_object(sl) is None:
            broken.append("bad_source_location")
        if msg is not None and (len(msg) > 1014 or (len(msg) > 1000 and not msg.endswith("...[TRUNCATED]"))):
            broken.append("long_message")
        if it < ts:
            broken.append("late_ingestion")
        for b in broken:
            want[(d, b)] = want.get((d, b), 0) + 1
    assert got == want


def test_sketches_within_five_percent(spark, folder, logs):
    got = {(r["project_id"], r["log_date"]): r for r in collect(stored.distinct_traces_approx(spark, folder))}
    traced = logs[logs.trace_id.notna()]
    for (p, d), g in traced.groupby(["project_id", "log_date"], dropna=False):
        p = None if (isinstance(p, float) and math.isnan(p)) else p
        r = got[(p, d)]
        assert r["rows"] == len(g)
        assert abs(r["traces_estimate"] - g.trace_id.nunique()) <= 0.05 * g.trace_id.nunique()
    q = {r["resource_type"]: r for r in collect(stored.message_length_quantiles(spark, folder))}
    for rt, g in logs[logs.message.notna()].groupby("resource_type", dropna=False):
        rt = None if (isinstance(rt, float) and math.isnan(rt)) else rt
        lengths = sorted(len(m) for m in g.message)
        r = q[rt]
        assert r["messages"] == len(lengths) and r["max_length"] == lengths[-1]
        for qq, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = lengths[max(0, math.ceil(qq * len(lengths)) - 1)]
            assert abs(r[col] - exact) <= 0.05 * exact, (rt, col)


def walk(series, need, auto_close, as_of):
    """Python statement of the incident rules over (start, breach, fire) buckets."""
    out, opened, last_end = [], None, None
    for start, breach, fire in series:
        end = start + pd.Timedelta(seconds=60)
        if opened is not None and auto_close is not None and start >= last_end + pd.Timedelta(seconds=auto_close):
            out.append((opened, last_end + pd.Timedelta(seconds=auto_close), "auto_closed"))
            opened = None
        if opened is not None:
            if not breach:
                out.append((opened, end, "recovered"))
                opened = None
        elif fire:
            opened = end
        last_end = end
    if opened is not None:
        out.append((opened, last_end + pd.Timedelta(seconds=auto_close) if auto_close is not None else None, "auto_closed"))
    return [(o, c, s) if c is not None and c <= as_of else (o, None, "open") for o, c, s in out]


def test_policy_incidents(spark, folder, logs):
    got = {(r["policy_id"], r["project_id"], r["opened_at"]): (r["closed_at"], r["status"])
           for r in collect(monitoring.policy_incidents(spark, folder))}
    policies = pq.read_table(f"{folder}/alert_policies.parquet").to_pylist()
    as_of = pd.Timestamp("2024-04-01")
    logs = logs.assign(minute=[pd.Timestamp(t).floor("min") for t in logs.ts])
    want = {}
    for pol in policies:
        if not pol["enabled"]:
            continue
        for project, g in logs.groupby("project_id", dropna=False):
            project = None if (isinstance(project, float) and math.isnan(project)) else project
            minutes = sorted(set(g.minute))
            per_cond = []
            for c in pol["conditions"]:
                rows = g if c["resource_type"] is None else g[g.resource_type == c["resource_type"]]
                breach = {}
                for mnt, mg in rows.groupby("minute"):
                    v = len(mg) if c["metric"] == "entry_count" else (mg["rank"] >= 5).sum() / len(mg)
                    breach[mnt] = v > c["threshold"] if c["comparison"] == "GT" else v < c["threshold"]
                need = max(1, math.ceil(c["duration_s"] / 60))
                fire, run = {}, 0
                for mnt in sorted(breach):
                    prev = mnt - pd.Timedelta(minutes=1)
                    run = (run + 1 if prev in breach and breach[prev] and run > 0 else 1) if breach[mnt] else 0
                    fire[mnt] = breach[mnt] and run >= need
                per_cond.append((breach, fire))
            comb = any if pol["combiner"] == "OR" else all
            series = [(m, comb(b.get(m, False) for b, _ in per_cond), comb(f.get(m, False) for _, f in per_cond))
                      for m in minutes]
            ac = None if pol["auto_close_s"] is None or (isinstance(pol["auto_close_s"], float) and math.isnan(pol["auto_close_s"])) else int(pol["auto_close_s"])
            for o, cl, st in walk(series, None, ac, as_of):
                want[(pol["policy_id"], project, o.to_pydatetime())] = (None if cl is None else cl.to_pydatetime(), st)
    assert len(want) > 0
    assert got == want


def test_incident_summary_follows_incidents(spark, folder):
    inc = collect(monitoring.alert_incidents(spark, folder))
    got = {r["project_id"]: r for r in collect(monitoring.incident_summary(spark, folder))}
    per = {}
    for r in inc:
        per.setdefault(r["project_id"], []).append(r)
    assert set(got) == set(per)
    for p, rows in per.items():
        g = got[p]
        assert g["incidents"] == len(rows)
        assert g["still_open"] == sum(r["status"] == "open" for r in rows)
        assert g["last_opened_at"] == max(r["opened_at"] for r in rows)


def test_label_key_cardinality(spark, folder, logs):
    got = {(r["project_id"], r["log_date"], r["label_key"]): r for r in collect(stored.label_key_cardinality(spark, folder))}
    want = {}
    for p, d, lab in zip(logs.project_id, logs.log_date, logs.labels):
        obj = as_object(lab)
        if obj is None:
            continue
        for k, v in obj.items():
            entry = want.setdefault((p, d, k), [0, set()])
            entry[0] += 1
            entry[1].add(field_text(v))
    assert set(got) == set(want)
    for k, (rows, values) in want.items():
        assert got[k]["rows"] == rows
        distinct = len(values - {None})
        assert abs(got[k]["distinct_values"] - distinct) <= max(1, 0.05 * distinct)


def test_policy_breach_minutes(spark, folder, logs):
    got = {(r["policy_id"], r["condition_index"], r["project_id"], r["window_start"]): r["fires"]
           for r in collect(monitoring.policy_breach_minutes(spark, folder))}
    policies = pq.read_table(f"{folder}/alert_policies.parquet").to_pylist()
    logs = logs.assign(minute=[pd.Timestamp(t).floor("min") for t in logs.ts])
    want = {}
    for pol in policies:
        if not pol["enabled"]:
            continue
        for idx, c in enumerate(pol["conditions"]):
            rows = logs if c["resource_type"] is None else logs[logs.resource_type == c["resource_type"]]
            for project, g in rows.groupby("project_id", dropna=False):
                project = None if (isinstance(project, float) and math.isnan(project)) else project
                breach = {}
                for mnt, mg in g.groupby("minute"):
                    v = len(mg) if c["metric"] == "entry_count" else (mg["rank"] >= 5).sum() / len(mg)
                    breach[mnt] = v > c["threshold"] if c["comparison"] == "GT" else v < c["threshold"]
                need, run = max(1, math.ceil(c["duration_s"] / 60)), 0
                for mnt in sorted(breach):
                    prev = mnt - pd.Timedelta(minutes=1)
                    run = (run + 1 if prev in breach and breach[prev] and run > 0 else 1) if breach[mnt] else 0
                    if breach[mnt]:
                        want[(pol["policy_id"], idx, project, mnt.to_pydatetime())] = run >= need
    assert got == want
