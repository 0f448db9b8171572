"""Application side: envelopes, publishing and the merged stream."""

import hashlib
import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave.operators import ingest as ops
from logweave.plans import app


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def calls(folder):
    df = pq.read_table(f"{folder}/app_log_calls.parquet").to_pandas().drop_duplicates("call_id")
    return df.astype(object).where(df.notna(), None)


def expected_envelope(c):
    level = c["level"] if c["level"] not in (None, "") else "INFO"
    message = c["message"] if c["message"] not in (None, "") else f"Sample {level} message from application"
    h = hashlib.md5(str(c["call_id"]).encode()).hexdigest()
    ts = pd.Timestamp(c["called_at"]).tz_convert("UTC")
    return {
        "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "severity": level,
        "textPayload": message,
        "resource": {"type": "cloud_run_revision",
                     "labels": {"project_id": c["project_id"], "service_name": c["service_name"],
                                "revision_name": c["revision_name"]}},
        "labels": {"component": c["component"], "version": c["version"]},
        "trace": f"projects/{c['project_id'] if c['project_id'] is not None else 'None'}/traces/{h}",
        "spanId": h[:16],
    }


def test_encode_envelopes(spark, folder, calls):
    got = {r.call_id: json.loads(r.envelope) for r in app.encode_envelopes(spark, folder).collect()}
    assert len(got) == len(calls)
    for c in calls.to_dict("records"):
        assert got[c["call_id"]] == expected_envelope(c)


def test_published_lines_parse_back(spark, folder, calls):
    lines = app.publish_logs(spark, folder)
    assert lines.count() == len(calls)
    messages = lines.select(F.monotonically_increasing_id().alias("msg_id"), F.current_timestamp().alias("publish_time"),
                            F.lit("app").alias("source_project"), F.lit("direct").alias("route"),
                            F.encode("value", "UTF-8").alias("data"))
    records = ops.classify(messages).collect()
    assert all(r.reject_reason is None for r in records)
    want = sorted((expected_envelope(c)["severity"], expected_envelope(c)["textPayload"][:1000], c["project_id"] or "")
                  for c in calls.to_dict("records"))
    got = sorted((r.severity, r.message[:1000], r.project_id or "") for r in records)
    assert got == want
    assert {r.resource_type for r in records} == {"cloud_run_revision"}


def test_publish_app_logs_reports_what_was_published(spark, folder, calls):
    got = {r.call_id: r for r in app.publish_app_logs(spark, folder).collect()}
    assert len(got) == len(calls)
    for c in calls.to_dict("records"):
        row = got[c["call_id"]]
        assert json.loads(row.envelope) == expected_envelope(c)
        assert pd.Timestamp(row.published_at, tz="UTC") == pd.Timestamp(c["called_at"]).tz_convert("UTC")


def test_fan_in_carries_every_message_and_call(spark, folder, calls):
    rows = app.fan_in(spark, folder).collect()
    got = {(r.origin, r.id): (r.source, r.route, pd.Timestamp(r.arrived_at, tz="UTC"), bytes(r.value)) for r in rows}
    assert len(got) == len(rows)
    messages = {m["msg_id"]: m for m in pq.read_table(f"{folder}/log_messages.parquet").to_pylist()}
    assert len(rows) == len(messages) + len(calls)
    for key, m in messages.items():
        arrived = pd.Timestamp(m["publish_time"]).tz_convert("UTC")
        assert got["broker", key] == (m["source_project"], m["route"], arrived, m["data"])
    for c in calls.to_dict("records"):
        source, route, arrived, value = got["app", c["call_id"]]
        assert (source, route, arrived) == (c["project_id"], "direct", pd.Timestamp(c["called_at"]).tz_convert("UTC"))
        assert json.loads(value) == expected_envelope(c)
