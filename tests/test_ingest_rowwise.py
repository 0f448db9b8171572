"""The Spark ingest jobs against a row-at-a-time statement of the same rules over real samples."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from logweave.plans import ingest
from tests import rowwise_rules as ref


def _json_equal(a, b):
    if a is None or b is None:
        return a is b
    return json.loads(a) == json.loads(b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def expected(folder):
    table = pq.read_table(f"{folder}/log_messages.parquet").to_pylist()
    by_id = {}
    for row in table:
        by_id.setdefault(row["msg_id"], row)
    return {mid: (row, ref.classify(row["data"])) for mid, row in by_id.items()}


def test_parse_json_matches_rowwise_rules(spark, folder, expected):
    got = {r["msg_id"]: r["valid"] for r in ingest.parse_json(spark, folder).collect()}
    assert set(got) == set(expected)
    wrong = [m for m, (_, c) in expected.items() if got[m] != (c["reason"] != "parse_error")]
    assert not wrong, [expected[m][0]["data"][:120] for m in wrong[:5]]


def test_normalize_logs_matches_rowwise_rules(spark, folder, expected):
    rows = {r["msg_id"]: r.asDict() for r in ingest.normalize_logs(spark, folder).collect()}
    valid = {m: c for m, (_, c) in expected.items() if c["reason"] != "parse_error"}
    assert set(rows) == set(valid)
    text_cols = ["timestamp_text", "severity", "resource_type", "project_id", "trace_id",
                 "span_id", "resource_name"]
    for m, c in valid.items():
        got = rows[m]
        for col in text_cols:
            assert got[col] == c[col], (m, col, got[col], c[col])
        for col in ["labels", "source_location"]:
            assert _json_equal(got[col], c[col]), (m, col, got[col], c[col])


def test_conform_schema_matches_rowwise_rules(spark, folder, expected):
    rows = {r["msg_id"]: r for r in ingest.conform_schema(spark, folder).collect()}
    for m, (_, c) in expected.items():
        if c["reason"] == "parse_error":
            continue
        got = rows[m]
        assert got["accepted"] == (c["timestamp"] is not None), (m, c["timestamp_text"])
        if c["timestamp"] is not None:
            assert got["timestamp"].replace(tzinfo=dt.timezone.utc) == c["timestamp"]


def test_ingest_counters_match_rowwise_rules(spark, folder, expected):
    rows = pq.read_table(f"{folder}/log_messages.parquet").num_rows
    got = ingest.ingest_counters(spark, folder).first().asDict()
    outcomes = [c for _, c in expected.values()]
    assert got["messages"] == len(expected)
    assert got["parse_errors"] == sum(c["reason"] == "parse_error" for c in outcomes)
    assert got["valid_logs"] == got["messages"] - got["parse_errors"]
    assert got["timestamp_rejects"] == sum(c["reason"] == "invalid_timestamp" for c in outcomes)
    assert got["stored"] == sum(c["reason"] is None for c in outcomes)
    assert got["truncated"] == sum(c["reason"] is None and c["truncated"] for c in outcomes)
    assert got["redelivered"] == rows - len(expected)


def test_ingest_batch_matches_rowwise_rules(spark, folder, expected):
    df = ingest.ingest_batch(spark, folder)
    got = {r["msg_id"]: r for r in df.collect()}
    stored = {m: c for m, (_, c) in expected.items() if c["reason"] is None}
    assert set(got) == set(stored)
    for m, c in stored.items():
        g = got[m]
        assert g["timestamp"].replace(tzinfo=dt.timezone.utc) == c["timestamp"]
        for col in ["severity", "message", "resource_type", "project_id", "trace_id", "span_id", "resource_name"]:
            assert g[col] == c[col], (m, col)
        assert g["shard"] == c["shard"] and g["log_date"] == c["log_date"]
        assert g["pipeline_version"] == "1.0.0"
    assert df.schema["shard"].dataType.simpleString() == "int"


def test_dead_letters_are_the_rest(spark, folder, expected):
    dead = {r["msg_id"]: r for r in ingest.dead_letters(spark, folder).collect()}
    rejected = {m: (row, c) for m, (row, c) in expected.items() if c["reason"] is not None}
    assert set(dead) == set(rejected)
    for m, (row, c) in rejected.items():
        assert dead[m]["reject_reason"] == c["reason"]
        assert bytes(dead[m]["raw"]) == row["data"]
        assert dead[m]["source_project"] == row["source_project"]


def test_enrich_logs_cuts_and_stamps(spark, folder, expected):
    rows = {r["msg_id"]: r for r in ingest.enrich_logs(spark, folder).collect()}
    valid = {m: c for m, (_, c) in expected.items() if c["reason"] != "parse_error"}
    assert set(rows) == set(valid)
    stamps = {r["ingestion_time"] for r in rows.values()}
    assert len(stamps) == 1
    for m, c in valid.items():
        assert rows[m]["message"] == c["message"]
        assert rows[m]["pipeline_version"] == "1.0.0"


def test_reject_malformed_is_the_parse_errors(spark, folder, expected):
    rows = {r["msg_id"]: r for r in ingest.reject_malformed(spark, folder).collect()}
    bad = {m: row for m, (row, c) in expected.items() if c["reason"] == "parse_error"}
    assert set(rows) == set(bad)
    assert all(bytes(rows[m]["raw"]) == bad[m]["data"] and rows[m]["reject_reason"] == "parse_error" for m in bad)


def test_observed_run_counters_match(spark, folder, expected):
    _, _, counters = ingest._ingest_run(spark, folder)
    outcomes = [c for _, c in expected.values()]
    assert counters["messages"] == len(expected)
    assert counters["parse_errors"] == sum(c["reason"] == "parse_error" for c in outcomes)
    assert counters["valid_logs"] == counters["messages"] - counters["parse_errors"]
    assert counters["stored"] == sum(c["reason"] is None for c in outcomes)
    assert counters["timestamp_rejects"] == sum(c["reason"] == "invalid_timestamp" for c in outcomes)
