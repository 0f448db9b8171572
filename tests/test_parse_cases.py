"""Parser behaviour on hand-made payloads covering the envelope rules."""

import pytest
from pyspark.sql import functions as F

from logweave.config import prepare_session
from logweave.operators import ingest as ops

T = '"timestamp":"2024-01-01T00:00:00Z"'

# Made-up payloads: (payload bytes, expected reject_reason, expected fields).
CASES = [
    ("{" + T + "}", None, {"severity": "INFO", "message": "", "resource_type": "unknown", "project_id": "unknown",
                           "resource_name": "", "labels": "{}", "source_location": "{}"}),
    ("{" + T + ',"severity":null,"labels":null}', None, {"severity": None, "labels": None}),
    ("{" + T + ',"message":"b"}', None, {"message": "b"}),
    ("{" + T + ',"textPayload":"","message":"b"}', None, {"message": ""}),
    ("{" + T + ',"textPayload":null,"message":"b"}', None, {"message": None}),
    ("{" + T + ',"textPayload":7}', None, {"message": "7"}),
    ("{" + T + ',"jsonPayload":{"message":"b"}}', None, {"message": ""}),
    ("{" + T + ',"severity":"INFO","severity":"ERROR"}', None, {"severity": "ERROR"}),
    ("{" + T + ',"resource":{"labels":{"project_id":null}}}', None, {"project_id": None, "shard": 2}),
    ("{" + T + ',"textPayload":"' + "x" * 1000 + '"}', None, {"message": "x" * 1000}),
    ("{" + T + ',"textPayload":"' + "😀" * 1001 + '"}', None, {"message": "😀" * 1000 + "...[TRUNCATED]"}),
    ('{"timestamp":"2024-01-01 00:00:00.5+05:30"}', None, {}),
    ("{}", "invalid_timestamp", {}),
    ('{"timestamp":"12:30:00"}', "invalid_timestamp", {}),
    ('{"timestamp":"2024-02-30T00:00:00Z"}', "invalid_timestamp", {}),
    ('{"timestamp":"2024-01-01t00:00:00Z"}', "invalid_timestamp", {}),
    ('{"timestamp":20240101}', "invalid_timestamp", {}),
    ("test log", "parse_error", {}),
    ("", "parse_error", {}),
    (b"\x7b\xff\x7d", "parse_error", {}),
    ("null", "parse_error", {}),
    ("42", "parse_error", {}),
    ("[{" + T + "}]", "parse_error", {}),
    ("{" + T + "} junk", "parse_error", {}),
    ("{" + T + "}{" + T + "}", "parse_error", {}),
    ("{" + T + "},{" + T + "}", "parse_error", {}),
    ("{" + T + '},"END"] {}', "parse_error", {}),
    ("{'severity':'INFO'}", "parse_error", {}),
    ("{" + T + ',"resource":null}', "parse_error", {}),
    ("{" + T + ',"resource":"x"}', "parse_error", {}),
    ("{" + T + ',"resource":{"labels":null}}', "parse_error", {}),
    ("{" + T + ',"x":NaN}', "parse_error", {}),
    ("  {" + T + "}\n", None, {}),
]


@pytest.fixture(scope="module")
def classified(spark):
    prepare_session(spark)
    rows = [(i, c if isinstance(c, bytes) else c.encode("utf-8")) for i, (c, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_id long, data binary").select(
        "msg_id", F.current_timestamp().alias("publish_time"), F.lit("p").alias("source_project"),
        F.lit("direct").alias("route"), "data")
    return {r["msg_id"]: r.asDict() for r in ops.classify(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(classified, i):
    _, reason, fields = CASES[i]
    got = classified[i]
    assert got["reject_reason"] == reason
    for col, want in fields.items():
        assert got[col] == want, (col, got[col])


def test_valid_flag_follows_reason(classified):
    for i, (_, reason, _) in enumerate(CASES):
        assert classified[i]["valid"] == (reason != "parse_error")
