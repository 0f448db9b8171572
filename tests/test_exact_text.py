"""Values that only careful text handling keeps; all rows are made up for the tests."""

from pyspark.sql import functions as F

from logweave.operators import ingest as ops
from logweave.operators import reports


def test_values_that_are_no_strings_become_their_json_text(spark):
    payload = '{"timestamp":"2024-01-01T00:00:00Z","severity":1.0,"message":{"b":1,"a":2},"trace":true,' \
              '"spanId":null,"resource":{"type":1e3,"labels":{"project_id":[1.50],"container_name":"c"}}}'
    rows = spark.createDataFrame([(1, bytearray(payload.encode()))], "msg_id long, data binary")
    row = ops.classify(rows).first()
    assert (row.severity, row.message, row.trace_id, row.span_id) == ("1.0", '{"b":1,"a":2}', "true", None)
    # Equal numbers, printed as doubles.
    assert (row.resource_type, row.project_id, row.resource_name) == ("1000.0", "[1.5]", "c")


def test_case_is_ignored_character_by_character(spark):
    rows = spark.createDataFrame([("card DECLİNED",), ("ΟΣ",), ("other",)], "message string")
    assert reports.message_search(rows, "declined").count() == 1
    assert reports.message_search(rows, "οσ").count() == 1


def test_labels_with_trailing_text_are_skipped(spark):
    rows = spark.createDataFrame([("p", '{"a":"1"} junk'), ("p", '{"a":"1"}'), ("p", None)], "project_id string, labels string")
    found = reports.label_key_cardinality(rows.withColumn("timestamp", F.timestamp_seconds(F.lit(0)))).collect()
    assert [(r.label_key, r.rows) for r in found] == [("a", 1)]
