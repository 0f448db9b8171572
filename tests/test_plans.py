"""Physical plans of the ingest path: one JSON parse, no Python, pruned scans."""

from pyspark.sql import functions as F

from logweave.operators import ingest as ops
from logweave.plans import ingest
from logweave.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_once_even_under_filters(spark, sf0001):
    records = ops.stored_records(read_table(spark, sf0001, "log_messages"), ["timestamp", "shard", "severity"])
    filtered = records.where((F.col("severity") == "ERROR") & (F.col("shard") == 2))
    text = plan_text(filtered)
    assert text.count("parseJson") == 1
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(ingest.parse_json(spark, sf0001))
    assert "ReadSchema: struct<msg_id:bigint,data:binary>" in text


def test_counters_shuffle_only_flags(spark, sf0001):
    text = plan_text(ops.ingest_counters(read_table(spark, sf0001, "log_messages")))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("data" not in line for line in exchanges)
