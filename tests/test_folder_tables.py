"""Streams over a table that is a folder of part files, and how their writes spread over tasks."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave import streaming
from logweave.config import session_conf
from logweave.operators import ingest as ops
from logweave.store import shards


@pytest.fixture(scope="module")
def folder_root(sf0001, tmp_path_factory):
    """The messages as three part files in a folder named like the table."""
    root = tmp_path_factory.mktemp("tables")
    table = pq.read_table(f"{sf0001}/log_messages.parquet")
    os.makedirs(root / "log_messages.parquet")
    third = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * third, third), root / "log_messages.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [
    "ingest_stream", "stream_source", "archive_raw", "streaming_error_rate", "streaming_entries_over_time",
    "streaming_ingest_counters", "streaming_incidents"])
def test_streams_read_folder_tables(spark, sf0001, folder_root, job):
    rows = lambda root: sorted(map(str, getattr(streaming, job)(spark, root).drop("ingestion_time").collect()))
    assert rows(folder_root) == rows(sf0001)


def test_one_day_is_written_by_many_tasks(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    records = ops.classify(messages).withColumn("log_date", F.when(F.col("shard").isNotNull(), F.lit("2024-03-01").cast("date")))
    with session_conf(spark, {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}):
        laid_out = shards.clustered(records.select("msg_id", "shard", "log_date", *shards.CLUSTER_COLUMNS), adaptive=False)
        assert laid_out.select(F.spark_partition_id()).distinct().count() >= 16


def test_only_rejected_payloads_are_carried(spark, sf0001):
    rows = ops.classify(spark.read.parquet(f"{sf0001}/log_messages.parquet")).select("reject_reason", ops.rejected_payload())
    assert rows.where("reject_reason is null and data is not null").count() == 0
    assert rows.where("reject_reason is not null and data is null").count() == 0
