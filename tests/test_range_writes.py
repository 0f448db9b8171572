"""Partitioned writes of a stream leave few files, however many messages a folder gets."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from logweave.config import session_conf
from logweave.schemas import LOG_MESSAGES
from logweave.store import shards
from logweave.streaming import jobs

TASKS = 32


@pytest.fixture()
def landing(spark, scratch):
    """2,000 messages, made up for the test, of 20 sources and 10 days."""
    day = F.floor(F.col("id") / 20) % 10
    rows = spark.range(2000).select(
        F.col("id").alias("msg_id"), F.timestamp_seconds(F.lit(1_704_110_400) + day * 86_400).alias("publish_time"),
        F.concat(F.lit("project-"), F.col("id") % 20).alias("source_project"), F.lit("direct").alias("route"),
        F.format_string('{"severity": "INFO", "message": "m", "timestamp": "2024-01-%02dT12:00:00Z"}', day + 1).cast("binary").alias("data"))
    folder = os.path.join(scratch, "landing")
    rows.select([F.col(f.name).cast(f.dataType) for f in LOG_MESSAGES]).coalesce(1).write.parquet(folder)
    return folder


def _files(folder):
    return glob.glob(f"{folder}/**/*.parquet", recursive=True)


def test_archive_has_about_a_file_for_each_source_and_day(spark, landing, scratch):
    out, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "checkpoint")
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(TASKS)}):
        jobs.run_archive(spark, jobs.message_stream(spark, landing), out, checkpoint)
    kept = jobs.read_archive(spark, out)
    assert kept.count() == kept.select("msg_id").distinct().count() == 2000
    assert kept.select("source", "arrival_date").distinct().count() == 200
    assert len(_files(out)) <= 200 + TASKS


def test_small_archive_is_written_by_all_cores_without_side_files(spark, landing, scratch):
    out = os.path.join(scratch, "archive")
    jobs.run_archive(spark, jobs.message_stream(spark, landing), out, os.path.join(scratch, "checkpoint"))
    names = [name for folder, _, found in os.walk(out) if "arrival_date=" in folder for name in found]
    tasks = {name.split("-")[1] for name in names}
    assert all(name.endswith(".parquet") and not name.startswith(".") for name in names)
    assert len(tasks) > 2 * spark.sparkContext.defaultParallelism


def test_micro_batch_leaves_about_a_file_for_each_shard_and_day(spark, landing, scratch):
    tables, dead, counters, checkpoint = (os.path.join(scratch, x) for x in ("tables", "dead", "counters", "checkpoint"))
    shards.create_shard_tables(spark, tables)
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(TASKS)}):
        jobs.run_ingest_stream(spark, jobs.message_stream(spark, landing), tables, dead, counters, checkpoint)
    stored = shards.read_shards(spark, tables)
    folders = stored.select("shard", "log_date").distinct().count()
    assert stored.count() == stored.select("msg_id").distinct().count() == 2000
    assert len(_files(tables)) <= folders + spark.sparkContext.defaultParallelism
