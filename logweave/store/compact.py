"""Merging the many small files that continuous ingest leaves in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logweave.config import checkpoint_root
from logweave.store.catalog import replace_partitions
from logweave.store.shards import CLUSTER_COLUMNS, PARTITION_COLUMNS, current_version, read_shards

TARGET_FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, tables: str) -> DataFrame:
    """(shard, log_date, rows, files, bytes) of every partition of the published ``tables``."""
    each = spark.table(current_version(spark, tables)).groupBy(
        *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size").count()
    return each.groupBy(*PARTITION_COLUMNS).agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def _one_file_each(rows: DataFrame) -> DataFrame:
    """Each of a partition's ``parts`` lies in one task, sorted like any stored file."""
    part = F.pmod(F.xxhash64("msg_id", "timestamp", "message"), F.col("parts"))
    return rows.repartition(*PARTITION_COLUMNS, part).sortWithinPartitions(*PARTITION_COLUMNS, *CLUSTER_COLUMNS)


def compact_files(spark: SparkSession, tables: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the partitions that hold more files than their size needs; returns files before and after for all partitions.

    No row changes, and the new files are sorted like any others.  Readers see all old files or all new ones, also if the job
    stops on its way.  Rows that are appended to a rewritten partition while the job runs would be lost, so pause the
    stream, or leave out the days it still writes to.
    """
    checkpoint_root(spark)
    needed = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
    before = now = partition_files(spark, tables).checkpoint()
    while not (crowded := now.where(F.col("files") > needed)).isEmpty():
        # Merged files can turn out smaller than their sum, so look again.
        listed = crowded.select(*PARTITION_COLUMNS, needed.alias("parts")).checkpoint()
        days = [r.log_date for r in listed.select("log_date").distinct().collect()]
        rows = read_shards(spark, tables).where(F.col("log_date").isin(days)).join(F.broadcast(listed), PARTITION_COLUMNS)
        replace_partitions(spark, tables, listed, rows, _one_file_each)
        now = partition_files(spark, tables).checkpoint()
    after = now.select(*PARTITION_COLUMNS, F.col("files").alias("files_after"), F.col("rows").alias("rows_after"))
    return before.join(after, PARTITION_COLUMNS).select(
        *PARTITION_COLUMNS, F.col("rows_after").alias("rows"), F.col("files").alias("files_before"), "files_after")
