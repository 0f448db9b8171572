"""Counts of stored logs per minute, kept in a table of their own so that charts over months don't read the logs.

The counts of each (shard, log_date) partition are stored under a version that stands for the partition's data
files.  A refresh counts only partitions whose files have changed since, whether rows came late or were
deleted, and then lists the versions that hold now.  Until that list is there readers see the counts
before; a refresh that was interrupted is simply repeated.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from logweave.functions.time import epoch_minute
from logweave.store import files
from logweave.store.shards import PARTITION_COLUMNS, read_shards

COUNTS = "window_start timestamp, project_id string, resource_type string, severity string, entries long"


def _versions(spark: SparkSession, tables: str) -> dict[str, str]:
    """For each partition, its folder among the counts: data files never change, so their names tell the version."""
    held: dict[str, list[str]] = {}
    for path in sorted(read_shards(spark, tables).inputFiles()):
        held.setdefault("/".join(path.rsplit("/", 3)[1:3]), []).append(path)
    return {p: f"{p}/version={hashlib.sha256(repr(paths).encode()).hexdigest()[:32]}" for p, paths in held.items()}


def _current(spark: SparkSession, counts: str) -> set[str]:
    """Folders that the last refresh listed."""
    done = sorted(files.matching(spark, f"{counts}/_refreshes/*/_SUCCESS"))
    return {r.value for r in spark.read.text(os.path.dirname(done[-1])).collect()} if done else set()


def _list_versions(spark: SparkSession, counts: str, folders: Iterable[str]) -> None:
    number = len(files.matching(spark, f"{counts}/_refreshes/*"))
    spark.createDataFrame([(f,) for f in folders], "value string").coalesce(1).write.text(f"{counts}/_refreshes/{number:08}")


def refresh_counts(spark: SparkSession, tables: str, counts: str) -> int:
    """Bring the counts in the folder ``counts`` up to date with ``tables``; returns how many partitions were counted."""
    versions, known = _versions(spark, tables), _current(spark, counts)
    changed = [(*(x.split("=")[1] for x in folder.split("/")),) for folder in versions.values() if folder not in known]
    if changed:
        # One row for each partition, not for each record.
        listed = spark.createDataFrame(changed, "shard string, log_date string, version string").select(
            F.col("shard").cast("int"), F.col("log_date").cast("date"), "version")
        days = sorted({day for _, day, _ in changed})
        rows = read_shards(spark, tables).where(F.col("log_date").isin([F.lit(d).cast("date") for d in days]))
        entries = rows.groupBy(*PARTITION_COLUMNS, epoch_minute("timestamp").alias("window_start"), "project_id",
                               "resource_type", "severity").agg(F.count(F.lit(1)).alias("entries"))
        (entries.join(F.broadcast(listed), PARTITION_COLUMNS).repartition(*PARTITION_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS, "version").parquet(counts))
    if set(versions.values()) != known:
        _list_versions(spark, counts, versions.values())
    return len(changed)


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Entries per minute, project, resource type and severity, as of the last refresh."""
    folders = [os.path.join(counts, folder) for folder in sorted(_current(spark, counts))]
    return spark.read.schema(COUNTS).parquet(*folders) if folders else spark.createDataFrame([], COUNTS)
