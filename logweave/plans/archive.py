"""Raw-archive jobs: usage and lifecycle over the archive bucket's listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from logweave.config import ARCHIVE_RETENTION_DAYS, prepare_session
from logweave.functions.time import utc_date
from logweave.sources.tables import read_table


def _objects(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "archive_objects")


def archive_usage(spark: SparkSession, root: str) -> DataFrame:
    """Objects, bytes and entries per source project, creation day and storage class."""
    return (_objects(spark, root)
            .groupBy("source_project", utc_date("created_at").alias("created_date"), "storage_class")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.sum("size_bytes").cast("long").alias("bytes"),
                 F.coalesce(F.sum("entry_count"), F.lit(0)).cast("long").alias("entries"),
                 F.count_if(F.col("entry_count").isNull()).alias("uncounted"),
                 F.count_if(F.col("size_bytes") == 0).alias("empty_objects")))


def expired_objects(objects: DataFrame, as_of: str, retention_days: int = ARCHIVE_RETENTION_DAYS) -> DataFrame:
    """Objects whose age in whole UTC days at ``as_of`` reaches the retention."""
    age = F.datediff(F.lit(dt.date.fromisoformat(as_of)), utc_date("created_at"))
    return (objects.select("object_name", "source_project", "created_at", "size_bytes", age.alias("age_days"))
            .where(F.col("age_days") >= retention_days))


def archive_retention(spark: SparkSession, root: str, as_of: str = "2024-03-01",
                      retention_days: int = ARCHIVE_RETENTION_DAYS, retained_to: str | None = None) -> DataFrame:
    """Archive objects the lifecycle rule deletes at ``as_of``.

    Reports only by default.  With ``retained_to``, a new folder, the listing without the deleted
    objects is written there, to take the place of the old one; the input listing is never modified.
    """
    objects = _objects(spark, root)
    if retained_to is not None:
        retained_listing(objects, as_of, retention_days).write.parquet(retained_to)
    return expired_objects(objects, as_of, retention_days)


def retained_listing(objects: DataFrame, as_of: str, retention_days: int = ARCHIVE_RETENTION_DAYS) -> DataFrame:
    """The listing after applying the lifecycle rule: objects younger than the retention."""
    expired = expired_objects(objects, as_of, retention_days).select("object_name")
    return objects.join(expired, "object_name", "left_anti")
