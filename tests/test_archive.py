"""Archive lifecycle: expired and retained objects split the listing exactly."""

import os

import pyarrow.parquet as pq

from logweave.plans import archive
from logweave.sources.tables import read_table


def test_expired_and_retained_partition_the_listing(spark, sf001):
    objects = read_table(spark, sf001, "archive_objects")
    expired = archive.expired_objects(objects, "2024-03-01")
    retained = archive.retained_listing(objects, "2024-03-01")
    names = {r.object_name for r in objects.select("object_name").collect()}
    gone = {r.object_name for r in expired.select("object_name").collect()}
    kept = {r.object_name for r in retained.select("object_name").collect()}
    assert gone | kept == names and not gone & kept
    assert all(r.age_days >= 30 for r in expired.collect())
    assert pq.read_table(f"{sf001}/archive_objects.parquet").num_rows == len(names)


def test_deleted_objects_leave_the_new_listing(spark, sf001, scratch):
    folder = os.path.join(scratch, "retained")
    gone = {r.object_name for r in archive.archive_retention(spark, sf001, retained_to=folder).collect()}
    before = pq.read_table(f"{sf001}/archive_objects.parquet").to_pylist()
    after = spark.read.parquet(folder)
    assert gone and {r.object_name for r in after.collect()} == {r["object_name"] for r in before} - gone
    assert archive.expired_objects(after, "2024-03-01").count() == 0
