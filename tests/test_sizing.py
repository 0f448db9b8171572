"""The batch ingest's write buckets and shuffle partitions follow the input's size."""

from logweave.plans.ingest import TARGET_FILE_BYTES, ingest_buckets, ingest_partitions
from logweave.sources.tables import read_table


def test_buckets_and_partitions_grow_with_bytes(spark, sf0001):
    messages = read_table(spark, sf0001, "log_messages")
    days = messages.selectExpr("count(distinct to_date(publish_time))").first()[0]
    assert ingest_buckets(spark, messages, 1) == 1
    per_bucket = 4 * days * TARGET_FILE_BYTES
    assert ingest_buckets(spark, messages, 3 * per_bucket) in (3, 4)
    assert ingest_buckets(spark, messages, 10_000 * per_bucket) >= 9_000
    assert ingest_partitions(spark, 1) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ingest_partitions(spark, 10_000 * TARGET_FILE_BYTES) == 10_000
