"""Shard tables: existence checks, clustering, pruning and housekeeping."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.operators import ingest as ingest_ops
from logweave.plans import stored
from logweave.sources.tables import read_table
from logweave.schemas import SHARD_TABLE
from logweave.store import shards as store
from logweave.store import catalog
from logweave.store.catalog import publish_tables, replace_partitions
from logweave.store.files import remove_owned


def test_append_refuses_missing_tables(spark, sf0001, scratch):
    rows = stored.as_shard_rows(stored._history(spark, sf0001))
    with pytest.raises(store.ShardTableError):
        store.append(spark, rows, os.path.join(scratch, "none"))
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_append_refuses_other_schema(spark, sf0001, scratch):
    root = os.path.join(scratch, "t")
    other = StructType(list(SHARD_TABLE.fields) + [StructField("extra", StringType())])
    store.create_shard_tables(spark, root, schema=other)
    with pytest.raises(store.ShardTableError):
        store.append(spark, stored.as_shard_rows(stored._history(spark, sf0001)), root)


def test_files_are_sorted_and_partitioned(spark, sf001):
    root = stored.write_history(spark, sf001, "sorted-check")
    files = glob.glob(os.path.join(root, "shard=*", "log_date=*", "*.parquet"))
    assert files
    total = 0
    for path in files:
        meta = pq.ParquetFile(path).metadata.row_group(0)
        ts_chunk = [meta.column(i) for i in range(meta.num_columns) if meta.column(i).path_in_schema == "timestamp"][0]
        assert ts_chunk.physical_type == "INT64" and ts_chunk.statistics.has_min_max
        t = pq.read_table(path, columns=["severity", "resource_type", "project_id", "timestamp"])
        keys = [tuple((v is not None, (v or "").encode()) for v in row)
                for row in zip(*(t.column(c).to_pylist() for c in ["severity", "resource_type", "project_id"]))]
        assert keys == sorted(keys), path
        day = path.split("log_date=")[1].split("/")[0]
        assert {ts.strftime("%Y-%m-%d") for ts in t.column("timestamp").to_pylist()} == {day}
        total += t.num_rows
    assert total == spark.read.parquet(f"{sf001}/central_logs.parquet").count()


def test_search_for_a_trace_skips_files_without_it(spark, sf001):
    table = store.read_shards(spark, stored.write_history(spark, sf001, "trace-search"))

    def rows_read(trace: str) -> int:
        found = table.where(F.col("trace_id") == trace)
        found.collect()
        return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    trace = table.where("trace_id is not null").first()["trace_id"]
    assert 0 < rows_read(trace) < table.count() / 4
    assert rows_read(trace[:-16] + "0" * 16) == 0


def test_shard_scan_reads_only_needed_partitions(spark, sf001):
    root = stored.stored_tables(spark, sf001)
    plan = store.scan(spark, root, 3, "2024-02-01", "2024-02-07")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "shard" in plan and "log_date" in plan
    store.register_views(spark, root)
    assert spark.sql("SELECT count(*) FROM real_time_logs_shard_3").first()[0] == \
        store.read_shards(spark, root).where("shard = 3").count()


def test_retention_drops_only_expired_partitions(spark, sf001):
    before = stored._history(spark, sf001).count()
    report = stored.partition_retention(spark, sf001, drop=False)
    expired = report.agg(F.sum("rows")).first()[0]
    root = stored.write_history(spark, sf001, "retention-test")
    tables = publish_tables(spark, root, "retention_test")
    old = store.read_shards(spark, tables).where("log_date < '2023-12-16'").limit(3).checkpoint()
    stored.expire_partitions(spark, tables, "2024-03-15", drop=True)
    table = store.read_shards(spark, tables)
    assert table.count() == before - expired
    assert table.where("log_date < '2023-12-16'").count() == 0
    assert store.read_shards(spark, root).count() == before - expired  # the files are gone, too
    store.append(spark, old, tables)
    assert store.read_shards(spark, tables).count() == before - expired + 3


def test_days_of_tables_from_elsewhere_can_be_replaced(spark, sf001, scratch):
    """Their files stay, and rows that come later for a dropped day don't bring the old ones back."""
    root = os.path.join(scratch, "central_logs")
    rows = stored.as_shard_rows(stored._history(spark, sf001)).where("log_date between '2023-12-10' and '2023-12-20'")
    rows.write.partitionBy("shard", "log_date").parquet(root)
    tables, total = publish_tables(spark, root, "elsewhere"), rows.count()
    expired = stored.expire_partitions(spark, tables, "2024-03-15", drop=True).agg(F.sum("rows")).first()[0]
    assert 0 < expired < total
    assert store.read_shards(spark, root).count() == total
    assert store.read_shards(spark, tables).count() == total - expired
    store.append(spark, rows.where("log_date = '2023-12-11'").limit(2), tables)
    assert store.read_shards(spark, tables).count() == total - expired + 2
    # Nor do they in another catalog, or after another change.
    assert spark.table(publish_tables(spark, root, "elsewhere_again")).count() == total - expired + 2
    replace_partitions(spark, tables, rows.where("log_date = '2023-12-18'"))
    left = rows.where("log_date > '2023-12-15' and log_date != '2023-12-18'").count() + 2
    assert spark.table(tables).count() == spark.table(publish_tables(spark, root, "elsewhere_third")).count() == left


@pytest.mark.parametrize("step", ["_create_version", "_add_partitions", "_list_version", "_switch"])
def test_stopped_change_leaves_all_shards_as_they_were(spark, sf0001, scratch, monkeypatch, step):
    root = os.path.join(scratch, "central_logs")
    rows = stored.as_shard_rows(stored._history(spark, sf0001)).where("log_date between '2024-01-01' and '2024-01-05'").checkpoint()
    rows.write.partitionBy("shard", "log_date").parquet(root)
    tables = publish_tables(spark, root, f"stopped{step}")
    new = rows.where("log_date = '2024-01-03'").withColumn("message", F.lit("new"))
    real = getattr(catalog, step)

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(catalog, step, stop)
    with pytest.raises(KeyboardInterrupt):
        replace_partitions(spark, tables, new, new)
    assert spark.table(tables).where("message = 'new'").count() == 0 and spark.table(tables).count() == rows.count()

    def append_before(*args):  # a day that the new version doesn't know yet
        if args[1] == tables and step == "_switch":
            store.append(spark, rows.limit(3).withColumn("log_date", F.lit("2024-01-09").cast("date")), tables)
        return real(*args)

    monkeypatch.setattr(catalog, step, append_before)
    replace_partitions(spark, tables, new, new)
    assert spark.table(tables).where("message = 'new'").count() == new.count() == spark.table(tables).where("log_date = '2024-01-03'").count()
    assert spark.table(tables).count() == rows.count() + 3 * (step == "_switch")


def test_removal_refuses_foreign_paths(spark, sf001):
    with pytest.raises(PermissionError):
        remove_owned(spark, sf001)


def test_compaction_is_idempotent(spark, sf001):
    root = stored.published_history(spark, sf001, "compact_test")
    first = stored.compact_repeats(spark, root)
    rows = store.read_shards(spark, root).count()
    assert first > 0
    assert stored.compact_repeats(spark, root) == 0
    assert store.read_shards(spark, root).count() == rows


def test_reingest_replaces_only_the_range(spark, sf001):
    out = stored.reingest_days(spark, sf001, "2024-02-10", "2024-02-12")
    hist = stored._history(spark, sf001).withColumn("log_date", F.to_date("timestamp"))
    lo, hi = F.lit("2024-02-10").cast("date"), F.lit("2024-02-12").cast("date")
    outside_before = hist.where(~F.col("log_date").between(lo, hi)).count()
    assert out.where(~F.col("log_date").between(lo, hi)).count() == outside_before
    assert out.where(F.col("log_date").between(lo, hi)).where("pipeline_version = '0.9.0'").count() == 0
    fresh = ingest_ops.stored_records(read_table(spark, sf001, "log_messages")).where(F.col("log_date").between(lo, hi))
    cols = [c for c in out.columns if c != "ingestion_time"]
    inside = out.where(F.col("log_date").between(lo, hi)).select(*cols)
    assert inside.exceptAll(fresh.select(*cols)).count() == 0
    assert fresh.select(*cols).exceptAll(inside).count() == 0
