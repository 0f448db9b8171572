"""Time ranges in SQL, stored counts and merged files of the published shard tables."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from logweave.plans import stored
from logweave.store import rollup, shards as store
from logweave.store.catalog import create_range_function
from logweave.store.compact import compact_files


@pytest.fixture()
def tables(spark, sf0001):
    return stored.published_history(spark, sf0001, "maintenance")


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_sql_range_reads_only_its_days(spark, tables):
    create_range_function(spark, tables)
    query = "SELECT * FROM logs_between(TIMESTAMP'{}', TIMESTAMP'{}')".format
    all_rows = store.read_shards(spark, tables).select(*stored.STORED_COLUMNS)
    times = ["2024-02-10 22:30:00Z", "2024-02-15 00:00:00Z", "2024-02-20 03:15:00+02:00"]
    both = spark.sql(query(times[0], times[2]))
    assert both.columns == stored.STORED_COLUMNS
    want = all_rows.where(f"timestamp >= TIMESTAMP'{times[0]}' AND timestamp < TIMESTAMP'{times[2]}'")
    assert _rows(both) == _rows(want) == sorted(_rows(spark.sql(query(*times[:2]))) + _rows(spark.sql(query(*times[1:]))))
    assert spark.sql(query(times[2], times[0])).count() == 0
    plan = both._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "log_date" in filters and "2024-02-10" in filters and "2024-02-20" in filters
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert spark.sql(query(times[0], times[2])).count() == want.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_counts_follow_the_tables(spark, tables, scratch, monkeypatch):
    counts = os.path.join(scratch, "counts")

    def fresh():
        minute = F.date_trunc("minute", "timestamp")
        return _rows(store.read_shards(spark, tables).groupBy(minute, "project_id", "resource_type", "severity").count())

    assert rollup.read_counts(spark, counts).count() == 0
    partitions = store.read_shards(spark, tables).select("shard", "log_date").distinct().count()
    assert rollup.refresh_counts(spark, tables, counts) == partitions
    assert _rows(rollup.read_counts(spark, counts)) == fresh()
    assert rollup.refresh_counts(spark, tables, counts) == 0
    rows = store.read_shards(spark, tables).where("log_date > '2024-01-01'")
    one = rows.agg(F.min(F.struct("log_date", "shard"))).first()[0]
    late = rows.where((F.col("log_date") == one.log_date) & (F.col("shard") == one.shard)).limit(1).checkpoint()
    store.append(spark, late, tables)
    before = _rows(rollup.read_counts(spark, counts))

    def stop(*args):
        raise KeyboardInterrupt

    # Interrupted after the counts were written, before they were listed: readers keep the earlier ones.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(rollup, "_list_versions", stop)
        rollup.refresh_counts(spark, tables, counts)
    assert _rows(rollup.read_counts(spark, counts)) == before
    assert rollup.refresh_counts(spark, tables, counts) == 1
    assert _rows(rollup.read_counts(spark, counts)) == fresh() != before
    stored.expire_partitions(spark, tables, "2024-03-15", drop=True)
    assert rollup.refresh_counts(spark, tables, counts) == 0
    assert _rows(rollup.read_counts(spark, counts)) == fresh()


def test_compaction_changes_files_but_no_row(spark, tables):
    day = store.read_shards(spark, tables).where("log_date BETWEEN '2024-01-10' AND '2024-01-12'").checkpoint()
    for i in range(3):
        store.append(spark, day.where(F.pmod(F.hash("message"), F.lit(3)) == i), tables)
    before = _rows(store.read_shards(spark, tables))
    report = compact_files(spark, tables).collect()
    assert _rows(store.read_shards(spark, tables)) == before
    assert all(r.files_after == 1 <= r.files_before for r in report)
    assert {r.log_date for r in report if r.files_before > 1} <= {dt.date(2024, 1, d) for d in (10, 11, 12)}
    assert sum(r.rows for r in report) == len(before) and max(r.files_before for r in report) > 1
    files = spark.table(tables).inputFiles()
    compact_files(spark, tables)
    assert sorted(spark.table(tables).inputFiles()) == sorted(files)
    # A small target keeps several files, none more than before.
    compact_files(spark, tables, 4000)
    assert _rows(store.read_shards(spark, tables)) == before
