"""Jobs over stored records, archive objects and calls against their reference SQL."""

import os

import duckdb
import pytest

from logweave import streaming
from logweave.plans import app, archive, ingest, monitoring, sql, stored
from tests.compare import assert_same_rows

JOBS = {
    "shard_counts": stored.shard_counts, "assign_shard": stored.assign_shard,
    "split_shards": stored.split_shards, "severity_rank": stored.severity_rank,
    "severity_mix_by_resource": stored.severity_mix_by_resource,
    "nonstandard_severities": stored.nonstandard_severities, "top_projects_daily": stored.top_projects_daily,
    "trace_integrity": stored.trace_integrity, "project_daily_summary": stored.project_daily_summary,
    "shard_skew": stored.shard_skew, "error_rate": monitoring.error_rate,
    "entries_over_time": monitoring.entries_over_time, "tumbling_window": stored.tumbling_window,
    "sustained_breach": monitoring.sustained_breach, "day_partitioning": stored.day_partitioning,
    "shard_scan": stored.shard_scan, "message_search": stored.message_search,
    "partition_retention": stored.partition_retention, "dedupe_stored_logs": stored.dedupe_stored_logs,
    "archive_usage": archive.archive_usage, "archive_retention": archive.archive_retention,
    "trace_span_ids": app.trace_span_ids, "truncate_message": app.truncate_message,
    "iso_timestamps": app.iso_timestamps, "team_cost_report": ingest.team_cost_report,
    "compliance_retention": stored.compliance_retention, "expire_raw_archive": streaming.expire_raw_archive,
}


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ["central_logs", "archive_objects", "app_log_calls", "log_messages", "log_sources", "alert_policies"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')")
    return con


def test_every_sql_file_has_a_job():
    assert set(sql.names()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    if name not in sql.names():
        pytest.skip("no reference SQL")
    root = os.path.join(data_root, folder)
    result = duck(root).execute(sql.load(name))
    columns = [d[0] for d in result.description]
    assert_same_rows(JOBS[name](spark, root), result.fetchall(), columns)
