"""Jobs over stored log records: layout, scans, housekeeping and reports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from logweave.config import PARTITION_EXPIRY_DAYS, SHARD_COUNT, checkpoint_root, prepare_session, run_dir
from logweave.functions.ids import shard_number, shard_table_name
from logweave.functions.time import utc_date
from logweave.operators import ingest as ingest_ops
from logweave.operators import metrics, reports
from logweave.schemas import STORED_COLUMNS
from logweave.sources.tables import read_messages, read_table, table_path
from logweave.store import shards as store
from logweave.store.catalog import create_range_function, publish_tables, remove_unused, replace_partitions
from logweave.store.files import version
from logweave.store.rollup import read_counts, refresh_counts

_LAID_OUT: dict[tuple[str, str], str] = {}


def _history(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "central_logs")


def as_shard_rows(records: DataFrame, shards: int = SHARD_COUNT) -> DataFrame:
    """Stored records with the shard-table columns: msg_id (unknown: NULL), shard and log_date."""
    return records.select(F.lit(None).cast("long").alias("msg_id"), *STORED_COLUMNS,
                          shard_number("project_id", shards).alias("shard"),
                          utc_date("timestamp").alias("log_date"))


def write_history(spark: SparkSession, root: str, job: str) -> str:
    """Append every stored record of ``central_logs`` into new shard tables; returns their root."""
    tables_root = os.path.join(run_dir(spark, job), "central_logs")
    store.create_shard_tables(spark, tables_root)
    store.append(spark, as_shard_rows(_history(spark, root)), tables_root)
    return tables_root


def published_history(spark: SparkSession, root: str, job: str) -> str:
    """New shard tables holding ``central_logs``, in the catalog under a name of their own; returns the name."""
    return publish_tables(spark, write_history(spark, root, job), f"{job}_{uuid.uuid4().hex}")


def stored_tables(spark: SparkSession, root: str) -> str:
    """Shard tables holding ``central_logs``, laid out once per session and state of the input's files."""
    key = (version(spark, table_path(root, "central_logs")), spark.sparkContext.applicationId)
    if key not in _LAID_OUT:
        _LAID_OUT[key] = write_history(spark, root, "stored")
    return _LAID_OUT[key]


def _stored_view(spark: SparkSession, tables_root: str) -> DataFrame:
    return store.read_shards(spark, tables_root)


# ------------------------------------------------------------ layout and sinks

def shard_sink(spark: SparkSession, root: str) -> DataFrame:
    """Append central_logs into existing shard tables; the stored rows read back."""
    tables_root = write_history(spark, root, "shard_sink")
    return _stored_view(spark, tables_root).select(*STORED_COLUMNS, "shard", "log_date")


def clustered_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite central_logs as clustered, day-partitioned shard tables; rows read back."""
    tables_root = write_history(spark, root, "clustered_layout")
    return _stored_view(spark, tables_root).select(*STORED_COLUMNS, "shard", "log_date")


def day_partitioning(spark: SparkSession, root: str) -> DataFrame:
    """Lay central_logs out in (shard, log_date) partitions and report each partition."""
    tables_root = write_history(spark, root, "day_partitioning")
    table = _stored_view(spark, tables_root)
    return (table.groupBy("shard", "log_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("min_ts"),
                 F.max("timestamp").alias("max_ts")))


def split_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record tagged with the shard table it belongs to."""
    history = _history(spark, root)
    return history.select(shard_table_name(shard_number("project_id")).alias("table_name"), *STORED_COLUMNS)


def shard_scan(spark: SparkSession, root: str, shard: int = 3,
               start: str = "2024-02-01", end: str = "2024-02-07") -> DataFrame:
    """One shard over an inclusive date range, reading only its partitions.

    The shard tables are also published as views ``real_time_logs_shard_<n>``
    and ``central_logs`` for ad hoc SQL.
    """
    tables_root = stored_tables(spark, root)
    store.register_views(spark, tables_root)
    return store.scan(spark, tables_root, shard, start, end).select(*STORED_COLUMNS)


def message_search(spark: SparkSession, root: str, needle: str = "declined",
                   start: str = "2024-03-01", end: str = "2024-03-07",
                   project_id: str | None = None) -> DataFrame:
    """Stored entries of a date range whose message contains ``needle``, ignoring case."""
    tables_root = stored_tables(spark, root)
    rows = store.scan(spark, tables_root, None, start, end)
    return reports.message_search(rows, needle, project_id).select(*STORED_COLUMNS)


def partition_retention(spark: SparkSession, root: str, as_of: str = "2024-03-15",
                        expiry_days: int = PARTITION_EXPIRY_DAYS, drop: bool = False) -> DataFrame:
    """Expired (shard, log_date) partitions with their rows; removed only when ``drop``."""
    tables = stored_tables(spark, root) if not drop else published_history(spark, root, "retention")
    return expire_partitions(spark, tables, as_of, expiry_days, drop)


def expire_partitions(spark: SparkSession, tables: str, as_of: str,
                      expiry_days: int = PARTITION_EXPIRY_DAYS, drop: bool = False) -> DataFrame:
    """Report partitions whose log_date is before as_of - expiry; with ``drop``, also empty them.

    Dropping needs the tables' name in the catalog.  Of the files that held the dropped rows, it removes
    those that this process wrote; others are left to their owner.
    """
    checkpoint_root(spark)
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=expiry_days)
    old = store.read_shards(spark, tables).where(F.col("log_date") < F.lit(cutoff))
    expired = old.groupBy("shard", "log_date").agg(F.count(F.lit(1)).alias("rows"))
    if not drop:
        return expired
    report, held = expired.checkpoint(), old.inputFiles()
    replace_partitions(spark, tables, report)
    remove_unused(spark, tables, held)
    return report


# Days that logs of an environment are kept; other environments keep the partition expiry.
ENVIRONMENT_RETENTION_DAYS = {"stg": 30, "dev": 30}


def compliance_retention(spark: SparkSession, root: str, as_of: str = "2024-03-15") -> DataFrame:
    """Stored tables without the rows that outlived the retention of their project's environment."""
    tables = published_history(spark, root, "compliance_retention")
    expire_by_environment(spark, tables, read_table(spark, root, "log_sources"), as_of, delete=True)
    return store.read_shards(spark, tables).select(*STORED_COLUMNS, "shard", "log_date")


def expire_by_environment(spark: SparkSession, tables: str, sources: DataFrame, as_of: str,
                          default_days: int = PARTITION_EXPIRY_DAYS, environment_days: dict[str, int] | None = None,
                          delete: bool = False) -> DataFrame:
    """Report expired rows per environment and day, and delete them only with ``delete``.

    Projects without a registered environment keep the default.  A deletion gives only the partitions
    with expired rows new content.  It needs the tables' name in the catalog; old files that this process
    didn't write are left to their owner.
    """
    checkpoint_root(spark)
    days = ENVIRONMENT_RETENTION_DAYS if environment_days is None else environment_days
    today = dt.date.fromisoformat(as_of)
    cutoff = F.lit(today - dt.timedelta(days=default_days))
    for environment, kept in days.items():
        cutoff = F.when(F.col("environment") == environment, F.lit(today - dt.timedelta(days=kept))).otherwise(cutoff)
    # No partition from this day on can hold an expired row, so none is read.
    latest = today - dt.timedelta(days=min([default_days, *days.values()]))
    old = store.read_shards(spark, tables).where(F.col("log_date") < F.lit(latest))
    rows = (old.join(sources.select("project_id", "environment"), "project_id", "left")
            .withColumn("expired", F.col("log_date") < cutoff))
    report = (rows.where("expired").groupBy("environment", "log_date").agg(F.count(F.lit(1)).alias("rows")))
    if not delete:
        return report
    report, held = report.checkpoint(), old.inputFiles()
    changed = rows.where("expired").select("shard", "log_date").distinct().checkpoint()
    kept_rows = rows.where(~F.col("expired")).join(F.broadcast(changed), ["shard", "log_date"], "left_semi")
    replace_partitions(spark, tables, changed, kept_rows)
    remove_unused(spark, tables, held)
    return report


def dedupe_stored_logs(spark: SparkSession, root: str) -> DataFrame:
    """Compact repeated records, keeping the earliest stored copy; the table read back."""
    tables = published_history(spark, root, "dedupe")
    compact_repeats(spark, tables)
    return store.read_shards(spark, tables).select(*STORED_COLUMNS)


def compact_repeats(spark: SparkSession, tables: str) -> int:
    """Rewrite only the partitions that hold repeated records; returns how many.

    Records are equal when every column but ingestion_time matches (NULLs
    equal); the copy with the earliest ingestion_time stays.  ``tables`` is the tables' name in the catalog.
    """
    checkpoint_root(spark)
    table = store.read_shards(spark, tables)
    keys = [c for c in table.columns if c != "ingestion_time"]
    # Hashes find the partitions with repeats, so whole rows are shuffled for those only.
    dirty = (table.groupBy("shard", "log_date", F.xxhash64(*keys).alias("_hash")).count().where("count > 1")
             .select("shard", "log_date").distinct().checkpoint())
    n = dirty.count()
    if n:
        # One row per (shard, day) at most: a bounded partition listing.
        rewrite = (table.join(F.broadcast(dirty), ["shard", "log_date"], "left_semi")
                   .groupBy(*keys).agg(F.min("ingestion_time").alias("ingestion_time")))
        replace_partitions(spark, tables, dirty, rewrite)
    return n


def reingest_days(spark: SparkSession, root: str, start: str = "2024-02-10", end: str = "2024-02-12") -> DataFrame:
    """Replace the chosen days of the stored tables with a fresh ingest of the broker messages."""
    tables = published_history(spark, root, "reingest")
    replace_days(spark, tables, read_messages(spark, root), start, end)
    return store.read_shards(spark, tables).select(*STORED_COLUMNS, "shard", "log_date")


def replace_days(spark: SparkSession, tables: str, messages: DataFrame, start: str, end: str) -> None:
    """Re-ingest ``messages`` for log dates start..end into the catalog's ``tables``, in place of what those days hold."""
    chosen = F.col("log_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    replace_partitions(spark, tables, store.read_shards(spark, tables).where(chosen),
                       ingest_ops.stored_records(messages).where(chosen))


def logs_between(spark: SparkSession, root: str, start: str = "2024-02-10T22:30:00Z",
                 end: str = "2024-02-20T01:15:00Z") -> DataFrame:
    """Stored records from ``start`` up to ``end``, through the SQL function that reads only the days between."""
    tables = published_history(spark, root, "logs_between")
    function = create_range_function(spark, tables, f"between_{uuid.uuid4().hex}")
    return spark.sql(f"SELECT * FROM {function}(CAST(:start AS TIMESTAMP), CAST(:end AS TIMESTAMP))", {"start": start, "end": end})


def log_count_rollup(spark: SparkSession, root: str, as_of: str = "2024-03-15") -> DataFrame:
    """Entries per minute, project, resource type and severity, kept while logs are appended and old days expire."""
    tables, counts = published_history(spark, root, "rollup"), os.path.join(run_dir(spark, "rollup"), "counts")
    refresh_counts(spark, tables, counts)
    store.append(spark, ingest_ops.stored_records(read_messages(spark, root)), tables)
    refresh_counts(spark, tables, counts)
    expire_partitions(spark, tables, as_of, drop=True)
    refresh_counts(spark, tables, counts)
    return read_counts(spark, counts)


# ------------------------------------------------------------------ reports

def shard_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the four shard tables."""
    return reports.shard_counts(_history(spark, root))


def assign_shard(spark: SparkSession, root: str) -> DataFrame:
    """Each project's shard and table name, with its row load."""
    return reports.assign_shard(_history(spark, root))


def tumbling_window(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record with its 60-second event-time window."""
    return metrics.tumbling_window(_history(spark, root))


def distinct_traces_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct traces per project and day (HyperLogLog++, within a few percent)."""
    return reports.distinct_traces_approx(_history(spark, root))


def message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 of message length per resource type, with exact counts."""
    return reports.message_length_quantiles(_history(spark, root))


def severity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored severity with its RFC 5424 rank and row count."""
    return reports.severity_ranks(_history(spark, root))


def severity_mix_by_resource(spark: SparkSession, root: str) -> DataFrame:
    """Daily entries per resource type and standard severity level."""
    return reports.severity_mix(_history(spark, root))


def top_projects_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten projects with most entries each day and their share of the day."""
    return reports.top_projects_daily(_history(spark, root))


def stored_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the stored record's rules per day and rule."""
    return reports.stored_row_audit(_history(spark, root))


def nonstandard_severities(spark: SparkSession, root: str) -> DataFrame:
    """Severities that are not exactly a standard name, per project, with the level they map to."""
    return reports.nonstandard_severities(_history(spark, root))


def trace_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per project: malformed trace and span ids and traces naming another project."""
    return reports.trace_integrity(_history(spark, root))


def trace_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per trace: entries, projects, time span, errors and the first error text."""
    return reports.trace_summary(_history(spark, root))


def top_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent masked error-message patterns per project."""
    return reports.top_error_messages(_history(spark, root))


def top_error_locations(spark: SparkSession, root: str) -> DataFrame:
    """The five code locations emitting the most errors per project."""
    return reports.top_error_locations(_history(spark, root))


def component_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily entries and errors per application component and version (from labels)."""
    return reports.component_volume(_history(spark, root))


def shard_skew(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, share of the day, message bytes and distinct projects per shard."""
    return reports.shard_skew(_history(spark, root))


def project_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-project entries, warnings, errors, error share, traces and time bounds."""
    return reports.project_daily_summary(_history(spark, root))


def label_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Per project, day and label key: rows and approximate distinct values (label explosions)."""
    return reports.label_key_cardinality(_history(spark, root))
