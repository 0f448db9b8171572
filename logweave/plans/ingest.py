"""Ingest jobs over the broker's messages: parse, store, quarantine and count."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from logweave.config import PARTITIONED_WRITE, SHARD_COUNT, checkpoint_root, prepare_session, run_dir, session_conf
from logweave.functions.time import epoch_minute, plus_seconds, seconds_between, utc_date
from logweave.operators import ingest as ops
from logweave.operators.parse import (
    INVALID_TIMESTAMP, PARSE_ERROR, VALID, conform, enrich, normalize, with_envelope,
)
from logweave.operators.routing import forwarding_passes
from logweave.schemas import DEAD_LETTERS, SHARD_TABLE
from logweave.sources.tables import read_messages, read_table, table_path
from logweave.store import files
from logweave.store import shards as store
from logweave.store.written import write_once, written_ids


def _messages(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_messages(spark, root)


# ---------------------------------------------------------------- parse stages

def parse_json(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct message is one well-formed UTF-8 JSON envelope object."""
    flags = with_envelope(_messages(spark, root)).select("msg_id", VALID)
    return flags.distinct()


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    parsed = with_envelope(_messages(spark, root)).where(F.col(VALID))
    return normalize(parsed).drop(VALID, "data")


def normalize_logs(spark: SparkSession, root: str) -> DataFrame:
    """The ten normalized columns of every valid envelope, one row per msg_id."""
    cols = ["msg_id", "timestamp_text", "severity", "message", "resource_type", "project_id",
            "trace_id", "span_id", "labels", "resource_name", "source_location"]
    return _normalized(spark, root).select(*cols).distinct()


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Malformed messages, kept with their raw bytes instead of stopping the job."""
    parsed = with_envelope(_messages(spark, root))
    return (parsed.where(~F.col(VALID))
            .select("msg_id", F.col("data").alias("raw"), F.lit(PARSE_ERROR).alias("reject_reason"))
            .distinct())


def enrich_logs(spark: SparkSession, root: str) -> DataFrame:
    """Normalized records with the message cut, ingestion time and pipeline version."""
    cols = ["msg_id", "timestamp_text", "severity", "message", "resource_type", "project_id",
            "trace_id", "span_id", "labels", "resource_name", "source_location",
            "ingestion_time", "pipeline_version"]
    return enrich(_normalized(spark, root)).select(*cols).distinct()


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Event-time check of every valid record: timestamp, accepted, reject_reason."""
    return (conform(_normalized(spark, root))
            .select("msg_id", "timestamp", "accepted", "reject_reason")
            .distinct())


def route_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each valid message passes the projects' forwarding rule."""
    return (_normalized(spark, root)
            .select("msg_id", "route", forwarding_passes().alias("passes"))
            .distinct())


# ----------------------------------------------------------- the ingest job

# Aim for stored files of about this size when sizing the ingest's write buckets.
TARGET_FILE_BYTES = 512 * 1024 * 1024


def ingest_buckets(spark: SparkSession, messages: DataFrame, input_bytes: int,
                   target_bytes: int = TARGET_FILE_BYTES, shards: int = SHARD_COUNT) -> int:
    """Write buckets per (shard, day) so that files come out near ``target_bytes``.

    The days are counted from publish_time -- one narrow column, no parsing --
    which tracks the event days closely.  A hot shard-day is split over this
    many tasks.
    """
    days = messages.select(F.approx_count_distinct(utc_date("publish_time"))).first()[0] or 1
    return max(1, int(-(-input_bytes // (shards * days * target_bytes))))


def ingest_partitions(spark: SparkSession, input_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Shuffle partitions of the ingest's write: each gets about ``target_bytes`` of input at most."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(-(-input_bytes // target_bytes)))


def write_ingest(spark: SparkSession, messages: DataFrame, tables_root: str, dead_root: str,
                 buckets: int | None = None, shards: int = SHARD_COUNT, partitions: int | None = None,
                 repeated: bool = False) -> dict:
    """Store every message once: records into the shard tables, the rest as dead letters.

    One shuffle de-duplicates msg_ids and clusters the records; the classified
    rows are cached so that both writes share that work.  Returns the run's
    counters (valid_logs, parse_errors, timestamp_rejects, stored, truncated).

    ``repeated`` messages may have been written in part by a run that was cut short; what is there
    already isn't written again, but counts.
    """
    prepare_session(spark)
    store.check_shard_tables(spark, tables_root, shards)
    buckets = buckets or store.default_buckets(spark)
    classified = ops.classify(messages, shards=shards).select(
        *[f.name for f in SHARD_TABLE.fields], ops.rejected_payload(), "publish_time", "source_project",
        VALID, "reject_reason", "truncated")
    prepared = store.clustered_unique(classified, buckets, "msg_id", partitions)
    observation = Observation("ingest")
    prepared = prepared.observe(
        observation,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col(VALID)).alias("valid_logs"),
        F.count_if(~F.col(VALID)).alias("parse_errors"),
        F.count_if(F.col("reject_reason") == INVALID_TIMESTAMP).alias("timestamp_rejects"),
        F.count_if(F.col("reject_reason").isNull()).alias("stored"),
        F.count_if(F.col("truncated")).alias("truncated"),
    ).persist()
    missing = prepared
    if repeated:
        checkpoint_root(spark)
        prepared.write.format("noop").mode("overwrite").save()  # counts all messages before some are left out
        written = written_ids(spark, messages, tables_root, dead_root).checkpoint()
        missing = store.clustered(prepared.join(written, "msg_id", "left_anti"))
    try:
        with session_conf(spark, PARTITIONED_WRITE):
            store.insert(missing.where(F.col("reject_reason").isNull()), tables_root)
        (missing.where(F.col("reject_reason").isNotNull())
         .select(*[f.name for f in DEAD_LETTERS.fields[:1]], F.col("data").alias("raw"),
                 *[f.name for f in DEAD_LETTERS.fields[2:]])
         .write.mode("append").parquet(dead_root))
        counters = dict(observation.get)
    finally:
        prepared.unpersist()
    return counters


def ingest_once(spark: SparkSession, messages: DataFrame, tables_root: str, dead_root: str, marks: str, batch: str,
                **layout: int | None) -> dict:
    """Store a named batch of messages, and return its counters.

    Running it again adds no row, whether the earlier run finished or was cut short at any point.
    ``marks`` is the folder that records batches.
    """
    return write_once(spark, marks, batch, lambda repeated: write_ingest(
        spark, messages, tables_root, dead_root, repeated=repeated, **layout))


def _ingest_run(spark: SparkSession, root: str) -> tuple[str, str, dict]:
    base = run_dir(spark, "ingest")
    tables_root, dead_root = os.path.join(base, "central_logs"), os.path.join(base, "dead_letters")
    store.create_shard_tables(spark, tables_root)
    messages = _messages(spark, root)
    input_bytes = files.content_length(spark, table_path(root, "log_messages"))
    buckets = ingest_buckets(spark, messages, input_bytes)
    counters = ingest_once(spark, messages, tables_root, dead_root, os.path.join(base, "batches"), "log_messages",
                           buckets=buckets, partitions=ingest_partitions(spark, input_bytes))
    return tables_root, dead_root, counters


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: store every broker message; returns the stored records read back."""
    tables_root, _, _ = _ingest_run(spark, root)
    return store.read_shards(spark, tables_root).select(*ops.RECORD_COLUMNS)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine written by the ingest job, read back: one row per rejected msg_id."""
    _, dead_root, _ = _ingest_run(spark, root)
    return spark.read.schema(DEAD_LETTERS).parquet(dead_root)


def ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Run counters over all messages (one row)."""
    return ops.ingest_counters(_messages(spark, root))


def minute_severity_slice(spark: SparkSession, root: str) -> DataFrame:
    """Stored records per minute, shard and severity, end to end from raw messages."""
    records = ops.stored_records(_messages(spark, root), ["timestamp", "shard", "severity"])
    return (records.groupBy(epoch_minute("timestamp").alias("window_start"), "shard", "severity")
            .agg(F.count(F.lit(1)).alias("entries"))
            .select("window_start", plus_seconds("window_start", 60).alias("window_end"),
                    "shard", "severity", "entries"))


# ------------------------------------------------------------- audits

def sink_route_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source project: valid sink-forwarded messages that break the forwarding rule."""
    normalized = _normalized(spark, root).where(F.col("route") == "sink")
    per_msg = (normalized.select("msg_id", "source_project", forwarding_passes().alias("passes"))
               .distinct())
    return (per_msg.groupBy("source_project")
            .agg(F.count(F.lit(1)).alias("sink_valid"), F.count_if(~F.col("passes")).alias("failing"))
            .withColumn("share_failing", F.col("failing") / F.col("sink_valid")))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per source project, reason and arrival day, with their bytes."""
    # Only the byte length travels to the de-duplication shuffle, never the payload.
    dead = (ops.classify(_messages(spark, root)).where(F.col("reject_reason").isNotNull())
            .select("msg_id", "source_project", "reject_reason", utc_date("publish_time").alias("arrival_date"),
                    F.octet_length("data").alias("size"))
            .distinct())
    return (dead.groupBy("source_project", "reject_reason", "arrival_date")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("bytes")))


def ingest_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages, bytes, redeliveries and parse errors per source project, route and day."""
    flags = with_envelope(_messages(spark, root)).select(
        "msg_id", "source_project", "route", utc_date("publish_time").alias("arrival_date"),
        F.octet_length("data").alias("size"), VALID)
    per_msg = (flags.groupBy("msg_id", "source_project", "route", "arrival_date")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
                    F.bool_and(VALID).alias("valid")))
    return (per_msg.groupBy("source_project", "route", "arrival_date")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("bytes"),
                 F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
                 F.count_if(~F.col("valid")).alias("parse_errors")))


def _lateness(spark: SparkSession, root: str) -> DataFrame:
    records = ops.stored_records(_messages(spark, root), ["source_project", "publish_time", "timestamp"])
    return records.select("source_project", "publish_time", "timestamp",
                          seconds_between("publish_time", "timestamp").alias("lateness"))


def late_arrivals(spark: SparkSession, root: str, late_seconds: int = 600) -> DataFrame:
    """Stored records per source project and arrival day: late, ahead and worst lateness."""
    lat = _lateness(spark, root)
    return (lat.groupBy("source_project", utc_date("publish_time").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("stored"),
                 F.count_if(F.col("lateness") > late_seconds).alias("late"),
                 F.count_if(F.col("timestamp") > F.col("publish_time")).alias("ahead"),
                 F.max("lateness").alias("max_lateness_seconds")))


def ingest_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Approximate p50/p95/p99 of arrival lag per source project (exact record counts)."""
    lat = _lateness(spark, root)
    q = F.percentile_approx("lateness", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("source_project")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("source_project", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered under more than one msg_id (e.g. forwarded and published directly).

    Payloads are grouped by their MD5 and the group's bytes are compared too,
    so a hash collision cannot merge two payloads.
    """
    msgs = _messages(spark, root).select(
        "msg_id", "publish_time", "route", "source_project", F.md5("data").alias("payload_md5"),
        F.sha2("data", 256).alias("_sha"))
    per_msg = msgs.distinct()  # redelivered copies are whole-row equal
    return (per_msg.groupBy("payload_md5", "_sha")
            .agg(F.count(F.lit(1)).alias("msg_ids"),
                 F.min("publish_time").alias("first_publish_time"),
                 F.max("publish_time").alias("last_publish_time"),
                 F.array_join(F.array_sort(F.collect_set("route")), ",").alias("routes"),
                 F.count_distinct("source_project").alias("sources"))
            .where(F.col("msg_ids") >= 2)
            .drop("_sha"))


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registered projects against projects actually sending logs."""
    prepare_session(spark)
    sources = read_table(spark, root, "log_sources").select("project_id", "retired_at")
    sent = (_messages(spark, root).select("msg_id", "source_project", "publish_time")
            .distinct())
    joined = sent.join(sources.withColumnRenamed("project_id", "source_project"), "source_project", "left")
    per_project = (joined.groupBy("source_project")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.min("publish_time").alias("first_seen"),
                        F.max("publish_time").alias("last_seen"),
                        F.count_if(F.col("publish_time") >= F.col("retired_at")).alias("after_retirement"))
                   .withColumnRenamed("source_project", "project_id"))
    registry = sources.withColumn("registered", F.lit(True))
    out = registry.join(per_project, "project_id", "full_outer")
    registered = F.coalesce(F.col("registered"), F.lit(False))
    messages = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    status = (F.when(~registered, "unregistered").when(messages == 0, "silent")
              .when(F.col("retired_at").isNotNull(), "retired").otherwise("active"))
    return out.select(
        "project_id", registered.alias("registered"), messages.alias("messages"),
        "first_seen", "last_seen",
        F.when(registered, F.coalesce(F.col("after_retirement"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("after_retirement"),
        status.alias("status"))


def team_cost_report(spark: SparkSession, root: str, usd_per_month: float = 560.0,
                     bytes_per_day: float = 1e12) -> DataFrame:
    """Monthly messages, bytes and estimated platform cost per owning team.

    The platform is estimated at ``usd_per_month`` for ``bytes_per_day``.  Messages of projects that
    the registry doesn't list belong to team NULL.
    """
    sent = _messages(spark, root).select(
        "msg_id", F.col("source_project").alias("project_id"), F.trunc(utc_date("publish_time"), "month").alias("month"),
        F.octet_length("data").alias("size")).distinct()
    per_project = sent.groupBy("month", "project_id").agg(F.count(F.lit(1)).alias("messages"), F.sum("size").alias("bytes"))
    teams = read_table(spark, root, "log_sources").select("project_id", "team")
    days = F.dayofmonth(F.last_day("month"))
    return (per_project.join(teams, "project_id", "left").groupBy("month", "team")
            .agg(F.count("project_id").alias("projects"), F.sum("messages").alias("messages"),
                 F.sum("bytes").cast("long").alias("bytes"))
            .withColumn("cost_usd", F.lit(usd_per_month) * F.col("bytes") / days / F.lit(bytes_per_day)))


def source_outages(spark: SparkSession, root: str, silence_hours: int = 24,
                   as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Times when a registered project sent nothing for more than ``silence_hours``, and whether it resumed.

    A project is watched until ``as_of`` or its retirement.  Its messages are first reduced to the first and
    last of each hour, so the gaps of a busy project are found among a few rows.
    """
    end = F.least(F.lit(as_of).cast("timestamp"), F.col("retired_at"))
    prepare_session(spark)
    watched = read_table(spark, root, "log_sources").select("project_id", "team", end.alias("watched_until"))
    sent = _messages(spark, root).select(F.col("source_project").alias("project_id"), "publish_time")
    hours = (sent.join(watched, "project_id").where("publish_time < watched_until")
             .groupBy("project_id", "team", "watched_until", epoch_minute("publish_time", 3600).alias("hour"))
             .agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("silent_from")))
    resumed = F.lead("first").over(Window.partitionBy("project_id").orderBy("hour"))
    gaps = hours.withColumn("silent_until", resumed)
    seconds = seconds_between(F.coalesce("silent_until", "watched_until"), "silent_from")
    return (gaps.withColumn("silent_hours", (seconds / 3600).cast("double")).where(F.col("silent_hours") > silence_hours)
            .select("project_id", "team", "silent_from", "silent_until", "silent_hours"))


def replay_dead_letters(spark: SparkSession, letters: DataFrame, tables_root: str, dead_root: str) -> DataFrame:
    """Judge dead letters anew and store those that are accepted now; reports one row per msg_id.

    A msg_id that the shard tables or the dead letters hold already is not written again, so a
    replay that is repeated or was interrupted adds nothing twice.
    """
    once = letters.select("msg_id", F.col("raw").alias("data"), "publish_time", "source_project").dropDuplicates(["msg_id"])
    judged = ops.classify(once).select(*[f.name for f in SHARD_TABLE.fields], ops.rejected_payload(), "publish_time",
                                       "source_project", "reject_reason")
    held = (store.read_shards(spark, tables_root).select("msg_id").join(once.select("msg_id"), "msg_id", "left_semi")
            .distinct().withColumn("held", F.lit(True)))
    outcome = (F.when(F.col("held"), "already_stored").when(F.col("reject_reason").isNull(), "stored")
               .otherwise("rejected"))
    # Written down first: the outcomes must not change when the tables do.
    path = os.path.join(run_dir(spark, "dead_letter_replay"), "outcomes")
    judged.join(held, "msg_id", "left").withColumn("outcome", outcome).drop("held").write.parquet(path)
    found = spark.read.parquet(path)
    store.append(spark, found.where("outcome = 'stored'"), tables_root)
    rejected = found.where("outcome = 'rejected'").withColumnRenamed("data", "raw").select(*DEAD_LETTERS.fieldNames())
    if files.exists(spark, dead_root):
        known = spark.read.schema(DEAD_LETTERS).parquet(dead_root).select("msg_id")
        rejected = rejected.join(known, "msg_id", "left_anti").select(*DEAD_LETTERS.fieldNames())
    rejected.write.mode("append").parquet(dead_root)
    new = F.col("outcome") == "stored"
    return found.select("msg_id", "outcome", F.when(F.col("outcome") == "rejected", F.col("reject_reason")).alias("reject_reason"),
                        *[F.when(new, F.col(c)).alias(c) for c in ("timestamp", "project_id", "shard", "log_date")])


def dead_letter_replay(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of the dead letters of earlier runs after all broker messages were ingested."""
    tables_root, dead_root, _ = _ingest_run(spark, root)
    return replay_dead_letters(spark, read_table(spark, root, "dead_letter_backlog"), tables_root, dead_root)
