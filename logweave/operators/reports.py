"""Reports over stored log records (the union of the shard tables).

Grouping happens on the smallest key first: per-project aggregates are
computed before the per-project shard hash, so the MD5 runs once per
(project, day) instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from logweave.config import SHARD_COUNT
from logweave.functions.ids import shard_number, shard_table_name
from logweave.functions.severity import ERROR_RANK, STANDARD_LEVELS, WARNING_RANK, severity_rank, standard_level
from logweave.functions.text import MAX_MESSAGE_CHARS, TRUNCATION_MARKER, error_pattern, simple_lower
from logweave.functions.time import seconds_between, utc_date
from logweave.operators.json_text import object_field_text, parse_object_text
from logweave.operators.topk import top_k


def with_log_date(records: DataFrame) -> DataFrame:
    return records.withColumn("log_date", utc_date("timestamp"))


def shard_counts(records: DataFrame, shards: int = SHARD_COUNT) -> DataFrame:
    """Rows per shard table; every shard appears, empty ones with 0."""
    spark = records.sparkSession
    per_project = records.groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"))
    per_shard = (per_project.groupBy(shard_number("project_id", shards).alias("shard"))
                 .agg(F.sum("rows").alias("rows")))
    all_shards = spark.range(1, shards + 1).select(F.col("id").cast("int").alias("shard"))
    return (all_shards.join(per_shard, "shard", "left")
            .select("shard", shard_table_name("shard").alias("table_name"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def assign_shard(records: DataFrame, shards: int = SHARD_COUNT) -> DataFrame:
    """Each distinct project with its shard, table name and row load."""
    per_project = records.groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"))
    shard = shard_number("project_id", shards)
    return per_project.select("project_id", shard.alias("shard"),
                              shard_table_name(shard).alias("table_name"), "rows")


def partition_report(records: DataFrame, shards: int = SHARD_COUNT) -> DataFrame:
    """Rows and time bounds per (shard, log_date) partition."""
    per_project = (with_log_date(records).groupBy("project_id", "log_date")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("min_ts"),
                        F.max("timestamp").alias("max_ts")))
    return (per_project.groupBy(shard_number("project_id", shards).alias("shard"), "log_date")
            .agg(F.sum("rows").alias("rows"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts")))


def shard_skew(records: DataFrame, shards: int = SHARD_COUNT) -> DataFrame:
    """Daily rows, share of the day, message bytes and distinct projects per shard."""
    per_project = (with_log_date(records).groupBy("log_date", "project_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.coalesce(F.sum(F.octet_length("message")), F.lit(0)).alias("message_bytes")))
    per_shard = (per_project.groupBy(shard_number("project_id", shards).alias("shard"), "log_date")
                 .agg(F.sum("rows").alias("rows"), F.sum("message_bytes").cast("long").alias("message_bytes"),
                      F.count(F.lit(1)).alias("projects")))
    day = Window.partitionBy("log_date")
    return per_shard.select("shard", "log_date", "rows",
                            (F.col("rows") / F.sum("rows").over(day)).alias("day_share"),
                            "message_bytes", "projects")


def severity_ranks(records: DataFrame) -> DataFrame:
    """Each distinct stored severity with its rank, error flag and row count."""
    counts = records.groupBy("severity").agg(F.count(F.lit(1)).alias("rows"))
    rank = severity_rank("severity")
    return counts.select("severity", rank.alias("rank"), (rank >= ERROR_RANK).alias("is_error"), "rows")


def severity_mix(records: DataFrame) -> DataFrame:
    """Daily entries per resource type and standard level ('UNKNOWN' otherwise)."""
    per_sev = (with_log_date(records).groupBy("log_date", "resource_type", "severity")
               .agg(F.count(F.lit(1)).alias("entries")))
    level = F.coalesce(standard_level("severity"), F.lit("UNKNOWN"))
    return (per_sev.groupBy("log_date", "resource_type", level.alias("level"))
            .agg(F.sum("entries").alias("entries")))


def nonstandard_severities(records: DataFrame) -> DataFrame:
    """Severities that are not exactly a standard upper-case name, per project."""
    odd = records.where(F.col("severity").isNull() | ~F.col("severity").isin(*STANDARD_LEVELS))
    return (odd.groupBy("project_id", "severity").agg(F.count(F.lit(1)).alias("rows"))
            .select("project_id", "severity", standard_level("severity").alias("maps_to"), "rows"))


def top_projects_daily(records: DataFrame, k: int = 10) -> DataFrame:
    """The k projects with most entries per day, with their share of the day."""
    per_project = (with_log_date(records).groupBy("log_date", "project_id")
                   .agg(F.count(F.lit(1)).alias("entries")))
    day_total = per_project.withColumn("_day", F.sum("entries").over(Window.partitionBy("log_date")))
    order = [F.col("entries").desc(), F.col("project_id").asc_nulls_last()]
    ranked = top_k(day_total, ["log_date"], order, k, ["project_id"])
    return ranked.select("log_date", F.col("rank").cast("int"), "project_id", "entries",
                         (F.col("entries") / F.col("_day")).alias("share"))


def stored_row_audit(records: DataFrame) -> DataFrame:
    """Rule violations per day: malformed JSON columns, over-long messages, late ingestion."""
    labels_obj, _ = parse_object_text("labels")
    sl_obj, _ = parse_object_text("source_location")
    length = F.char_length("message")
    rules = {
        "bad_labels": F.col("labels").isNotNull() & ~labels_obj,
        "bad_source_location": F.col("source_location").isNotNull() & ~sl_obj,
        "long_message": (length > MAX_MESSAGE_CHARS + len(TRUNCATION_MARKER))
                        | ((length > MAX_MESSAGE_CHARS) & ~F.col("message").endswith(TRUNCATION_MARKER)),
        "late_ingestion": F.col("ingestion_time") < F.col("timestamp"),
    }
    flagged = with_log_date(records).select(
        "log_date", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in rules.items()])
    per_day = flagged.groupBy("log_date").agg(*[F.count_if(n).alias(n) for n in rules])
    return (per_day.unpivot("log_date", list(rules), "rule", "rows")
            .where(F.col("rows") > 0))


def trace_integrity(records: DataFrame) -> DataFrame:
    """Per project: malformed trace and span ids, and traces naming another project."""
    trace_re = r"\Aprojects/([^/]+)/traces/[0-9a-f]{32}\z"
    well_formed = F.col("trace_id").rlike(trace_re)
    trace_project = F.regexp_extract("trace_id", trace_re, 1)
    foreign = well_formed & ~F.coalesce(trace_project == F.col("project_id"), F.lit(False))
    bad_span = F.col("span_id").isNotNull() & ~F.col("span_id").rlike(r"\A[0-9a-f]{16}\z")
    return records.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("trace_id").alias("traced"),
        F.count_if(F.col("trace_id").isNotNull() & ~well_formed).alias("bad_traces"),
        F.count_if(foreign).alias("foreign_traces"),
        F.count_if(bad_span).alias("bad_spans"),
    )


def trace_summary(records: DataFrame) -> DataFrame:
    """One line per trace: entries, projects, time span, errors and the first error text."""
    err = severity_rank("severity") >= ERROR_RANK
    first_key = F.when(err, F.struct(F.col("timestamp"), F.col("message").isNull().alias("_null_last"),
                                     F.col("message")))
    out = (records.where(F.col("trace_id").isNotNull())
           .groupBy("trace_id")
           .agg(F.count(F.lit(1)).alias("entries"),
                F.count_distinct("project_id").alias("projects"),
                F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                F.count_if(err).alias("errors"),
                F.min(first_key).alias("_first")))
    return out.select("trace_id", "entries", "projects", "first_ts", "last_ts",
                      seconds_between("last_ts", "first_ts").alias("duration_seconds"),
                      "errors", F.col("_first.message").alias("first_error"))


def top_error_messages(records: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent masked error-message patterns per project."""
    errors = records.where((severity_rank("severity") >= ERROR_RANK)
                           & F.col("message").isNotNull() & (F.col("message") != ""))
    patterns = (errors.groupBy("project_id", error_pattern("message").alias("pattern"))
                .agg(F.count(F.lit(1)).alias("occurrences")))
    order = [F.col("occurrences").desc(), F.col("pattern").asc()]
    ranked = top_k(patterns, ["project_id"], order, k, ["pattern"])
    return ranked.select("project_id", F.col("rank").cast("int"), "pattern", "occurrences")


def top_error_locations(records: DataFrame, k: int = 5) -> DataFrame:
    """The k code locations (file, line) emitting the most errors per project."""
    is_obj, value = parse_object_text("source_location")
    located = (records.where(severity_rank("severity") >= ERROR_RANK)
               .select("project_id", is_obj.alias("_obj"),
                       object_field_text(value, "file", "source_location").alias("file"),
                       object_field_text(value, "line", "source_location").alias("line"))
               .where(F.col("_obj") & F.col("file").isNotNull()))
    counts = located.groupBy("project_id", "file", "line").agg(F.count(F.lit(1)).alias("errors"))
    order = [F.col("errors").desc(), F.col("file").asc(), F.col("line").asc_nulls_last()]
    ranked = top_k(counts, ["project_id"], order, k, ["file", "line"])
    return ranked.select("project_id", F.col("rank").cast("int"), "file", "line", "errors")


def component_volume(records: DataFrame) -> DataFrame:
    """Daily entries and errors per application component and version (from labels)."""
    is_obj, value = parse_object_text("labels")
    comp = F.when(is_obj, object_field_text(value, "component", "labels"))
    ver = F.when(is_obj, object_field_text(value, "version", "labels"))
    per_labels = (with_log_date(records)
                  .groupBy("log_date", "labels")
                  .agg(F.count(F.lit(1)).alias("entries"),
                       F.count_if(severity_rank("severity") >= ERROR_RANK).alias("errors")))
    return (per_labels.groupBy("log_date", comp.alias("component"), ver.alias("version"))
            .agg(F.sum("entries").alias("entries"), F.sum("errors").alias("errors")))


def project_daily_summary(records: DataFrame) -> DataFrame:
    """Daily per-project entries, warnings, errors, error share, traces and time bounds."""
    rank = severity_rank("severity")
    return (with_log_date(records).groupBy("project_id", "log_date")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(rank == WARNING_RANK).alias("warnings"),
                 F.count_if(rank >= ERROR_RANK).alias("errors"),
                 F.count_distinct("trace_id").alias("traces"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .select("project_id", "log_date", "entries", "warnings", "errors",
                    (F.col("errors") / F.col("entries")).alias("error_share"),
                    "traces", "first_seen", "last_seen"))


def distinct_traces_approx(records: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct traces per project and day (bounded memory, exact for few traces)."""
    return (with_log_date(records).where(F.col("trace_id").isNotNull())
            .groupBy("project_id", "log_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("trace_id", log2_registers)).cast("double").alias("traces_estimate"),
                 F.count(F.lit(1)).alias("rows")))


def message_length_quantiles(records: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate p50/p90/p99 of message length (code points) per resource type."""
    length = F.char_length("message")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    out = (records.where(F.col("message").isNotNull())
           .groupBy("resource_type")
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("message").endswith(TRUNCATION_MARKER)).alias("truncated"),
                q.alias("_q"), F.max(length).cast("long").alias("max_length")))
    return out.select("resource_type", "messages", "truncated",
                      F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"), "max_length")


def message_search(records: DataFrame, needle: str, project_id: str | None = None) -> DataFrame:
    """Rows whose message contains ``needle``, ignoring case."""
    hit = simple_lower("message").contains(simple_lower(F.lit(needle))) & (F.col("message") != "")
    out = records.where(hit)
    if project_id is not None:
        out = out.where(F.col("project_id") == project_id)
    return out


def label_key_cardinality(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per project, day and label key: rows carrying the key and its approximate distinct values.

    A key whose distinct values grow with the rows (request ids, user ids used as
    labels) inflates every index and report built on labels.  Labels that are not
    a JSON object are skipped; non-string values count by their JSON text.
    """
    whole, _ = parse_object_text("labels")
    pairs = (with_log_date(records)
             .select("project_id", "log_date", F.explode(F.when(whole, F.from_json("labels", "map<string,string>")))
                     .alias("label_key", "label_value")))
    return (pairs.groupBy("project_id", "log_date", "label_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("label_value", rsd).alias("distinct_values")))
