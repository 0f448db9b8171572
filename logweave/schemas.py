"""Declared schemas: inputs are never inferred and outputs never evolve."""

from pyspark.sql import types as T

# Messages as the broker delivers them.
LOG_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("source_project", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

# The twelve columns of a stored log record, in table order.
STORED_COLUMNS = [
    "timestamp", "severity", "message", "resource_type", "project_id", "trace_id",
    "span_id", "labels", "resource_name", "source_location", "ingestion_time",
    "pipeline_version",
]

STORED_RECORD = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("span_id", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("resource_name", T.StringType()),
    T.StructField("source_location", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("pipeline_version", T.StringType()),
])

# Columns of the normalized record (before enrichment), timestamp still text.
NORMALIZED_COLUMNS = [
    "timestamp_text", "severity", "message", "resource_type", "project_id", "trace_id",
    "span_id", "labels", "resource_name", "source_location",
]

# The shard tables: broker msg_id (NULL for records loaded from elsewhere),
# the stored record, and the partition columns shard and log_date.
SHARD_TABLE = T.StructType(
    [T.StructField("msg_id", T.LongType())]
    + list(STORED_RECORD.fields)
    + [T.StructField("shard", T.IntegerType()), T.StructField("log_date", T.DateType())]
)

DEAD_LETTERS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("source_project", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

APP_LOG_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("revision_name", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("version", T.StringType()),
])

ARCHIVE_OBJECTS = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("source_project", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("entry_count", T.LongType()),
    T.StructField("storage_class", T.StringType()),
])

LOG_SOURCES = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("forwarding", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
])

POLICY_CONDITION = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("comparison", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("duration_s", T.LongType()),
])

ALERT_POLICIES = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("combiner", T.StringType()),
    T.StructField("auto_close_s", T.LongType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("conditions", T.ArrayType(POLICY_CONDITION)),
])

DEAD_LETTER_BACKLOG = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("source_project", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

TABLES = {
    "dead_letter_backlog": DEAD_LETTER_BACKLOG,
    "log_messages": LOG_MESSAGES,
    "central_logs": STORED_RECORD,
    "app_log_calls": APP_LOG_CALLS,
    "archive_objects": ARCHIVE_OBJECTS,
    "log_sources": LOG_SOURCES,
    "alert_policies": ALERT_POLICIES,
}
