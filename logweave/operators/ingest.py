"""The ingest job as DataFrame stages: classify every message, keep the
records, set the rest aside as dead letters, and count both sides.

``classify`` is narrow (no shuffle): parse, normalize, enrich, conform and
shard each message where it is read.  Redelivered copies of a message are
whole-row equal, so they classify the same way and are removed after
classification, on whichever few columns a consumer needs -- the
de-duplication shuffle then carries those columns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logweave.config import PIPELINE_VERSION, SHARD_COUNT
from logweave.functions.ids import shard_number
from logweave.functions.text import truncate_message, was_truncated
from logweave.functions.time import parse_iso_timestamp, utc_date
from logweave.operators.parse import (
    ENVELOPE, INVALID_TIMESTAMP, PARSE_ERROR, VALID, normalized_columns, with_envelope,
)
from logweave.schemas import STORED_COLUMNS

MESSAGE_COLUMNS = ["msg_id", "publish_time", "source_project", "route", "data"]
RECORD_COLUMNS = ["msg_id"] + STORED_COLUMNS + ["shard", "log_date"]


def classify(messages: DataFrame, now: Column | None = None, version: str = PIPELINE_VERSION,
             shards: int = SHARD_COUNT) -> DataFrame:
    """Every message row with its outcome and, where valid, its stored record.

    Adds ``valid``, the normalized and enriched record columns, ``timestamp``,
    ``reject_reason`` ('parse_error', 'invalid_timestamp' or NULL when the
    record is stored), ``truncated``, ``shard`` and ``log_date``.
    """
    parsed = with_envelope(messages)
    cols = normalized_columns(F.col(ENVELOPE))
    valid = F.col(VALID)
    ts = parse_iso_timestamp(cols["timestamp_text"])
    out = parsed.withColumns({
        "timestamp_text": cols["timestamp_text"],
        "severity": cols["severity"],
        "message": truncate_message(cols["message"]),
        "truncated": was_truncated(cols["message"]),
        "resource_type": cols["resource_type"],
        "project_id": cols["project_id"],
        "trace_id": cols["trace_id"],
        "span_id": cols["span_id"],
        "labels": cols["labels"],
        "resource_name": cols["resource_name"],
        "source_location": cols["source_location"],
        "ingestion_time": now if now is not None else F.current_timestamp(),
        "pipeline_version": F.lit(version),
        "timestamp": F.when(valid, ts),
    }).drop(ENVELOPE)
    reason = (
        F.when(~valid, F.lit(PARSE_ERROR))
        .when(F.col("timestamp").isNull(), F.lit(INVALID_TIMESTAMP))
    )
    stored = reason.isNull()
    return out.withColumns({
        "reject_reason": reason,
        "truncated": stored & F.col("truncated"),
        "shard": F.when(stored, shard_number("project_id", shards)),
        "log_date": F.when(stored, utc_date("timestamp")),
    })


def rejected_payload() -> Column:
    """The raw payload of a classified message that is rejected, else NULL.

    Stored records have no use for it, so a shuffle need not carry it.
    """
    return F.when(F.col("reject_reason").isNotNull(), F.col("data")).alias("data")


def stored_records(messages: DataFrame, columns: list[str] | None = None,
                   now: Column | None = None, **kw) -> DataFrame:
    """One stored record per distinct msg_id.

    ``columns`` (default: msg_id, the 12 stored columns, shard and log_date)
    may also name message columns such as publish_time or source_project.
    Copies of a message are whole-row equal, so a ``distinct`` over just the
    requested columns removes them while shuffling nothing else.
    """
    columns = columns or RECORD_COLUMNS
    if "msg_id" not in columns:
        columns = ["msg_id"] + list(columns)
    return (
        classify(messages, now=now, **kw)
        .where(F.col("reject_reason").isNull())
        .select(*columns)
        .distinct()
    )


def dead_letter_records(messages: DataFrame, now: Column | None = None, **kw) -> DataFrame:
    """One row per distinct msg_id that cannot be stored, with its raw bytes and reason."""
    return (
        classify(messages, now=now, **kw)
        .where(F.col("reject_reason").isNotNull())
        .select("msg_id", F.col("data").alias("raw"), "reject_reason", "publish_time",
                "source_project", "ingestion_time")
        .distinct()
    )


def outcome_flags(messages: DataFrame) -> DataFrame:
    """Per-row outcome flags: msg_id, valid, timestamp_ok, stored, truncated.

    Only the flags travel on to a de-duplication or aggregation shuffle.
    """
    c = classify(messages)
    return c.select(
        "msg_id", "publish_time", "source_project", "route",
        F.col(VALID).alias("valid"),
        (F.col(VALID) & (F.col("reject_reason") == INVALID_TIMESTAMP)).alias("timestamp_reject"),
        F.col("reject_reason").isNull().alias("stored"),
        F.col("truncated"),
    )


def ingest_counters(messages: DataFrame) -> DataFrame:
    """One row of run counters over all message rows.

    messages (distinct msg_ids) = valid_logs + parse_errors;
    valid_logs = stored + timestamp_rejects; redelivered = rows - messages.
    The only shuffle groups the tiny flag rows by msg_id.
    """
    per_msg = (
        outcome_flags(messages)
        .groupBy("msg_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.bool_or("valid").alias("valid"),
            F.bool_or("timestamp_reject").alias("timestamp_reject"),
            F.bool_or("stored").alias("stored"),
            F.bool_or("truncated").alias("truncated"),
        )
    )
    return per_msg.agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count_if("valid").cast("long").alias("valid_logs"),
        F.count_if(~F.col("valid")).cast("long").alias("parse_errors"),
        F.count_if("timestamp_reject").cast("long").alias("timestamp_rejects"),
        F.count_if("stored").cast("long").alias("stored"),
        F.count_if("truncated").cast("long").alias("truncated"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("redelivered"),
    )
