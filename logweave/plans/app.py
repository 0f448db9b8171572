"""Jobs over application log calls: envelopes, ids, timestamps and publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logweave.config import prepare_session, run_dir
from logweave.functions.ids import span_id_for, trace_path_for
from logweave.functions.text import truncate_message as cut, was_truncated
from logweave.functions.time import iso_utc_text, parse_iso_timestamp
from logweave.sources import envelopes
from logweave.sources.tables import read_messages, read_table


def _calls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct application log calls (a retried call repeats its whole row)."""
    prepare_session(spark)
    return read_table(spark, root, "app_log_calls").distinct()


def truncate_message(spark: SparkSession, root: str) -> DataFrame:
    """Each call's message with the 1,000-character cut applied."""
    return _calls(spark, root).select("call_id", cut("message").alias("message_out"),
                                      was_truncated("message").alias("truncated"))


def iso_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Call times written as ISO-8601 UTC text and read back."""
    iso = iso_utc_text("called_at")
    return _calls(spark, root).select("call_id", iso.alias("iso_text"), parse_iso_timestamp(iso).alias("parsed_back"))


def trace_span_ids(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable trace path and span id per call."""
    return _calls(spark, root).select("call_id", trace_path_for("call_id", "project_id").alias("trace"),
                                      span_id_for("call_id").alias("span_id"))


def encode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One JSON log envelope per call."""
    return envelopes.encode_envelopes(_calls(spark, root)).select("call_id", "envelope")


def publish_app_logs(spark: SparkSession, root: str) -> DataFrame:
    """Publish every call's envelope to a landing folder; one row per call."""
    calls = _calls(spark, root)
    landing = os.path.join(run_dir(spark, "publish_app_logs"), "landing")
    envelopes.publish(spark, calls, landing)
    return envelopes.encode_envelopes(calls).select("call_id", "envelope", F.col("called_at").alias("published_at"))


def publish_logs(spark: SparkSession, root: str) -> DataFrame:
    """Publish the calls' envelopes (twice, to show it adds nothing) and read the landing lines back."""
    calls = _calls(spark, root)
    landing = os.path.join(run_dir(spark, "publish_logs"), "landing")
    envelopes.publish(spark, calls, landing)
    envelopes.publish(spark, calls, landing)
    return spark.read.text(landing).select("value")


def fan_in(spark: SparkSession, root: str) -> DataFrame:
    """Broker messages and application log calls merged into one tagged stream, duplicates kept."""
    broker = (read_messages(spark, root).distinct()
              .select(F.lit("broker").alias("origin"), F.col("msg_id").alias("id"),
                      F.col("source_project").alias("source"), "route",
                      F.col("publish_time").alias("arrived_at"), F.col("data").alias("value")))
    app = (envelopes.encode_envelopes(_calls(spark, root))
           .select(F.lit("app").alias("origin"), F.col("call_id").alias("id"),
                   F.col("project_id").alias("source"), F.lit("direct").alias("route"),
                   F.col("called_at").alias("arrived_at"), F.encode("envelope", "UTF-8").alias("value")))
    return broker.unionByName(app)
