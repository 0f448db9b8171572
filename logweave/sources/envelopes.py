"""Application side: log envelopes built from application log calls.

An application asks its log helper for a level and a message; the helper
builds the platform's JSON envelope (the ingest input shape) with a trace
path and span id derived from the call's key, so a retried call produces the
same envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logweave.functions.ids import span_id_for, trace_path_for
from logweave.functions.time import iso_utc_text, utc_date
from logweave.store.files import exists

DEFAULT_LEVEL = "INFO"
RESOURCE_TYPE = "cloud_run_revision"


def resolved_level(level="level") -> Column:
    """The requested level, or INFO when it is NULL or empty; other text kept as is."""
    lv = F.col(level) if isinstance(level, str) else level
    return F.when(lv.isNull() | (lv == ""), F.lit(DEFAULT_LEVEL)).otherwise(lv)


def resolved_message(message="message", level: Column | None = None) -> Column:
    """The requested message, or 'Sample <level> message from application' when NULL or empty."""
    msg = F.col(message) if isinstance(message, str) else message
    lv = level if level is not None else resolved_level()
    default = F.concat(F.lit("Sample "), lv, F.lit(" message from application"))
    return F.when(msg.isNull() | (msg == ""), default).otherwise(msg)


def envelope_struct(calls: DataFrame, key: str = "call_id", time_col: str = "called_at") -> Column:
    level = resolved_level("level")
    return F.struct(
        iso_utc_text(time_col).alias("timestamp"),
        level.alias("severity"),
        resolved_message("message", level).alias("textPayload"),
        F.struct(
            F.lit(RESOURCE_TYPE).alias("type"),
            F.struct(F.col("project_id").alias("project_id"), F.col("service_name").alias("service_name"),
                     F.col("revision_name").alias("revision_name")).alias("labels"),
        ).alias("resource"),
        F.struct(F.col("component").alias("component"), F.col("version").alias("version")).alias("labels"),
        trace_path_for(key, "project_id").alias("trace"),
        span_id_for(key).alias("spanId"),
    )


def encode_envelopes(calls: DataFrame, key: str = "call_id", time_col: str = "called_at") -> DataFrame:
    """Add ``envelope``: one JSON object text per call (NULL values written as JSON null)."""
    return calls.withColumn(
        "envelope", F.to_json(envelope_struct(calls, key, time_col), {"ignoreNullFields": "false"}))


def publish(spark: SparkSession, calls: DataFrame, landing: str) -> None:
    """Append each call's envelope as one JSON line to the landing folder.

    Lines are grouped in folders by the UTC date of the call; a call whose
    envelope is already in its date's folder is not written again, so
    publishing the same calls twice adds no lines.  Spark commits the files of
    a write together, so readers never see a partial file.
    """
    env = (encode_envelopes(calls)
           .select(F.col("envelope").alias("value"), utc_date("called_at").alias("publish_date")))
    if exists(spark, landing):
        # Lines are compared by digest, so the landed text itself isn't shuffled.
        landed = spark.read.text(landing).select(F.sha2("value", 256).alias("digest"), "publish_date")
        dates = env.select("publish_date").distinct()
        landed = landed.join(dates, "publish_date", "left_semi")
        env = (env.withColumn("digest", F.sha2("value", 256)).join(landed, ["digest", "publish_date"], "left_anti")
               .drop("digest"))
    env.distinct().write.mode("append").partitionBy("publish_date").text(landing)
