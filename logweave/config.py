"""Defaults of the log platform and session preparation.

The numeric defaults are the platform's published settings; every operator
takes them as keyword arguments so a deployment can change them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Number of shard tables and the name each one is published under.
SHARD_COUNT = 4
SHARD_TABLE_PREFIX = "real_time_logs_shard_"

# Message cut: longer messages keep this many code points plus the marker.
MAX_MESSAGE_CHARS = 1000
TRUNCATION_MARKER = "...[TRUNCATED]"

# Version stamped on every record the ingest job stores.
PIPELINE_VERSION = "1.0.0"

# Fixed event-time window of the ingest job and the metrics, in seconds.
WINDOW_SECONDS = 60

# Error-rate alert: breach above 10% sustained for 300 s; auto-close after 1,800 s.
ALERT_THRESHOLD = 0.1
ALERT_DURATION_SECONDS = 300
ALERT_AUTO_CLOSE_SECONDS = 1800

# Retention: day partitions expire after 90 days, archive objects after 30.
PARTITION_EXPIRY_DAYS = 90
ARCHIVE_RETENTION_DAYS = 30

# Resource types the projects' forwarding rule always lets through.
FORWARDED_RESOURCE_TYPES = ("k8s_container", "cloud_run_revision")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set the session options every logweave job relies on.

    * UTC session time zone, so timestamp text and dates are UTC.
    * Duplicate JSON keys are accepted and the last one counts.
    * Parquet timestamps are written as INT64 microseconds, which keeps
      min/max statistics so clustered files can be skipped.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Partitioned writes whose shuffle is hashed on the partition columns: each folder's rows
# are in one shuffle partition already, so merging small shuffle partitions would only
# reduce the number of writing tasks, never the number of files.
PARTITIONED_WRITE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for job output and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh folder of its own, which is then registered as
    the session's checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="logweave-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "logweave", job, uuid.uuid4().hex)
