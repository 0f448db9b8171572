"""Batches of messages that are written once, however often they are tried."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.schemas import DEAD_LETTERS
from logweave.store import files
from logweave.store.shards import read_shards


def written_ids(spark: SparkSession, messages: DataFrame, tables_root: str, dead_root: str) -> DataFrame:
    """msg_ids of ``messages`` that are in the shard tables or among the dead letters."""
    ids = messages.select("msg_id")
    written = read_shards(spark, tables_root).select("msg_id").join(ids, "msg_id", "left_semi")
    if files.exists(spark, dead_root):
        dead = spark.read.schema(DEAD_LETTERS).parquet(dead_root).select("msg_id")
        written = written.unionByName(dead.join(ids, "msg_id", "left_semi"))
    return written.distinct()


def write_once(spark: SparkSession, marks: str, batch: str, write: Callable[[bool], dict]) -> dict:
    """Counters of ``batch``, which ``write`` stores unless an earlier run has finished it.

    ``write`` is told whether an earlier run began the batch and was cut short; it must then leave out what
    that run wrote.  ``marks`` is a folder for the records of begun and finished batches; a
    batch must not be run twice at the same time.
    """
    home = os.path.join(marks, hashlib.sha256(batch.encode()).hexdigest())
    started, done = os.path.join(home, "started"), os.path.join(home, "counters")
    if not files.exists(spark, os.path.join(done, "_SUCCESS")):
        repeated = files.exists(spark, started)
        files.touch(spark, started)
        spark.createDataFrame([write(repeated)]).coalesce(1).write.mode("overwrite").parquet(done)
    return spark.read.parquet(done).first().asDict()
