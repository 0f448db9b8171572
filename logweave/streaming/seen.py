"""The ids of all messages that a stream has taken in, stored by day.

A redelivered message repeats its whole row, so its first delivery is listed under the same publish day.  A batch
therefore looks only at the days of its own messages: its cost stays the same however long
the stream has run, and a redelivery is recognised after months as well as after seconds.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from logweave.functions.time import utc_date
from logweave.store import files
from logweave.store.shards import in_ranges


@dataclass(frozen=True)
class SeenMessages:
    """Message ids under ``root``, one folder for each publish day and micro-batch."""

    root: str

    def new_only(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages, once each, without those of earlier batches; lists them for later ones.

        A replayed batch lists its ids anew in the same folders and gets the same messages.
        """
        spark = batch.sparkSession
        ids = batch.select("msg_id", utc_date("publish_time").alias("day")).distinct()
        (in_ranges(ids.withColumn("batch_id", F.lit(batch_id)), "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.root))
        # One value per calendar day that the batch touches.
        days = [path.rsplit("/", 2)[1] for path in files.matching(spark, f"{self.root}/day=*/batch_id={batch_id}")]
        earlier = [path for day in days for path in files.matching(spark, f"{self.root}/{day}/batch_id=*")
                   if int(path.rsplit("=", 1)[1]) < batch_id]
        once = batch.dropDuplicates(["msg_id"])
        if not earlier:
            return once
        return once.join(spark.read.schema("msg_id long").parquet(*earlier), "msg_id", "left_anti").select(batch.columns)


def seen_under(checkpoint: str) -> SeenMessages:
    """The ids of the stream with this checkpoint."""
    return SeenMessages(os.path.join(checkpoint, "messages"))
