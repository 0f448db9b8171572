"""Tables of additive counts that a stream keeps correct, late records included.

A table is partitioned by the day of its buckets and by the micro-batch that wrote them.  A batch adds its
counts to the latest ones of the days it touches and writes those days anew under its own number, so a read
needs one folder per day however long the stream has run.  A batch that is replayed starts from the counts
before it and overwrites only what it wrote itself: it never counts twice, and no reader sees half a day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from logweave.functions.time import utc_date
from logweave.store import files


@dataclass(frozen=True)
class BucketTable:
    """Counts per ``keys``; ``time`` is the key that holds the start of the bucket."""

    root: str
    keys: tuple[str, ...]
    counts: tuple[str, ...]
    time: str = "window_start"

    def _schema(self) -> str:
        types = [f"{k} {'timestamp' if k == self.time else 'string'}" for k in self.keys]
        return ", ".join([*types, *(f"{c} long" for c in self.counts), "day date", "batch_id long"])

    def _latest(self, spark: SparkSession, through: int | None) -> dict[str, tuple[int, str]]:
        """Per day, the last batch (up to ``through``) that wrote it, and its folder."""
        found: dict[str, tuple[int, str]] = {}
        for path in files.matching(spark, f"{self.root}/day=*/batch_id=*"):
            day, batch = (part.split("=", 1)[1] for part in path.rsplit("/", 2)[1:])
            if (through is None or int(batch) <= through) and int(batch) >= found.get(day, (-1,))[0]:
                found[day] = (int(batch), path)
        return found

    def read(self, spark: SparkSession, through: int | None = None, days: set[str] | None = None) -> DataFrame:
        """Current counts, or those after batch ``through``; optionally of some days only."""
        latest = self._latest(spark, through)
        paths = [path for day, (_, path) in latest.items() if days is None or day in days]
        if not paths:
            return spark.createDataFrame([], self._schema()).select(*self.keys, *self.counts)
        return (spark.read.schema(self._schema()).option("basePath", self.root).parquet(*paths)
                .select(*self.keys, *self.counts))

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        """Add a batch's counts, one row per key."""
        spark = fresh.sparkSession
        # One value per calendar day that the batch touches.
        days = {str(r.day) for r in fresh.select(utc_date(self.time).alias("day")).distinct().collect()}
        if not days:
            return
        merged = (fresh.select(*self.keys, *self.counts).unionByName(self.read(spark, batch_id - 1, days))
                  .groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in self.counts]))
        (merged.withColumns({"day": utc_date(self.time), "batch_id": F.lit(batch_id).cast("long")})
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(self.root))
