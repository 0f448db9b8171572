"""Streaming jobs over the broker's messages.

The source is a folder of Parquet files with the messages' declared schema,
read in file order with a bounded number of bytes per micro-batch.
Redelivered messages are dropped by an index of all msg_ids, kept by day in the
checkpoint, so a msg_id seen again -- in the same batch, a later one, or after a restart --
adds nothing.  No watermark limits lateness on ingest: late rows are always stored.

Sinks are replay-safe: they write each batch under its batch id (a replay overwrites
the same folder) or record a commit marker in the checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from logweave.config import ARCHIVE_RETENTION_DAYS, WINDOW_SECONDS, checkpoint_root, prepare_session, run_dir
from logweave.functions.severity import ERROR_RANK, severity_rank
from logweave.functions.time import epoch_minute, plus_seconds, seconds_between, utc_date
from logweave.operators import alerts, ingest as ops
from logweave.operators.parse import INVALID_TIMESTAMP, VALID
from logweave.schemas import DEAD_LETTERS, LOG_MESSAGES, SHARD_TABLE, STORED_COLUMNS
from logweave.sources.envelopes import publish
from logweave.sources.tables import read_table
from logweave.store import files
from logweave.store import shards as store
from logweave.store.catalog import publish_tables
from logweave.store.compact import compact_files
from logweave.store.written import written_ids
from logweave.streaming.buckets import BucketTable
from logweave.streaming.seen import seen_under

# Raw archive rows; source and arrival_date are the partition columns.
ARCHIVE_SCHEMA = "msg_id long, value binary, route string, source string, arrival_date date"
# Counters the ingest stream writes for every micro-batch.
BATCH_COUNTERS = T.StructType([
    T.StructField("messages", T.LongType()), T.StructField("valid_logs", T.LongType()),
    T.StructField("parse_errors", T.LongType()), T.StructField("timestamp_rejects", T.LongType()),
    T.StructField("stored", T.LongType()), T.StructField("truncated", T.LongType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("latency_p50_s", T.DoubleType()),
    T.StructField("latency_p95_s", T.DoubleType()), T.StructField("latency_max_s", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
AS_OF = "2024-04-01T00:00:00Z"

# Files of about this size together make one micro-batch.
MAX_BATCH_BYTES = 8 << 30

# Tasks per core that write a micro-batch's archive: several small ones keep all cores busy to the end.
ARCHIVE_TASKS_PER_CORE = 4

# The archive's files are many and small, so each call to the storage counts.  The first committer moves whole
# folders of sources.  Local disks get no checksum file beside each Parquet file, whose pages have checksums already.
ARCHIVE_WRITE = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}


def prepare_streaming(spark: SparkSession) -> None:
    """Session options of the streaming jobs: UTC, JSON rules and a RocksDB state store
    (de-duplication state grows with distinct msg_ids and must live off-heap)."""
    prepare_session(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def message_stream(spark: SparkSession, source_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Broker messages as an unbounded stream with the declared schema.

    A micro-batch takes as many waiting files as fit ``max_batch_bytes``, at least one.
    """
    return (spark.readStream.schema(LOG_MESSAGES)
            .option("pathGlobFilter", "*.parquet")
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(source_dir))


def published_stream(spark: SparkSession, landing: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Envelopes that applications published as text lines, as a stream of broker messages.

    A line has no message id, so it is told apart by its ``digest``, and its msg_id is a hash of it.
    Its publish time is that of the file it came in; the sending project is known only from the envelope.
    """
    lines = (spark.readStream.schema("value string").option("maxBytesPerTrigger", max_batch_bytes)
             .text(landing).select("value", F.col("_metadata.file_modification_time").alias("publish_time")))
    return lines.select(F.xxhash64("value").alias("msg_id"), "publish_time", F.lit(None).cast("string").alias("source_project"),
                        F.lit("direct").alias("route"), F.encode("value", "UTF-8").alias("data"),
                        F.sha2("value", 256).alias("digest"))


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool = True, unique: str = "msg_id"):
    """Pass the stream's messages to ``sink(batch, batch_id)``, each once however far apart its deliveries arrive.

    Messages with the same ``unique`` value are one message.  Any other than msg_id may come back with another publish time,
    so the stream's state has to remember it.
    """
    seen = seen_under(checkpoint)
    by_index = unique == "msg_id"
    each = (lambda batch, n: sink(seen.new_only(batch, n), n)) if by_index else sink
    writer = (stream if by_index else stream.dropDuplicates([unique])).writeStream.foreachBatch(each)
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


# ------------------------------------------------------------- raw copies

def run_stream_source(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Land the distinct messages unchanged, each batch in a folder of its own, which a replay overwrites."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_id", "publish_time", "source_project", "route", F.col("data").alias("value"))
        rows.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    _run(stream, sink, checkpoint)


def run_archive(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                available_now: bool = True) -> None:
    """Archive every delivered message once, unparsed, by source and arrival date.

    Tasks write consecutive ranges of (source, arrival_date, msg_id), so most folders of a micro-batch get one
    file while a hot source's day is written by many tasks.  Each batch has a
    folder of its own, which a replay overwrites.  No log lists the archive's files, so days
    can expire while the archive is read and appended to.
    """
    files.make_folder(spark, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_id", F.col("data").alias("value"), "route", F.col("source_project").alias("source"),
                            utc_date("publish_time").alias("arrival_date"))
        rows = store.in_ranges(rows, "source", "arrival_date",
                               tasks=ARCHIVE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        (rows.write.mode("overwrite").options(**ARCHIVE_WRITE).partitionBy("source", "arrival_date")
         .parquet(os.path.join(out, f"batch_id={batch_id}")))

    _run(stream, sink, checkpoint, available_now)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages that haven't been deleted."""
    rows = spark.read.schema(f"{ARCHIVE_SCHEMA}, batch_id long").parquet(archive)
    for batch_id, day in _deleted(spark, archive):
        rows = rows.where((F.col("batch_id") > batch_id) | (F.col("arrival_date") > F.lit(day)))
    return rows.select("msg_id", "value", "source", "route", "arrival_date")


def _deleted(spark: SparkSession, archive: str) -> list[tuple]:
    """(batch_id, day) of each deletion that no later one covers: everything up to that batch and day is gone."""
    path = os.path.join(archive, "_deleted")
    if not files.exists(spark, path):
        return []
    last: dict = {}
    for batch_id, day in sorted(map(tuple, spark.read.schema("batch_id long, day date").json(path).collect())):
        last = {d: b for d, b in last.items() if d > day} | {day: batch_id}
    return [(batch_id, day) for day, batch_id in last.items()]


def expire_archive(spark: SparkSession, archive: str, as_of: str, retention_days: int = ARCHIVE_RETENTION_DAYS,
                   delete: bool = False) -> DataFrame:
    """Report the archive's (source, arrival_date) partitions past the retention; delete their messages only with ``delete``.

    A deletion is one small record in the archive, whoever wrote that: ``read_archive`` then skips the
    partitions without listing their files.  Those that this process wrote are removed as well; others are left to the storage's
    owner.  The whole days still kept are not read.
    """
    age = F.datediff(F.lit(as_of).cast("date"), "arrival_date")
    last = F.date_sub(F.lit(as_of).cast("date"), retention_days)
    expired = (read_archive(spark, archive).where(F.col("arrival_date") <= last)
               .groupBy("source", "arrival_date", age.alias("age_days"))
               .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("value")).cast("long").alias("bytes")))
    if not delete:
        return expired
    checkpoint_root(spark)
    expired = expired.checkpoint()
    batches = [int(path.rsplit("=", 1)[1]) for path in files.matching(spark, f"{archive}/batch_id=*")]
    if not batches or expired.isEmpty():
        return expired
    (spark.range(1).select(F.lit(max(batches)).cast("long").alias("batch_id"), last.alias("day"))
     .write.mode("append").json(os.path.join(archive, "_deleted")))
    if files.is_owned(spark, archive):
        # A listing of folders, not of messages.
        folders = (spark.read.schema(f"{ARCHIVE_SCHEMA}, batch_id long").parquet(archive).where(F.col("arrival_date") <= last)
                   .select("batch_id", "source", F.col("arrival_date").cast("string").alias("day")).distinct().checkpoint())
        for row in folders.toLocalIterator():
            source = files.partition_folder(spark, "source", row.source)
            files.remove_owned(spark, os.path.join(archive, f"batch_id={row.batch_id}", source, f"arrival_date={row.day}"))
    return expired


# ------------------------------------------------------------- ingest

class IngestSink:
    """``foreachBatch`` sink storing each micro-batch into the shard tables.

    A batch is skipped once its commit marker exists.  A batch found started
    but not committed (the previous attempt stopped mid-write) leaves out every
    msg_id already stored or quarantined, so a replay never adds a row twice;
    its counters still describe the whole batch.
    """

    def __init__(self, spark: SparkSession, tables_root: str, dead_root: str, counters_root: str,
                 checkpoint: str):
        self.spark, self.tables_root, self.dead_root = spark, tables_root, dead_root
        self.counters_root, self.marks = counters_root, os.path.join(checkpoint, "sink")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        commit = os.path.join(self.marks, f"commit-{batch_id}")
        started = os.path.join(self.marks, f"started-{batch_id}")
        if files.exists(spark, commit):
            return
        replay = files.exists(spark, started)
        files.touch(spark, started)
        written = written_ids(spark, batch, self.tables_root, self.dead_root) if replay else None
        counters = write_batch(spark, batch, self.tables_root, self.dead_root, written)
        counters["batch_id"] = batch_id
        (spark.createDataFrame([counters], BATCH_COUNTERS).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(self.counters_root, f"batch_id={batch_id}")))
        files.touch(spark, commit)


def _batch_counts(classified: DataFrame) -> dict:
    latency = seconds_between("ingestion_time", "publish_time")
    return classified.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col(VALID)).alias("valid_logs"),
        F.count_if(~F.col(VALID)).alias("parse_errors"),
        F.count_if(F.col("reject_reason") == INVALID_TIMESTAMP).alias("timestamp_rejects"),
        F.count_if(F.col("reject_reason").isNull()).alias("stored"),
        F.count_if(F.col("truncated")).alias("truncated"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("long").alias("payload_bytes"),
        F.percentile_approx(latency, 0.5, 10000).cast("double").alias("latency_p50_s"),
        F.percentile_approx(latency, 0.95, 10000).cast("double").alias("latency_p95_s"),
        F.max(latency).alias("latency_max_s")).first().asDict()


def write_batch(spark: SparkSession, messages: DataFrame, tables_root: str, dead_root: str,
                exclude: DataFrame | None = None) -> dict:
    """Classify, store and quarantine one batch of distinct messages; returns its counters.

    The stream has already dropped repeated msg_ids, so the write needs no
    de-duplication: one shuffle deals the records out in ranges of (shard, log_date).
    Their number follows the batch's bytes, so a batch leaves few files beyond one for each
    shard and day, while many tasks write live traffic, which is nearly all of one day.
    ``exclude`` (msg_ids already written by an interrupted attempt) is left out
    of the writes; the counters still describe the whole batch.
    """
    classified = ops.classify(messages).select(
        *[f.name for f in SHARD_TABLE.fields], ops.rejected_payload(), "publish_time", "source_project",
        VALID, "reject_reason", "truncated", F.octet_length("data").alias("payload_bytes")).persist()
    try:
        counts = _batch_counts(classified)
        tasks = store.write_tasks(spark, counts["payload_bytes"])
        missing = classified if exclude is None else classified.join(exclude, "msg_id", "left_anti")
        store.insert(store.clustered(missing.where(F.col("reject_reason").isNull()), adaptive=False, tasks=tasks), tables_root)
        (missing.where(F.col("reject_reason").isNotNull())
         .select("msg_id", F.col("data").alias("raw"), "reject_reason", "publish_time", "source_project",
                 "ingestion_time")
         .coalesce(tasks).write.mode("append").parquet(dead_root))
    finally:
        classified.unpersist()
    return counts


def run_ingest_stream(spark: SparkSession, stream: DataFrame, tables_root: str, dead_root: str,
                      counters_root: str, checkpoint: str, available_now: bool = True, unique: str = "msg_id"):
    """The continuous ingest job. The shard tables must exist with the stored schema.

    Messages with the same ``unique`` value are one message.
    """
    prepare_streaming(spark)
    store.check_shard_tables(spark, tables_root)
    sink = IngestSink(spark, tables_root, dead_root, counters_root, checkpoint)
    return _run(stream, sink, checkpoint, available_now, unique)


# ------------------------------------------------------------- live metrics

def error_rate_table(root: str) -> BucketTable:
    """Errors and entries per project and minute."""
    return BucketTable(root, ("project_id", "window_start"), ("errors", "total"))


def entries_table(root: str) -> BucketTable:
    """Entries per project, resource type and minute."""
    return BucketTable(root, ("project_id", "resource_type", "window_start"), ("entries",))


def counters_table(root: str) -> BucketTable:
    """Message outcomes per arrival minute."""
    return BucketTable(root, ("minute",), ("messages", "valid_logs", "parse_errors", "timestamp_rejects"), "minute")


def error_rate_counts(batch: DataFrame) -> DataFrame:
    """Per (project, minute) error and entry counts of a batch's stored records."""
    records = ops.classify(batch).where(F.col("reject_reason").isNull())
    return (records.groupBy("project_id", epoch_minute("timestamp").alias("window_start"))
            .agg(F.count_if(severity_rank("severity") >= ERROR_RANK).alias("errors"),
                 F.count(F.lit(1)).alias("total")))


def entry_counts(batch: DataFrame) -> DataFrame:
    records = ops.classify(batch).where(F.col("reject_reason").isNull())
    return (records.groupBy("project_id", "resource_type", epoch_minute("timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("entries")))


def outcome_counts(batch: DataFrame) -> DataFrame:
    c = ops.classify(batch)
    return (c.groupBy(epoch_minute("publish_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col(VALID)).alias("valid_logs"),
                 F.count_if(~F.col(VALID)).alias("parse_errors"),
                 F.count_if(F.col("reject_reason") == INVALID_TIMESTAMP).alias("timestamp_rejects")))


def run_counts(spark: SparkSession, stream: DataFrame, build, table: BucketTable, checkpoint: str,
               available_now: bool = True, then=None):
    """Keep ``table`` equal to ``build`` over all distinct messages so far.

    ``then(fresh, batch_id)``, if given, runs after each batch with the counts that the batch added.
    """
    prepare_streaming(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = build(batch).persist()
        try:
            table.add(fresh, batch_id)
            if then is not None:
                then(fresh, batch_id)
        finally:
            fresh.unpersist()

    return _run(stream, sink, checkpoint, available_now)


def with_rate(counts: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Error-rate buckets from their counts."""
    return counts.select("project_id", "window_start", plus_seconds("window_start", width).alias("window_end"),
                         "errors", "total", (F.col("errors") / F.col("total")).alias("error_rate"))


# ------------------------------------------------------------- incidents

def run_incident_stream(spark: SparkSession, stream: DataFrame, buckets_root: str, out: str, checkpoint: str,
                        as_of: str = AS_OF, available_now: bool = True):
    """Keep the error-rate incidents of every project in ``out`` while messages stream in.

    The state is a table of counts per project and minute.  After each batch the incidents of the projects it
    touched are derived anew from their minutes, by the rules of the batch job, and written under the
    batch's number; a row without times states that the project's list is complete, even when empty.
    """
    table = error_rate_table(buckets_root)

    def update(fresh: DataFrame, batch_id: int) -> None:
        changed = fresh.select("project_id").distinct()
        counts = table.read(spark, batch_id)
        counts = counts.join(changed, counts["project_id"].eqNullSafe(changed["project_id"]), "left_semi")
        found = alerts.error_rate_incidents(with_rate(counts), ["project_id"], as_of)
        listed = changed.select("project_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("opened_at", "timestamp"), ("closed_at", "timestamp"), ("status", "string"))])
        found.unionByName(listed).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return run_counts(spark, stream, error_rate_counts, table, checkpoint, available_now, update)


def read_incidents(spark: SparkSession, incidents: str) -> DataFrame:
    """Current incidents: for each project, the list that the last batch touching it wrote."""
    s = spark.read.parquet(incidents)
    latest = s.groupBy("project_id").agg(F.max("batch_id").alias("batch_id"))
    return (s.join(latest, [s["project_id"].eqNullSafe(latest["project_id"]), s["batch_id"] == latest["batch_id"]],
                   "left_semi")
            .where(F.col("opened_at").isNotNull()).select("project_id", "opened_at", "closed_at", "status"))


# ------------------------------------------------------------- jobs (spark, root)

def _source(spark: SparkSession, root: str) -> DataFrame:
    prepare_streaming(spark)
    # As a pattern, the path names the table whether it is one file or a folder of part files.
    return message_stream(spark, os.path.join(root, "log_messages.parque[t]"))


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The broker's messages read as a stream, once each, landed and read back."""
    base = run_dir(spark, "stream_source")
    out = os.path.join(base, "messages")
    run_stream_source(spark, _source(spark, root), out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select("msg_id", "publish_time", "source_project", "route", "value")


def archive_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw archive of every delivered message, written by a stream and read back."""
    base = run_dir(spark, "archive_raw")
    out = os.path.join(base, "archive")
    run_archive(spark, _source(spark, root), out, os.path.join(base, "checkpoint"))
    return read_archive(spark, out)


def expire_raw_archive(spark: SparkSession, root: str, as_of: str = "2024-03-01", delete: bool = False) -> DataFrame:
    """Partitions of the raw message archive that are past its 30-day retention, with their messages and bytes."""
    base = run_dir(spark, "expire_raw_archive")
    out = os.path.join(base, "archive")
    run_archive(spark, _source(spark, root), out, os.path.join(base, "checkpoint"))
    return expire_archive(spark, out, as_of, delete=delete)


def ingest_published_logs(spark: SparkSession, root: str) -> DataFrame:
    """What applications publish, read from the landing folder by the ingest job: one stored record per call."""
    base = run_dir(spark, "ingest_published_logs")
    landing, tables_root = os.path.join(base, "landing"), os.path.join(base, "central_logs")
    calls = read_table(spark, root, "app_log_calls").distinct()
    publish(spark, calls, landing)
    store.create_shard_tables(spark, tables_root)
    run_ingest_stream(spark, published_stream(spark, landing), tables_root, os.path.join(base, "dead_letters"),
                      os.path.join(base, "counters"), os.path.join(base, "checkpoint"), unique="digest")
    return store.read_shards(spark, tables_root).select(*STORED_COLUMNS, "shard", "log_date")


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The continuous ingest job over the broker stream; stored records read back."""
    base = run_dir(spark, "ingest_stream")
    tables_root = os.path.join(base, "central_logs")
    store.create_shard_tables(spark, tables_root)
    run_ingest_stream(spark, _source(spark, root), tables_root, os.path.join(base, "dead_letters"),
                      os.path.join(base, "counters"), os.path.join(base, "checkpoint"))
    return store.read_shards(spark, tables_root).select(*ops.RECORD_COLUMNS)


def ingest_and_compact(spark: SparkSession, source_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Ingest the messages that wait in ``source_dir``, then merge the small files that the micro-batches left.

    Returns rows and data files, before and after, of every (shard, log_date) partition.
    """
    base = run_dir(spark, "ingest_and_compact")
    root = os.path.join(base, "central_logs")
    store.create_shard_tables(spark, root)
    tables = publish_tables(spark, root, f"ingested_{uuid.uuid4().hex}")
    prepare_streaming(spark)
    run_ingest_stream(spark, message_stream(spark, source_dir, max_batch_bytes), tables, os.path.join(base, "dead_letters"),
                      os.path.join(base, "counters"), os.path.join(base, "checkpoint"))
    return compact_files(spark, tables)


def streaming_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-project, per-minute error rate maintained from the stream; current buckets."""
    base = run_dir(spark, "streaming_error_rate")
    table = error_rate_table(os.path.join(base, "buckets"))
    run_counts(spark, _source(spark, root), error_rate_counts, table, os.path.join(base, "checkpoint"))
    return with_rate(table.read(spark))


def streaming_entries_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Live entry counts per project, resource type and minute."""
    base = run_dir(spark, "streaming_entries_over_time")
    table = entries_table(os.path.join(base, "entries"))
    run_counts(spark, _source(spark, root), entry_counts, table, os.path.join(base, "checkpoint"))
    return table.read(spark).select("project_id", "resource_type", "window_start",
                                    plus_seconds("window_start", WINDOW_SECONDS).alias("window_end"), "entries")


def streaming_ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Valid and malformed message counts per arrival minute from the stream."""
    base = run_dir(spark, "streaming_ingest_counters")
    table = counters_table(os.path.join(base, "counters"))
    run_counts(spark, _source(spark, root), outcome_counts, table, os.path.join(base, "checkpoint"))
    return table.read(spark)


def streaming_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Error-rate incidents kept up to date per project as messages stream in; the final incidents."""
    base = run_dir(spark, "streaming_incidents")
    incidents = os.path.join(base, "incidents")
    run_incident_stream(spark, _source(spark, root), os.path.join(base, "buckets"), incidents,
                        os.path.join(base, "checkpoint"))
    return read_incidents(spark, incidents)


def ingest_batch_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch of the ingest stream: messages, outcomes, payload bytes and
    publish-to-store latency (approximate median and 95th percentile, maximum)."""
    base = run_dir(spark, "ingest_batch_latency")
    tables_root = os.path.join(base, "central_logs")
    store.create_shard_tables(spark, tables_root)
    counters = os.path.join(base, "counters")
    run_ingest_stream(spark, _source(spark, root), tables_root, os.path.join(base, "dead_letters"),
                      counters, os.path.join(base, "checkpoint"))
    return spark.read.parquet(counters).select(
        F.col("batch_id").cast("long"), "messages", "valid_logs", "parse_errors", "timestamp_rejects", "stored",
        "payload_bytes", "latency_p50_s", "latency_p95_s", "latency_max_s")
