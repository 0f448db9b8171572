"""The four shard tables.

Layout: one Parquet root partitioned by ``shard`` and then ``log_date`` (the
UTC day of ``timestamp``).  ``<root>/shard=<n>`` is the table published as
``real_time_logs_shard_<n>``; the tables' declared schemas live beside the data
in ``<root>/_tables`` (ignored by Parquet readers), written when the tables are
created and checked before any append.

Appends are clustered: rows are shuffled with Spark's REBALANCE on (shard,
log_date) -- adaptive execution splits a hot shard-day across several tasks
-- and sorted inside each task by (shard, log_date,
severity, resource_type, project_id), so every file is ordered by the
clustering columns and row-group min/max statistics let filters on them skip
data.  Partition columns lead the sort, so the partitioned writer adds no
sort of its own.  The batch ingest, which must also drop redelivered copies,
uses one hash shuffle on (shard, log_date, bucket of msg_id) instead.

``root`` may also be the name under which ``logweave.store.catalog`` published the
tables in Spark's catalog, for reading, appending and ingesting alike.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.errors import AnalysisException

from logweave.config import PARTITIONED_WRITE, SHARD_COUNT, SHARD_TABLE_PREFIX, prepare_session, session_conf
from logweave.schemas import SHARD_TABLE
from logweave.store.files import register_owned

CLUSTER_COLUMNS = ["severity", "resource_type", "project_id"]
PARTITION_COLUMNS = ["shard", "log_date"]

# Every value of these columns is spread over a day's files, so minimum and maximum exclude none of them.
# Bloom filters do, in a search for one trace.  Their size follows the number of values.
SEARCHED_COLUMNS = ["trace_id"]
BLOOM_FILTERS = {"parquet.bloom.filter.adaptive.enabled": "true"} | {
    f"parquet.bloom.filter.{k}#{c}": v for c in SEARCHED_COLUMNS
    for k, v in (("enabled", "true"), ("candidates.number", "12"))}
TABLE_COLUMNS = [f.name for f in SHARD_TABLE.fields]

# Input that one task of a micro-batch's write gets at most, about.
TASK_BYTES = 64 << 20


class ShardTableError(RuntimeError):
    """A shard table is missing or does not have the stored schema."""


def is_folder(tables: str) -> bool:
    """Whether shard tables are given by their folder; otherwise it is their name in the catalog."""
    return "/" in tables


def current_version(spark: SparkSession, name: str) -> str:
    """The table that the published ``name`` stands for at the moment; rows are appended to that."""
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first()
    return text.data_type.rsplit(" ", 1)[1]


def _catalog(root: str) -> str:
    return os.path.join(root, "_tables")


def create_shard_tables(spark: SparkSession, root: str, shards: int = SHARD_COUNT,
                        schema: T.StructType = SHARD_TABLE) -> None:
    """Create the shard tables: record each table's name and schema in ``<root>/_tables``.

    One small write for all tables; data files go to ``<root>/shard=<n>/...``.
    """
    register_owned(spark, root)
    rows = [(n, f"{SHARD_TABLE_PREFIX}{n}", schema.json()) for n in range(1, shards + 1)]
    (spark.createDataFrame(rows, "shard int, table_name string, schema string")
     .coalesce(1).write.mode("overwrite").json(_catalog(root)))


def check_shard_tables(spark: SparkSession, root: str, shards: int = SHARD_COUNT,
                       schema: T.StructType = SHARD_TABLE) -> None:
    """Raise ``ShardTableError`` unless every shard table exists with ``schema``."""
    if not is_folder(root):
        if not spark.catalog.tableExists(root) or spark.table(root).schema != schema:
            raise ShardTableError(f"{root} does not exist with the stored schema")
        return
    try:
        rows = (spark.read.schema("shard int, table_name string, schema string")
                .json(_catalog(root)).collect())
    except AnalysisException as exc:
        raise ShardTableError(f"no shard tables under {root}") from exc
    found = {r["shard"]: r["schema"] for r in rows}
    for n in range(1, shards + 1):
        if n not in found:
            raise ShardTableError(f"{SHARD_TABLE_PREFIX}{n} does not exist under {root}")
        declared = T.StructType.fromJson(json.loads(found[n]))
        if declared != schema:
            raise ShardTableError(f"{SHARD_TABLE_PREFIX}{n} has schema {declared.simpleString()}, "
                                  f"expected {schema.simpleString()}")


def default_buckets(spark: SparkSession) -> int:
    """Write tasks a shard-day may spread over: an eighth of the shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


def bucket(buckets: int, key: str) -> F.Column:
    """Number of the bucket, out of ``buckets``, that ``key`` falls into."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def in_ranges(rows: DataFrame, *folders: str, key: str = "msg_id", tasks: int | None = None) -> DataFrame:
    """Deal rows out for a write that is partitioned by the columns ``folders``, when adaptive execution can't.

    Each task gets a range of about as many rows.  So a folder has one file unless it crosses the border of a
    range, and the rows of a large one are spread over many tasks.  ``tasks`` is by default the session's number of
    shuffle partitions.
    """
    return rows.repartitionByRange(*([tasks] if tasks else []), *folders, F.xxhash64(key))


def write_tasks(spark: SparkSession, input_bytes: int, target_bytes: int = TASK_BYTES) -> int:
    """Tasks for writing that much input: enough to keep all cores busy, and more if each would get too much."""
    return max(spark.sparkContext.defaultParallelism, -(-input_bytes // target_bytes))


def _spread_bucket(buckets: int, key: str) -> F.Column:
    """Like ``bucket``, but rows that no shard stores go to very many buckets, as they have no day either."""
    return F.when(F.col("shard").isNull(), F.xxhash64(key)).otherwise(bucket(buckets, key))


def clustered(records: DataFrame, adaptive: bool = True, tasks: int | None = None) -> DataFrame:
    """Shuffle and sort records for a clustered, partitioned write (one shuffle).

    With ``adaptive`` the shuffle is a REBALANCE, so adaptive execution splits
    skewed shard-days across several write tasks at run time.  Plans that run
    without adaptive execution -- the micro-batches of a stream -- would drop
    that hint, so ``tasks`` tasks get consecutive ranges of (shard, log_date) instead.
    """
    shuffled = (records.hint("rebalance", *PARTITION_COLUMNS) if adaptive
                else in_ranges(records, *PARTITION_COLUMNS, tasks=tasks))
    return shuffled.sortWithinPartitions(*PARTITION_COLUMNS, *CLUSTER_COLUMNS)


def clustered_unique(records: DataFrame, buckets: int, key: str = "msg_id",
                     partitions: int | None = None) -> DataFrame:
    """Like ``clustered`` but also drops repeated ``key`` values in the same shuffle.

    Copies of a key are whole-row equal, so they share partition, bucket and
    clustering values: after the sort they sit next to each other, and a row
    is kept when the row before it carries another key.  ``partitions`` is the
    number of shuffle partitions, by default the session's.
    """
    count = [partitions] if partitions else []
    spec = Window.partitionBy(*PARTITION_COLUMNS, *CLUSTER_COLUMNS, "_bucket").orderBy(key)
    return (
        records.withColumn("_bucket", _spread_bucket(buckets, key))
        .repartition(*count, *PARTITION_COLUMNS, "_bucket")
        .withColumn("_prev", F.lag(key).over(spec))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(key)))
        .drop("_prev", "_bucket")
    )


def append(spark: SparkSession, records: DataFrame, root: str, shards: int = SHARD_COUNT,
           buckets: int | None = None, unique_key: str | None = None) -> None:
    """Append records (with ``shard`` and ``log_date``) to the existing shard tables.

    Fails before writing anything when a table is missing or differs in schema.
    """
    prepare_session(spark)
    check_shard_tables(spark, root, shards)
    rows = records.select(*[F.col(f.name).cast(f.dataType) for f in SHARD_TABLE.fields])
    if unique_key:
        laid_out = clustered_unique(rows, buckets or default_buckets(spark), unique_key)
    else:
        laid_out = clustered(rows)
    with session_conf(spark, PARTITIONED_WRITE):
        insert(laid_out, root)


def insert(laid_out: DataFrame, root: str) -> None:
    """Add rows to the shard tables as they are distributed and sorted."""
    writer = laid_out.select(*TABLE_COLUMNS).write.mode("append")
    with session_conf(laid_out.sparkSession, BLOOM_FILTERS):
        if is_folder(root):
            writer.partitionBy(*PARTITION_COLUMNS).parquet(root)
        else:
            writer.insertInto(current_version(laid_out.sparkSession, root))


def read_shards(spark: SparkSession, root: str) -> DataFrame:
    """All shard tables as one DataFrame (``shard`` and ``log_date`` are partition columns)."""
    return spark.read.schema(SHARD_TABLE).parquet(root) if is_folder(root) else spark.table(root)


def register_views(spark: SparkSession, root: str, shards: int = SHARD_COUNT,
                   all_name: str = "central_logs") -> None:
    """Publish each shard as ``real_time_logs_shard_<n>`` and all shards as ``all_name``."""
    table = read_shards(spark, root)
    table.createOrReplaceTempView(all_name)
    for n in range(1, shards + 1):
        table.where(F.col("shard") == n).createOrReplaceTempView(f"{SHARD_TABLE_PREFIX}{n}")


def scan(spark: SparkSession, root: str, shard: int | None = None, start=None, end=None) -> DataFrame:
    """Rows of one shard (or all) over an inclusive log_date range.

    The predicates are on partition columns, so only matching directories are listed and read.
    """
    df = read_shards(spark, root)
    if shard is not None:
        df = df.where(F.col("shard") == shard)
    if start is not None:
        df = df.where(F.col("log_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("log_date") <= F.lit(end).cast("date"))
    return df
