"""Shard tables under a name in Spark's catalog, so that their days can be replaced and dropped.

The name is a view on the current version of the tables.  A change writes the new rows to a new folder, lists
them together with the unchanged partitions as a new version, and lets the view point there.  That is one
step: readers see all shards and days as they were before the change or all as they are after it, also if the job
stops on its way.  Unchanged partitions keep their folders, so rows appended meanwhile are in both versions.

Each version is also listed beside the data (``_versions``).  Publishing the same tables again, in this catalog or
another, starts from the last one, and dropped rows don't come back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from logweave.config import PARTITIONED_WRITE, prepare_session, run_dir, session_conf
from logweave.functions.time import MICROS_PER_DAY
from logweave.schemas import SHARD_TABLE, STORED_COLUMNS
from logweave.store import files
from logweave.store.shards import BLOOM_FILTERS, PARTITION_COLUMNS, TABLE_COLUMNS, clustered, current_version

# Partitions that one statement tells the catalog of.
STATEMENT_PARTITIONS = 500


def publish_tables(spark: SparkSession, root: str, name: str) -> str:
    """Make the shard tables under the folder ``root`` known as ``name`` in the catalog; returns the name.

    From then on rows are appended by that name: a replaced partition no longer lies under ``root``.
    """
    listed = sorted(files.matching(spark, f"{root}/_versions/*/_SUCCESS"))
    home, elsewhere = root, {}
    if listed:
        rows = spark.read.schema("home string, partition string, folder string").json(listed[-1].rsplit("/", 1)[0]).collect()
        home, elsewhere = rows[0].home, {r.partition: r.folder for r in rows if r.partition}
    spark.sql(f"CREATE VIEW {name} AS SELECT * FROM {_create_version(spark, name, root, home, elsewhere)}")
    return name


def replace_partitions(spark: SparkSession, name: str, partitions: DataFrame, rows: DataFrame | None = None,
                       arrange: Callable[[DataFrame], DataFrame] = clustered) -> None:
    """Let ``rows`` be all that the listed (shard, log_date) partitions hold, and any others that ``rows`` are of.

    ``rows`` may be read from the tables themselves.  The old files are left where they are.  ``partitions`` has one
    row per partition, not per record.  ``arrange`` distributes and sorts the rows for their files.  Rows may be appended to
    other partitions at the same time, but only one job may replace partitions.
    """
    prepare_session(spark)
    old = current_version(spark, name)
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {old}").collect()}
    home = run_dir(spark, "partitions")
    files.make_folder(spark, home)
    changed = {f"shard={p.shard}/log_date={p.log_date}" for p in partitions.select(*PARTITION_COLUMNS).distinct().collect()}
    if rows is not None:
        with session_conf(spark, PARTITIONED_WRITE | BLOOM_FILTERS):
            arrange(rows).select(*TABLE_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(home)
        changed |= {"/".join(path.rsplit("/", 2)[1:]) for path in files.matching(spark, f"{home}/shard=*/log_date=*")}
    unchanged = {p: folder for p, folder in _folders(spark, old).items() if p not in changed}
    new = _create_version(spark, name, properties["published_from"], home, unchanged, old)
    _list_version(spark, properties["published_from"], home, unchanged)
    _switch(spark, name, new)
    # Days that got their first rows while the new version was prepared.
    late = {p: folder for p, folder in _folders(spark, old).items() if p not in changed and p not in unchanged}
    if late:
        _add_partitions(spark, new, late)
        _list_version(spark, properties["published_from"], home, unchanged | late)
    if "version_before" in properties:  # nobody reads it any more
        spark.sql(f"DROP TABLE IF EXISTS {properties['version_before']}")


def create_range_function(spark: SparkSession, tables: str, name: str = "logs_between") -> str:
    """Let SQL read the published ``tables`` by time alone: ``SELECT ... FROM logs_between(<from>, <to>)``.

    The first time is included, the second isn't.  Only the day partitions between them are read.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SHARD_TABLE.fields if f.name in STORED_COLUMNS)
    day = lambda time: f"date_from_unix_date(CAST(floor(unix_micros({time}) / {MICROS_PER_DAY}) AS INT))"
    spark.sql(f"CREATE OR REPLACE FUNCTION {name}(from_time TIMESTAMP, to_time TIMESTAMP) RETURNS TABLE ({columns}) RETURN "
              f"SELECT {', '.join(f'`{c}`' for c in STORED_COLUMNS)} FROM {tables} "
              f"WHERE timestamp >= from_time AND timestamp < to_time AND log_date BETWEEN {day('from_time')} AND {day('to_time')}")
    return name


def _switch(spark: SparkSession, name: str, version: str) -> None:
    spark.sql(f"ALTER VIEW {name} AS SELECT * FROM {version}")


def _folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of every partition that holds files."""
    paths = (unquote(path).rsplit("/", 1)[0] for path in spark.table(table).inputFiles())
    return {"/".join(folder.rsplit("/", 2)[1:]): folder for folder in paths}


def _create_version(spark: SparkSession, name: str, root: str, home: str, elsewhere: dict[str, str],
                    before: str | None = None) -> str:
    """A table of the partitions under ``home`` and of those ``elsewhere``; new days go to ``home``."""
    table = f"{name}_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SHARD_TABLE.fields)
    properties = {"published_from": root} | ({"version_before": before} if before else {})
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) "
              f"LOCATION '{home}' TBLPROPERTIES ({listed})")
    spark.catalog.recoverPartitions(table)
    _add_partitions(spark, table, elsewhere)
    return table


def _add_partitions(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    specs = []
    for partition, folder in sorted(folders.items()):
        shard, day = (value.split("=")[1] for value in partition.split("/"))
        specs.append(f"PARTITION (shard = {shard}, log_date = DATE'{day}') LOCATION '{folder}'")
    for i in range(0, len(specs), STATEMENT_PARTITIONS):
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(specs[i:i + STATEMENT_PARTITIONS])}")


def _list_version(spark: SparkSession, root: str, home: str, elsewhere: dict[str, str]) -> None:
    number = len(files.matching(spark, f"{root}/_versions/*"))
    rows = [(home, None, None), *((home, p, folder) for p, folder in elsewhere.items())]
    (spark.createDataFrame(rows, "home string, partition string, folder string").coalesce(1)
     .write.json(f"{root}/_versions/{number:08}"))


def remove_unused(spark: SparkSession, name: str, before: list[str]) -> list[str]:
    """Remove those of the files ``before`` that the tables ``name`` no longer use and this process made.

    Returns the unused files that are left, for whoever owns them to remove.
    """
    unused = sorted(set(before) - set(spark.table(name).inputFiles()))
    return [path for path in unused if not (files.is_owned(spark, path) and files.remove_owned(spark, path))]
