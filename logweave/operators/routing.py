"""Forwarding rule, shard assignment and the fan-out to shard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logweave.config import FORWARDED_RESOURCE_TYPES, SHARD_COUNT
from logweave.functions.ids import shard_number, shard_table_name
from logweave.functions.severity import WARNING_RANK, severity_rank


def forwarding_passes(severity="severity", resource_type="resource_type",
                      min_rank: int = WARNING_RANK,
                      resource_types=FORWARDED_RESOURCE_TYPES) -> Column:
    """The projects' log-sink rule: severity at least WARNING, or a forwarded resource type.

    Resource types match exactly; NULL severity or type never passes by itself.
    """
    sev = F.col(severity) if isinstance(severity, str) else severity
    rt = F.col(resource_type) if isinstance(resource_type, str) else resource_type
    return (severity_rank(sev) >= min_rank) | F.coalesce(rt.isin(*resource_types), F.lit(False))


def route_filter(records: DataFrame, **rule) -> DataFrame:
    """Keep only the records the forwarding rule lets through."""
    return records.where(forwarding_passes(**rule))


def assign_shard(records: DataFrame, project_col: str = "project_id", shards: int = SHARD_COUNT) -> DataFrame:
    """Add ``shard`` (1..shards, stable MD5 hash of the project)."""
    return records.withColumn("shard", shard_number(project_col, shards))


def split_shards(records: DataFrame, shards: int = SHARD_COUNT) -> dict[int, DataFrame]:
    """One DataFrame per shard table, without the routing key.

    Each is a filter on ``shard``; writing them together is a single
    ``partitionBy('shard', ...)`` write (see ``logweave.store.shards``).
    """
    return {n: records.where(F.col("shard") == n).drop("shard") for n in range(1, shards + 1)}


def with_table_name(records: DataFrame) -> DataFrame:
    """Replace ``shard`` with the shard table's published name."""
    return records.withColumn("table_name", shard_table_name("shard")).drop("shard")
