"""Stable identifiers: shard numbers and trace/span ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from logweave.config import SHARD_COUNT, SHARD_TABLE_PREFIX


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shard_number(project_id, shards: int = SHARD_COUNT) -> Column:
    """Shard 1..``shards`` of a project: the first 8 hex digits of MD5(project_id)
    read as an unsigned number, modulo ``shards``, plus one.  NULL hashes as ''.

    The hash is the same on every executor and in every run, so a project always
    lands in one shard.
    """
    h = F.md5(F.coalesce(_col(project_id), F.lit("")))
    v = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    return (F.pmod(v, F.lit(shards)) + 1).cast("int")


def shard_table_name(shard) -> Column:
    """Published name of a shard table, e.g. ``real_time_logs_shard_3``."""
    return F.concat(F.lit(SHARD_TABLE_PREFIX), _col(shard).cast("string"))


def trace_path_for(key, project_id) -> Column:
    """``projects/<project>/traces/<md5 of key>``, 'None' standing for a NULL project."""
    h = F.md5(_col(key).cast("string"))
    return F.concat(F.lit("projects/"), F.coalesce(_col(project_id), F.lit("None")), F.lit("/traces/"), h)


def span_id_for(key) -> Column:
    """First 16 hex digits of the MD5 of the key's decimal text."""
    return F.substring(F.md5(_col(key).cast("string")), 1, 16)
