"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          tiebreak_cols: list[str], salt_buckets: int = 16, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    Two rounds: rows are first ranked inside (group, salt) sub-groups, where the
    salt hashes ``tiebreak_cols``; only each sub-group's top k survive, and the
    final ranking sorts at most ``salt_buckets * k`` candidates per group.  The
    result is exact because every row of the overall top k is in the top k of
    its own sub-group.  ``order`` must break all ties, so ranks are unique.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*tiebreak_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
