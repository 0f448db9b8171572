"""Event-time buckets: tumbling windows, entry counts and error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logweave.config import WINDOW_SECONDS
from logweave.functions.severity import ERROR_RANK, severity_rank
from logweave.functions.time import epoch_minute, plus_seconds


def tumbling_window(records: DataFrame, seconds: int = WINDOW_SECONDS, time_col: str = "timestamp") -> DataFrame:
    """Add the epoch-aligned, half-open window [window_start, window_end) of each record."""
    w = F.window(time_col, f"{seconds} seconds")
    return records.withColumns({"window_start": w.start, "window_end": w.end})


def entry_counts(records: DataFrame, keys: list[str], seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Entries per series and bucket; empty buckets have no row."""
    start = epoch_minute("timestamp", seconds)
    return (records.groupBy(*keys, start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("entries"))
            .select(*keys, "window_start", plus_seconds("window_start", seconds).alias("window_end"), "entries"))


def error_rate(records: DataFrame, keys: list[str], seconds: int = WINDOW_SECONDS) -> DataFrame:
    """errors (rank ERROR and above), total and error_rate per series and bucket."""
    start = epoch_minute("timestamp", seconds)
    return (records.groupBy(*keys, start.alias("window_start"))
            .agg(F.count_if(severity_rank("severity") >= ERROR_RANK).alias("errors"),
                 F.count(F.lit(1)).alias("total"))
            .select(*keys, "window_start", plus_seconds("window_start", seconds).alias("window_end"),
                    "errors", "total", (F.col("errors") / F.col("total")).alias("error_rate")))
