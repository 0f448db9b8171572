"""Alert evaluation over bucket series: sustained breaches and incidents.

Both are gaps-and-islands computations with window functions partitioned by
series.  A series holds at most one row per bucket, so a window partition is
bounded by the number of buckets in the evaluated time range, not by the
number of log rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from logweave.config import ALERT_AUTO_CLOSE_SECONDS, ALERT_DURATION_SECONDS, ALERT_THRESHOLD, WINDOW_SECONDS
from logweave.functions.time import plus_seconds


def runs_needed(duration_seconds: int, width: int = WINDOW_SECONDS) -> int:
    """Adjacent buckets a condition must breach for ``duration_seconds``."""
    return max(1, math.ceil(duration_seconds / width))


def breach_runs(buckets: DataFrame, keys: list[str], breach: Column, duration_seconds: int,
                width: int = WINDOW_SECONDS) -> DataFrame:
    """Flag every bucket: ``breach``, and for breaching ones ``run_start``,
    ``run_length`` (buckets of its run so far) and ``fire``.

    A run is a maximal sequence of breaching buckets of one series in adjacent
    windows; a missing or healthy bucket ends it.  A bucket fires when its run
    so far covers ``duration_seconds``.  One ordered window pass per series.
    """
    need = runs_needed(duration_seconds, width)
    m = F.floor(F.unix_seconds("window_start") / width)
    series = Window.partitionBy(*keys).orderBy("window_start")
    b = buckets.withColumns({"breach": F.coalesce(breach, F.lit(False)), "_m": m})
    prev_m = F.lag("_m").over(series)
    prev_breach = F.lag("breach").over(series)
    starts = ~F.col("breach") | prev_m.isNull() | ~prev_breach | (F.col("_m") != prev_m + 1)
    b = b.withColumn("_island", F.sum(starts.cast("int")).over(series.rowsBetween(Window.unboundedPreceding, 0)))
    island = Window.partitionBy(*keys, "_island")
    run_length = (F.col("_m") - F.min("_m").over(island) + 1).cast("long")
    return (b.withColumns({
                "run_start": F.when(F.col("breach"), F.min("window_start").over(island)),
                "run_length": F.when(F.col("breach"), run_length)})
            .withColumn("fire", F.col("breach") & (F.col("run_length") >= need))
            .drop("_m", "_island"))


def sustained_breach(buckets: DataFrame, keys: list[str], value: str = "error_rate",
                     threshold: float = ALERT_THRESHOLD, duration_seconds: int = ALERT_DURATION_SECONDS,
                     width: int = WINDOW_SECONDS) -> DataFrame:
    """Buckets that end a run of strictly-above-threshold buckets covering the duration."""
    runs = breach_runs(buckets, keys, F.col(value) > threshold, duration_seconds, width)
    return runs.where(F.col("fire"))


def incidents(series: DataFrame, keys: list[str], as_of, auto_close: Column | int | None = ALERT_AUTO_CLOSE_SECONDS,
              breach: str = "breach", fire: str = "fire") -> DataFrame:
    """Incidents of bucket series with ``breach`` and ``fire`` flags.

    Walking a series in time order: with no incident open, a firing bucket
    opens one at its window_end; while open, a breaching bucket extends it; a
    bucket that does not breach closes it as 'recovered' at its window_end;
    if no bucket starts before the last bucket's window_end plus
    ``auto_close`` seconds, it closes as 'auto_closed' at that time (NULL
    ``auto_close``: never).  Incidents not closed by ``as_of`` are 'open'.

    A *streak* is a maximal sequence of breaching buckets with no auto-close
    gap between neighbours.  An incident can only open on a firing bucket and
    can only close where a streak ends, so each streak holds at most one
    incident, opened at its first firing bucket.
    """
    ac = F.lit(auto_close) if auto_close is None or isinstance(auto_close, (int, float)) else auto_close
    ac = ac.cast("long")
    order = Window.partitionBy(*keys).orderBy("window_start")
    prev_end = F.lag("window_end").over(order)
    prev_breach = F.lag(breach).over(order)
    s = series.select(*keys, "window_start", "window_end", breach, fire,
                      prev_end.alias("_prev_end"), prev_breach.alias("_prev_breach"),
                      F.lead("window_start").over(order).alias("_next_start"),
                      F.lead("window_end").over(order).alias("_next_end"),
                      ac.alias("_ac"))
    gap = F.col("_prev_end").isNotNull() & F.col("_ac").isNotNull() & (
        F.col("window_start") >= plus_seconds("_prev_end", F.col("_ac")))
    starts = F.col(breach) & (F.col("_prev_breach").isNull() | ~F.col("_prev_breach") | gap)
    s = s.withColumn("_streak", F.sum(starts.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = (s.where(F.col(breach))
               .groupBy(*keys, "_streak")
               .agg(F.min(F.when(F.col(fire), F.col("window_end"))).alias("opened_at"),
                    F.max("window_end").alias("_last_end"),
                    F.max_by(F.struct("_next_start", "_next_end"), "window_start").alias("_next"),
                    F.first("_ac").alias("_ac"))
               .where(F.col("opened_at").isNotNull()))
    auto_at = plus_seconds("_last_end", F.col("_ac"))
    recovered = F.col("_next._next_start").isNotNull() & (
        F.col("_ac").isNull() | (F.col("_next._next_start") < auto_at))
    closed = F.when(recovered, F.col("_next._next_end")).when(F.col("_ac").isNotNull(), auto_at)
    status = F.when(recovered, F.lit("recovered")).when(F.col("_ac").isNotNull(), F.lit("auto_closed"))
    as_of_ts = F.lit(as_of).cast("timestamp")
    still_open = closed.isNull() | (closed > as_of_ts)
    return streaks.select(
        *keys, "opened_at",
        F.when(~still_open, closed).alias("closed_at"),
        F.when(still_open, F.lit("open")).otherwise(status).alias("status"))


def error_rate_incidents(buckets: DataFrame, keys: list[str], as_of, threshold: float = ALERT_THRESHOLD,
                         duration_seconds: int = ALERT_DURATION_SECONDS,
                         auto_close: int | None = ALERT_AUTO_CLOSE_SECONDS,
                         width: int = WINDOW_SECONDS) -> DataFrame:
    """Incidents of the error-rate alert over error_rate buckets."""
    flagged = breach_runs(buckets, keys, F.col("error_rate") > threshold, duration_seconds, width)
    return incidents(flagged, keys, as_of, auto_close)
