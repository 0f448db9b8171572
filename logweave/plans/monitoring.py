"""Monitoring jobs: entry series, error rates, sustained breaches and incidents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logweave.config import (
    ALERT_DURATION_SECONDS, ALERT_THRESHOLD, WINDOW_SECONDS, checkpoint_root, prepare_session, run_dir,
)
from logweave.functions.severity import ERROR_RANK, severity_rank
from logweave.functions.text import error_pattern
from logweave.functions.time import epoch_minute, plus_seconds, seconds_between
from logweave.operators import alerts, metrics
from logweave.sources.tables import read_table

AS_OF = "2024-04-01T00:00:00Z"


def _history(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "central_logs")


def entries_over_time(spark: SparkSession, root: str, resource_type: str = "gcs_bucket",
                      seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per-project entry counts per minute for one resource type (the dashboard chart)."""
    rows = _history(spark, root).where(F.col("resource_type") == resource_type)
    return metrics.entry_counts(rows, ["project_id"], seconds)


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Errors, total and error rate per project and minute."""
    return metrics.error_rate(_history(spark, root), ["project_id"])


def sustained_breach(spark: SparkSession, root: str, threshold: float = ALERT_THRESHOLD,
                     duration_seconds: int = ALERT_DURATION_SECONDS) -> DataFrame:
    """Minutes ending five consecutive minutes of a project's error rate above 10%."""
    buckets = metrics.error_rate(_history(spark, root), ["project_id"])
    fired = alerts.sustained_breach(buckets, ["project_id"], "error_rate", threshold, duration_seconds)
    return fired.select("project_id", "window_start", "window_end", "error_rate", "run_start")


def _write_incidents(spark: SparkSession, incidents: DataFrame, job: str) -> DataFrame:
    path = os.path.join(run_dir(spark, job), "incidents")
    incidents.write.parquet(path)
    return spark.read.parquet(path)


def project_incidents(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Error-rate incidents per project (not written)."""
    buckets = metrics.error_rate(_history(spark, root), ["project_id"])
    return alerts.error_rate_incidents(buckets, ["project_id"], as_of)


def alert_incidents(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Error-rate incidents per project, written to an incidents table and read back."""
    return _write_incidents(spark, project_incidents(spark, root, as_of), "alert_incidents")


def incident_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per project: incidents, how they ended and how long closed ones lasted."""
    inc = project_incidents(spark, root, as_of)
    duration = seconds_between("closed_at", "opened_at")
    return (inc.groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(F.col("status") == "recovered").alias("recovered"),
                 F.count_if(F.col("status") == "auto_closed").alias("auto_closed"),
                 F.count_if(F.col("status") == "open").alias("still_open"),
                 F.avg(F.when(F.col("closed_at").isNotNull(), duration)).alias("mean_seconds_open"),
                 F.max("opened_at").alias("last_opened_at")))


def incident_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """For each error-rate incident: what was logged during it, how bad it got and which failure dominated."""
    return describe_incidents(_history(spark, root), as_of)


def describe_incidents(records: DataFrame, as_of: str = AS_OF, width: int = WINDOW_SECONDS) -> DataFrame:
    """Incidents with the entries, errors, traces, worst minute and most frequent error pattern they cover.

    An incident covers whole minutes, from the start of the run that opened it until it closed (or ``as_of``).
    Records are joined on project and minute, so no task gets all records of a busy project.
    """
    checkpoint_root(records.sparkSession)
    buckets = metrics.error_rate(records, ["project_id"], width).checkpoint()
    runs = alerts.breach_runs(buckets, ["project_id"], F.col("error_rate") > ALERT_THRESHOLD, ALERT_DURATION_SECONDS, width)
    openings = runs.where("fire").select(F.col("project_id").alias("_project"), F.col("window_end").alias("_end"),
                                         F.col("run_start").alias("started_at"))
    found = alerts.incidents(runs, ["project_id"], as_of)
    found = (found.join(openings, found["project_id"].eqNullSafe(openings["_project"]) & (F.col("opened_at") == F.col("_end")))
             .select("project_id", "opened_at", "closed_at", "status", "started_at").checkpoint())
    until = F.coalesce("closed_at", F.lit(as_of).cast("timestamp"))
    spans = found.select(F.col("project_id").alias("_project"), "opened_at", "started_at", until.alias("_until"))
    minutes = (buckets.join(spans, buckets["project_id"].eqNullSafe(spans["_project"])
                            & (F.col("window_start") >= F.col("started_at")) & (F.col("window_start") < F.col("_until")))
               .select("_project", "opened_at", F.col("window_start").alias("_minute"), "error_rate", "errors", "total"))
    keys = ["_project", "opened_at"]
    sizes = minutes.groupBy(*keys).agg(F.sum("total").alias("entries"), F.sum("errors").alias("errors"),
                                       F.max("error_rate").alias("peak_error_rate"))
    errors = (records.where(severity_rank("severity") >= ERROR_RANK)
              .select("project_id", epoch_minute("timestamp", width).alias("_at"), "trace_id", "message"))
    covered = errors.join(minutes.select(*keys, "_minute"), errors["project_id"].eqNullSafe(F.col("_project"))
                          & (F.col("_at") == F.col("_minute")))
    traces = covered.select(*keys, "trace_id").distinct().groupBy(*keys).agg(F.count("trace_id").alias("error_traces"))
    patterns = (covered.where("message <> ''").groupBy(*keys, error_pattern("message").alias("pattern"))
                .agg(F.count(F.lit(1)).alias("occurrences")))
    # The least of (-occurrences, pattern) is the most frequent pattern, ties going to the least text.
    top = (patterns.groupBy(*keys).agg(F.min(F.struct((-F.col("occurrences")).alias("n"), "pattern")).alias("top")))
    out = found
    for part in (sizes, traces, top):
        part = part.withColumnsRenamed({"_project": "_p", "opened_at": "_o"})
        out = (out.join(part, out["project_id"].eqNullSafe(part["_p"]) & (out["opened_at"] == part["_o"]), "left")
               .drop("_p", "_o"))
    return out.select(
        "project_id", "opened_at", "closed_at", "status", "started_at", "entries", "errors",
        F.coalesce("error_traces", F.lit(0)).cast("long").alias("error_traces"), "peak_error_rate",
        F.col("top.pattern").alias("top_pattern"), F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_occurrences"))


def _condition_series(records: DataFrame, policies: DataFrame, width: int):
    """(per-minute totals, the breaching minutes of every enabled condition with value and whether it fires)."""
    checkpoint_root(records.sparkSession)
    enabled = policies.where(F.col("enabled"))
    conditions = (enabled.select("policy_id", "combiner", "auto_close_s",
                                 F.size("conditions").alias("n_conditions"),
                                 F.posexplode("conditions").alias("cond_idx", "c"))
                  .select("policy_id", "combiner", "auto_close_s", "n_conditions", "cond_idx", "c.*"))
    start = epoch_minute("timestamp", width)
    # Per project, minute and resource type, materialized once (reliable checkpoint):
    # every condition and the minute list read it, and it is far smaller than the records.
    by_type = (records.groupBy("project_id", start.alias("window_start"), "resource_type")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(severity_rank("severity") >= ERROR_RANK).alias("errors"))
               .checkpoint())
    all_types = (by_type.groupBy("project_id", "window_start")
                 .agg(F.sum("total").alias("total"), F.sum("errors").alias("errors")))
    typed = conditions.where(F.col("resource_type").isNotNull())
    untyped = conditions.where(F.col("resource_type").isNull()).drop("resource_type")
    cond_cols = ["policy_id", "combiner", "auto_close_s", "n_conditions", "cond_idx", "display_name", "metric",
                 "comparison", "threshold", "duration_s"]
    per_cond = (by_type.join(typed, "resource_type").select("project_id", "window_start", "total",
                                                                         "errors", *cond_cols)
                .unionByName(all_types.join(untyped, how="cross")
                             .select("project_id", "window_start", "total", "errors", *cond_cols)))
    value = F.when(F.col("metric") == "entry_count", F.col("total").cast("double")).otherwise(
        F.col("errors") / F.col("total"))
    breach = F.when(F.col("comparison") == "GT", value > F.col("threshold")).otherwise(value < F.col("threshold"))
    # Only breaching minutes go on; most minutes breach no condition.
    breaches = per_cond.withColumn("value", value).where(breach)
    # Run lengths per condition series: islands of adjacent breaching minutes.
    keys = ["policy_id", "cond_idx", "project_id"]
    series = Window.partitionBy(*keys).orderBy("window_start")
    c = breaches.withColumn("_m", F.floor(F.unix_seconds("window_start") / width))
    starts = F.lag("_m").over(series).isNull() | (F.col("_m") != F.lag("_m").over(series) + 1)
    c = c.withColumn("_island", F.sum(starts.cast("int")).over(series.rowsBetween(Window.unboundedPreceding, 0)))
    island = Window.partitionBy(*keys, "_island")
    need = F.greatest(F.ceil(F.col("duration_s") / width), F.lit(1))
    c = c.withColumn("_fire", F.col("_m") - F.min("_m").over(island) + 1 >= need)
    return all_types, c


def condition_breaches(records: DataFrame, policies: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Minutes in which a condition of an enabled policy breaches, per project, with its value
    and whether the condition fires there -- the evidence behind policy incidents."""
    _, c = _condition_series(records, policies, width)
    return (c.select("policy_id", F.col("cond_idx").cast("int").alias("condition_index"),
                    F.col("display_name").alias("condition"), "project_id", "window_start",
                    plus_seconds("window_start", width).alias("window_end"), "value",
                    F.col("_fire").alias("fires")))


def evaluate_policies(records: DataFrame, policies: DataFrame, as_of: str = AS_OF,
                      width: int = WINDOW_SECONDS) -> DataFrame:
    """Incidents of every enabled alert policy per (policy, project).

    Per condition, a bucket's value is computed over the minute's rows of the
    condition's resource type (all rows when it names none): the entry count
    or the error rate.  A condition fires at a bucket ending enough adjacent
    breaching minutes; the policy breaches (fires) where any ('OR') or all
    ('AND') of its conditions breach (fire).  Incidents then follow the
    project's minutes with any row, with the policy's own auto-close.
    """
    all_types, c = _condition_series(records, policies, width)
    per_minute = (c.groupBy("policy_id", "combiner", "auto_close_s", "n_conditions", "project_id", "window_start")
                  .agg(F.count("*").alias("_nb"), F.count_if("_fire").alias("_nf")))
    is_or = F.col("combiner") == "OR"
    per_minute = per_minute.select(
        "policy_id", "auto_close_s", "project_id", "window_start",
        F.when(is_or, F.col("_nb") > 0).otherwise(F.col("_nb") == F.col("n_conditions")).alias("breach"),
        F.when(is_or, F.col("_nf") > 0).otherwise(F.col("_nf") == F.col("n_conditions")).alias("fire"))
    per_minute = per_minute.checkpoint()
    # Only where a policy fires can it have an incident.  There, its series has every minute of the
    # project with any row.
    firing = per_minute.where("fire").select("policy_id", "auto_close_s", F.col("project_id").alias("_project")).distinct()
    minutes = (all_types.select("project_id", "window_start")
               .join(firing, F.col("project_id").eqNullSafe(F.col("_project"))).drop("_project"))
    # NULL project_id is a series of its own, so the keys are compared null-safe.
    keys = ["policy_id", "project_id", "window_start"]
    flags = per_minute.select(*(F.col(k).alias(f"_{k}") for k in keys), "breach", "fire")
    flagged = (minutes.join(flags, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
               .select(*keys, plus_seconds("window_start", width).alias("window_end"),
                       *(F.coalesce(c, F.lit(False)).alias(c) for c in ("breach", "fire")), "auto_close_s"))
    return alerts.incidents(flagged, ["policy_id", "project_id"], as_of, F.col("auto_close_s"))


def policy_incidents(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Incidents of every enabled declared alert policy, written and read back."""
    records = _history(spark, root)
    policies = read_table(spark, root, "alert_policies")
    return _write_incidents(spark, evaluate_policies(records, policies, as_of), "policy_incidents")


def volume_anomaly_detection(spark: SparkSession, root: str, threshold: float = 3.5,
                             accuracy: int = 10000) -> DataFrame:
    """Hours of unusual entry or error volume per project, from the stored records."""
    return hourly_volume_anomalies(_history(spark, root), threshold, accuracy)


def hourly_volume_anomalies(records: DataFrame, threshold: float = 3.5, accuracy: int = 10000,
                            steady_share: float = 0.9) -> DataFrame:
    """Hours whose entry or error volume is unusual for the project.

    The model is learned per project from its own hourly history: the median
    and the median absolute deviation (MAD) of hourly entries and hourly
    errors.  An hour scores ``0.6745 * |x - median| / MAD`` (the modified
    z-score) and is flagged above ``threshold``.  Medians are approximate
    percentiles, so the model's state per project is a bounded sketch.

    A silence gets a row with no entries for each of its hours, up to the last hour in which
    records came in (a record from a clock that runs ahead doesn't move it), if the project is steady apart from it: it logs in at least
    ``steady_share`` of its other hours, where any other silence counts as a day at
    most.  So neither a long outage nor several hide each other, while nights and
    weekends without entries are no outages.  Baselines are learned from active hours only.
    """
    checkpoint_root(records.sparkSession)
    came_in = F.least("timestamp", "ingestion_time") if "ingestion_time" in records.columns else F.col("timestamp")
    hourly = (records.groupBy("project_id", epoch_minute("timestamp", 3600).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.count_if(severity_rank("severity") >= ERROR_RANK).alias("errors"),
                   F.max(epoch_minute(came_in, 3600)).alias("came_in")).checkpoint())
    end = hourly.agg(F.max("came_in")).first()[0]
    hourly = hourly.drop("came_in")
    own = Window.partitionBy("project_id")
    gaps = hourly.select("project_id", "hour_start", F.lead("hour_start").over(own.orderBy("hour_start")).alias("next"))
    # The silence after a project's last entry has no end yet, and says nothing about the others.
    silent = F.least(F.coalesce(seconds_between("next", "hour_start") / 3600 - 1, F.lit(0)), F.lit(24))
    gaps = gaps.withColumn("silent", silent).withColumns({
        "active": F.count(F.lit(1)).over(own), "others": F.sum("silent").over(own) - F.col("silent")})
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.least(F.col("next") - hour, F.lit(end).cast("timestamp"))  # a silence may have no end yet
    outages = gaps.where((F.col("active") / (F.col("active") + F.col("others")) >= steady_share) & (last > F.col("hour_start")))
    every_hour = F.explode(F.sequence(F.col("hour_start") + hour, last, hour))
    quiet = outages.select("project_id", every_hour.alias("hour_start"), F.lit(0).alias("entries"), F.lit(0).alias("errors"))
    hourly = hourly.unionByName(quiet)
    active = F.col("entries") > 0
    # Baselines per project as window aggregates: a project's hourly rows are
    # bounded by the hours in the history, and NULL projects form their own series.
    project = Window.partitionBy("project_id")
    with_med = hourly.withColumns({
        "entries_median": F.percentile_approx(F.when(active, F.col("entries")), 0.5, accuracy).over(project),
        "errors_median": F.percentile_approx(F.when(active, F.col("errors")), 0.5, accuracy).over(project)})
    entries_off = F.when(active, F.abs(F.col("entries") - F.col("entries_median")))
    errors_off = F.when(active, F.abs(F.col("errors") - F.col("errors_median")))
    scored = with_med.withColumns({
        "entries_mad": F.percentile_approx(entries_off, 0.5, accuracy).over(project),
        "errors_mad": F.percentile_approx(errors_off, 0.5, accuracy).over(project),
        "entries_meanad": F.avg(entries_off).over(project),
        "errors_meanad": F.avg(errors_off).over(project)})

    def score(x, m, mad, meanad):
        # Modified z-score; when more than half the hours sit on the median (MAD 0)
        # the mean absolute deviation scaled by 1.2533 takes its place.  A volume that never
        # varied is given the spread of random arrivals, the square root of the volume.
        dev = F.abs(F.col(x) - F.col(m))
        return (F.when(F.col(mad) > 0, F.lit(0.6745) * dev / F.col(mad))
                .when(F.col(meanad) > 0, dev / (F.lit(1.253314) * F.col(meanad)))
                .otherwise(dev / F.sqrt(F.greatest(F.col(m), F.lit(1)))))

    out = scored.select(
        "project_id", "hour_start", "entries", "errors",
        F.col("entries_median").cast("double"), F.col("entries_mad").cast("double"),
        F.col("errors_median").cast("double"), F.col("errors_mad").cast("double"),
        score("entries", "entries_median", "entries_mad", "entries_meanad").alias("entries_score"),
        score("errors", "errors_median", "errors_mad", "errors_meanad").alias("errors_score"))
    flag = (F.col("entries_score") > threshold) | (F.col("errors_score") > threshold)
    return out.withColumn("is_anomaly", flag)


def policy_breach_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per enabled policy condition and project, the minutes that breach and whether they fire."""
    return condition_breaches(_history(spark, root), read_table(spark, root, "alert_policies"))
