"""Run-history reports: local-time views, enrichment, rankings and profiles.

Local times are wall-clock times in a named zone (daylight saving by the
zone's rules); stored values stay UTC. Durations counted in "boundaries
crossed" truncate both ends to the unit before subtracting, so 10:00:59 to
10:01:00 is one minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key
from runledger.functions.ranking import rank_small
from runledger.functions.timecols import (boundaries_crossed, floor_div, micros_between, to_local,
                                          ts_lit)
from runledger.operators.freshness import SHAREPOINT_PREFIX, sharepoint_keys

RUN_TZ = "Asia/Tokyo"


def _shift(now, hours: int) -> str:
    """``now`` (text or datetime) moved by whole hours, as text."""
    moment = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    return (moment + dt.timedelta(hours=hours)).isoformat(sep=" ")


STATE_TZ = "Europe/Warsaw"


def local_jobs(jobs: DataFrame, tz: str = STATE_TZ) -> DataFrame:
    """Latest state with start, end and creation times as wall-clock time in ``tz``."""
    return jobs.select(*[to_local(c, tz).alias(c) if c in ("start_time", "end_time", "created_at")
                         else F.col(c) for c in jobs.columns])


def local_definitions(defs: DataFrame, tz: str = STATE_TZ) -> DataFrame:
    """Definitions (deleted ones included) with the last edit time in ``tz``."""
    return defs.select(*[to_local(c, tz).alias(c) if c == "last_modified_on" else F.col(c)
                         for c in defs.columns])


def executions_enriched(executions: DataFrame, jobs: DataFrame, sources: DataFrame,
                        tz: str = RUN_TZ, prefix: str = SHAREPOINT_PREFIX) -> DataFrame:
    """Runs with local times, local start date and hour, the item type from the
    latest-state table, and a ``Sharepoint``/``Other`` datasource label.

    The item types and the labels form one table with a row per job key, so
    the runs are joined once: adaptive execution splits a job that has very
    many runs only where a single join reads the shuffle.
    """
    types = jobs.select(key("job_name").alias("_k"), F.col("object_type").alias("_type"),
                        F.lit(None).cast("boolean").alias("_sp"))
    sp = sharepoint_keys(sources, prefix).select(
        "_k", F.lit(None).cast("string").alias("_type"), F.lit(True).alias("_sp"))
    known = (types.unionByName(sp).groupBy("_k")
             .agg(F.min("_type").alias("_type"), F.max("_sp").alias("_sp")))
    runs = executions.withColumn("_k", key("job_name"))
    start_local = to_local("start_time", tz)
    return (runs.join(known, "_k", "left")
            .select("execution_id", "job_name", "result", "error_message", "job_type",
                    F.col("_type").alias("object_type"),
                    start_local.alias("start_local"),
                    to_local("end_time", tz).alias("end_local"),
                    to_local("created_at", tz).alias("created_local"),
                    F.to_date(start_local).alias("start_date"),
                    F.when(start_local.isNotNull(),
                           F.format_string("%02d:00:00", F.hour(start_local)))
                    .alias("start_hour"),
                    F.when(F.col("_sp"), F.lit("Sharepoint")).otherwise(F.lit("Other"))
                    .alias("datasource")))


def sharepoint_runs(executions: DataFrame, sources: DataFrame, prefix: str = SHAREPOINT_PREFIX
                    ) -> DataFrame:
    """The runs that ``executions_enriched`` labels ``Sharepoint``."""
    return (executions.withColumn("_k", key("job_name"))
            .join(sharepoint_keys(sources, prefix).select("_k"), "_k", "left_semi").drop("_k"))


def hourly_run_profile(enriched: DataFrame) -> DataFrame:
    """Runs, failures (Error or Failed) and open runs per local date, hour, type, source."""
    failed = equals_ci("result", "error") | equals_ci("result", "failed")
    return (enriched.where(F.col("start_local").isNotNull())
            .groupBy("start_date", "start_hour", "object_type", "datasource")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(failed).alias("failed_runs"),
                 F.count_if(F.col("end_local").isNull()).alias("open_runs")))


def facet_values(enriched: DataFrame, selections: dict | None = None,
                 facets: tuple = ("object_type", "job_name", "start_hour", "datasource")
                 ) -> DataFrame:
    """Distinct values each report filter can still take under the other filters.

    ``selections`` maps a facet to the values currently selected in it. A
    facet's own selection does not narrow its list (as in a slicer), only the
    other facets' selections do. One pass over the runs: every run emits one
    ``(facet, value)`` per facet it passes, then a single distinct.
    """
    selections = selections or {}

    def passes(facet: str):
        cond = F.lit(True)
        for other, values in selections.items():
            if other != facet and values is not None:
                cond = cond & F.col(other).isin(list(values))
        return cond

    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"),
                               passes(f).alias("ok")) for f in facets])
    return (enriched.select(F.inline(pairs)).where(F.col("ok"))
            .select("facet", "value").distinct())


def recent_executions(executions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently started runs with whole-second boundaries crossed.

    A top-``n`` sort (each task keeps its best ``n``), then ranks over those
    ``n`` rows only.
    """
    order = [F.col("start_time").desc_nulls_last(), F.col("job_name").asc(),
             F.col("execution_id").asc()]
    top = executions.orderBy(*order).limit(n)
    return rank_small(top, order, "rank").select(
        "rank", "execution_id", "job_name", "start_time", "end_time", "result",
        boundaries_crossed("second", "start_time", "end_time").alias("duration_seconds")
    ).orderBy("rank")


def job_summary(jobs: DataFrame) -> DataFrame:
    """Per latest-state row: last start, end, result, minutes crossed; newest first."""
    return (jobs.select(
        "job_name", F.col("start_time").alias("last_start_time"),
        F.col("end_time").alias("last_end_time"), F.col("result").alias("last_result"),
        boundaries_crossed("minute", "start_time", "end_time").alias("last_duration_minutes"),
        F.col("created_at").alias("updated_at"))
        .orderBy(F.col("last_start_time").desc_nulls_last(), F.col("job_name")))


def failed_executions(executions: DataFrame) -> DataFrame:
    """Runs logged as ``Failed`` (the pipeline vocabulary), newest first."""
    return (executions.where(equals_ci("result", "failed"))
            .select("execution_id", "job_name", "start_time", "end_time", "error_message")
            .orderBy(F.col("start_time").desc_nulls_last()))


def stuck_open_runs(executions: DataFrame, now, limit_hours: int = 12) -> DataFrame:
    """Open runs started at least ``limit_hours`` before ``now``, with whole hours open."""
    n = ts_lit(now)
    limit = ts_lit(_shift(now, -limit_hours))
    return (executions.where(F.col("end_time").isNull() & (F.col("start_time") <= limit))
            .select("execution_id", "job_name", "start_time", "result",
                    floor_div(micros_between(F.col("start_time"), n), 3_600_000_000)
                    .alias("open_hours")))


def duration_quantiles_approx(executions: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 95th percentile of run seconds per item type.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a dominant item type costs no more memory than any other.
    """
    seconds = micros_between("start_time", "end_time") / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.95], accuracy)
    return (executions.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                             & (F.col("end_time") >= F.col("start_time")))
            .groupBy("object_type")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("object_type", "runs", F.col("_q")[0].cast("double").alias("p50_seconds"),
                    F.col("_q")[1].cast("double").alias("p95_seconds")))


def daily_distinct_jobs_approx(executions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Runs per UTC start date with an approximate distinct job count (HyperLogLog++)."""
    return (executions.where(F.col("start_time").isNotNull())
            .groupBy(F.to_date("start_time").alias("start_date"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.approx_count_distinct(key("job_name"), rsd).cast("double")
                 .alias("distinct_jobs")))


def attempt_log_summary(log: DataFrame) -> DataFrame:
    """Per UTC date, phase and HTTP status: attempts, distinct jobs, rows with an error."""
    return (log.groupBy(F.to_date("logged_at").alias("log_date"), "phase", "http_status")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct(key("job_name")).alias("jobs"),
                 F.count("error_message").alias("with_error")))
