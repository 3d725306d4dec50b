"""Cycle freshness: which jobs are complete, pending, blocked, ready or stale.

A refresh cycle is all time since a cutoff instant. A job is complete when a
run with result ``OK`` ended at or after the cutoff; a later failure does not
undo that, and the other success word (``Success``) never completes a job.
Failed attempts count runs that *started* at or after the cutoff, so a
failure spanning the cutoff is an error of the cycle but not an attempt.

Every per-job figure comes out of one aggregation over the run history
(``cycle_stats``); the later operators reuse that single result, so the
history is scanned and shuffled once per plan. Names compare ignoring case
through the ``_k`` key column; output keeps the original spelling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key
from runledger.functions.ranking import global_rank, rank_small
from runledger.functions.timecols import micros_between, previous_day_at, ts_lit

PENDING_COLUMNS = ["job_name", "workspace_id", "workspace_name", "object_type", "object_id",
                   "object_name", "priority", "attempt_count"]



def launch_order() -> list:
    """Fewest failed attempts, then priority (1 first), then name ignoring case."""
    return [F.col("attempt_count").asc(), F.col("priority").asc(), F.col("_k").asc(),
            F.col("job_name").asc()]

SHAREPOINT_PREFIX = "SharePoint"


def _keyed(df: DataFrame, name_col: str = "job_name") -> DataFrame:
    return df.withColumn("_k", key(name_col))


# ---- cutoff ---------------------------------------------------------------

def current_cutoff(requests: DataFrame, now, default_hour: int = 22) -> DataFrame:
    """The start of the current cycle as exactly one row ``(cutoff_utc, is_override)``.

    ``set_cutoff`` requests (with a cutoff) and ``clear_cutoff`` requests are
    applied in ``seq`` order to an empty override; the last one decides. With
    no override the cutoff is ``default_hour``:00 UTC on the day before ``now``.
    A global aggregate always yields one row, even over no requests.
    """
    changes = requests.where(
        ((F.col("action") == "set_cutoff") & F.col("cutoff_utc").isNotNull())
        | (F.col("action") == "clear_cutoff"))
    last = changes.agg(
        F.max_by(F.struct("action", "cutoff_utc"), F.col("seq")).alias("last"))
    override = F.when(F.col("last.action") == "set_cutoff", F.col("last.cutoff_utc"))
    return last.select(
        F.coalesce(override, previous_day_at(now, default_hour)).alias("cutoff_utc"),
        override.isNotNull().alias("is_override"))


def apply_cutoff_changes(overrides: DataFrame, changes: DataFrame) -> DataFrame:
    """The override table after ``set_cutoff``/``clear_cutoff`` requests in ``seq``
    order: zero or one row. With no change the current override stays."""
    relevant = changes.where(
        ((F.col("action") == "set_cutoff") & F.col("cutoff_utc").isNotNull())
        | (F.col("action") == "clear_cutoff"))
    last = relevant.agg(F.max_by(F.struct("action", "cutoff_utc"), F.col("seq")).alias("last"))
    changed = last.where(F.col("last.action") == "set_cutoff").select(
        F.col("last.cutoff_utc").alias("cutoff_utc"))
    untouched = overrides.select("cutoff_utc").where(
        last.select(F.col("last").isNull()).scalar())
    return untouched.unionByName(changed)


def cutoff_instant(cutoff: DataFrame) -> dt.datetime:
    """The single cutoff value, so later filters compare with a literal.

    A literal lets Parquet skip row groups by ``end_time``/``start_time``
    statistics; the one-row aggregate above is all that reaches the driver.
    """
    return cutoff.first()["cutoff_utc"]


# ---- per-job cycle statistics ------------------------------------------------

def cycle_stats(executions: DataFrame, cutoff) -> DataFrame:
    """One row per job key with everything the cycle views need.

    Columns: ``_k``; ``ok_name``, ``last_success_end_time``, ``successes``
    (result OK ignoring case, end >= cutoff); ``error_name``,
    ``last_error_end_time``, ``errors`` (result Error, end >= cutoff);
    ``attempt_name``, ``started``, ``failed_attempts`` (start >= cutoff).
    Rows relevant to none of these are filtered before the shuffle, and the
    aggregation is partial per map task, so a job holding a large share of
    the history does not overload one reducer.
    """
    c = ts_lit(cutoff)
    ended = F.col("end_time") >= c
    started = F.col("start_time") >= c
    ok = ended & equals_ci("result", "ok")
    err = ended & equals_ci("result", "error")
    runs = executions.where(ended | started).select(
        key("job_name").alias("_k"), "job_name", "end_time",
        ok.alias("_ok"), err.alias("_err"), F.coalesce(started, F.lit(False)).alias("_st"),
        equals_ci("result", "error").alias("_is_err"))
    return runs.groupBy("_k").agg(
        F.min(F.when(F.col("_ok"), F.col("job_name"))).alias("ok_name"),
        F.max(F.when(F.col("_ok"), F.col("end_time"))).alias("last_success_end_time"),
        F.count_if(F.col("_ok")).alias("successes"),
        F.min(F.when(F.col("_err"), F.col("job_name"))).alias("error_name"),
        F.max(F.when(F.col("_err"), F.col("end_time"))).alias("last_error_end_time"),
        F.count_if(F.col("_err")).alias("errors"),
        F.min(F.when(F.col("_st"), F.col("job_name"))).alias("attempt_name"),
        F.count_if(F.col("_st")).alias("started"),
        F.count_if(F.col("_st") & F.col("_is_err")).alias("failed_attempts"))


def completed_jobs(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("successes") > 0).select(
        F.col("ok_name").alias("job_name"), "last_success_end_time",
        F.col("successes").alias("successful_executions_since_cutoff"))


def error_jobs(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("errors") > 0).select(
        F.col("error_name").alias("job_name"), "last_error_end_time",
        F.col("errors").alias("failed_executions_since_cutoff"))


def failed_attempts(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("started") > 0).select(
        F.col("attempt_name").alias("job_name"), "failed_attempts")


def _completed_keys(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("successes") > 0).select("_k")


# ---- pending, blocked, unblocked -------------------------------------------

def pending_jobs(defs: DataFrame, stats: DataFrame, max_attempts: int | None = None,
                 include_deleted: bool = True) -> DataFrame:
    """Definitions with no completion this cycle, with ``attempt_count``.

    Soft-deleted and running jobs stay pending. ``max_attempts`` optionally
    drops jobs that failed that many times; by default no cap applies.
    Returns the pending columns plus the key ``_k``.
    """
    d = _keyed(defs)
    if not include_deleted:
        d = d.where(F.col("deleted").isNull())
    s = stats.select("_k", "successes", "failed_attempts")
    pending = (d.join(s, "_k", "left")
               .where(F.coalesce(F.col("successes"), F.lit(0)) == 0)
               .withColumn("attempt_count", F.coalesce(F.col("failed_attempts"), F.lit(0))))
    if max_attempts is not None:
        pending = pending.where(F.col("attempt_count") < max_attempts)
    return pending.select("_k", *PENDING_COLUMNS)


def blocking_edges(edges: DataFrame, stats: DataFrame) -> DataFrame:
    """Edges whose precedent has not completed (unknown precedents block)."""
    e = edges.select(key("job_name").alias("_k"), key("precedent_job_name").alias("_pk"))
    done = _completed_keys(stats).withColumnRenamed("_k", "_pk")
    return e.join(done, "_pk", "left_anti").select("_k")


def blocked_jobs(pending: DataFrame, edges: DataFrame, stats: DataFrame) -> DataFrame:
    return pending.join(blocking_edges(edges, stats), "_k", "left_semi")


def unblocked_jobs(pending: DataFrame, edges: DataFrame, stats: DataFrame) -> DataFrame:
    return pending.join(blocking_edges(edges, stats), "_k", "left_anti")


# ---- SharePoint throttle and the ready list ---------------------------------

def sharepoint_keys(sources: DataFrame, prefix: str = SHAREPOINT_PREFIX) -> DataFrame:
    """Distinct job keys with a datasource type starting with ``prefix`` (ignoring case)."""
    return (sources
            .where(F.lower(F.col("datasource_type")).startswith(prefix.lower()))
            .select(key("job_name").alias("_k")).distinct())


def flag_sharepoint(df: DataFrame, sources: DataFrame, prefix: str = SHAREPOINT_PREFIX,
                    flag: str = "is_sharepoint") -> DataFrame:
    """Add boolean ``flag`` without multiplying rows (keys are made distinct first)."""
    keyed = df if "_k" in df.columns else _keyed(df)
    marks = sharepoint_keys(sources, prefix).withColumn("_sp", F.lit(True))
    return (keyed.join(marks, "_k", "left")
            .withColumn(flag, F.coalesce(F.col("_sp"), F.lit(False))).drop("_sp"))


def sharepoint_flags(defs: DataFrame, sources: DataFrame,
                     prefix: str = SHAREPOINT_PREFIX) -> DataFrame:
    return flag_sharepoint(defs, sources, prefix).select("job_name", "is_sharepoint")


def throttled(flagged_unblocked: DataFrame, limit: int = 2) -> DataFrame:
    """The first ``limit`` flagged jobs by attempts, priority, name (global ranking)."""
    top = (flagged_unblocked.where(F.col("is_sharepoint"))
           .orderBy(*launch_order()).limit(limit))
    return rank_small(top, launch_order(), "sp_rank")


def ready_jobs(flagged_unblocked: DataFrame, limit: int = 2) -> DataFrame:
    """Unflagged unblocked jobs plus the throttled flagged ones; keeps ``_k``."""
    free = flagged_unblocked.where(~F.col("is_sharepoint")).select("_k", *PENDING_COLUMNS)
    admitted = throttled(flagged_unblocked, limit).select("_k", *PENDING_COLUMNS)
    return free.unionByName(admitted)


def ordered_backlog(ready: DataFrame) -> DataFrame:
    """Ready jobs numbered 1..n in launch order and returned in that order."""
    keyed = ready if "_k" in ready.columns else _keyed(ready)
    ranked = global_rank(keyed, launch_order(), "rank")
    return ranked.select("rank", *PENDING_COLUMNS).orderBy("rank")


def backlog_size(pending: DataFrame) -> DataFrame:
    """Exactly one row: the number of pending jobs and whether the cycle is complete."""
    return pending.agg(F.count(F.lit(1)).alias("pending_count")).select(
        "pending_count", (F.col("pending_count") == 0).alias("cycle_complete"))


# ---- launch decision ---------------------------------------------------------

def needs_refresh(result: Column, end_time: Column, cutoff, now,
                  backoff_hours: int = 1, has_state: Column | None = None) -> Column:
    """Whether a job should be launched, given its last reported run.

    In order: no state or ``NeverRun`` -> true; ``Ongoing`` -> false; ``OK``
    ending at or after the cutoff -> false; no end time -> false; otherwise
    true when the run ended before the cutoff or at least ``backoff_hours`` ago.
    """
    r = F.lower(result)
    c = ts_lit(cutoff)
    n = ts_lit(now)
    never = r == "neverrun"
    if has_state is not None:
        never = ~has_state | F.coalesce(never, F.lit(False))
    return (F.when(F.coalesce(never, F.lit(False)), F.lit(True))
            .when(F.coalesce(r == "ongoing", F.lit(False)), F.lit(False))
            .when(F.coalesce((r == "ok") & (end_time >= c), F.lit(False)), F.lit(False))
            .when(end_time.isNull(), F.lit(False))
            .otherwise((end_time < c)
                       | (micros_between(end_time, n) >= F.lit(backoff_hours * 3_600_000_000))))


def stale_jobs(defs: DataFrame, jobs: DataFrame, cutoff, now, backoff_hours: int = 1) -> DataFrame:
    """Per definition: last result and end time, and whether to launch a refresh."""
    state = (jobs.select(key("job_name").alias("_k"), "result", "end_time").distinct()
             .withColumn("_has", F.lit(True)))
    joined = _keyed(defs).join(state, "_k", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(
        "job_name", F.col("result").alias("last_result"), F.col("end_time").alias("last_end_time"),
        needs_refresh(F.col("result"), F.col("end_time"), cutoff, now, backoff_hours, has)
        .alias("needs_refresh"))


__all__ = [
    "current_cutoff", "cutoff_instant", "cycle_stats", "completed_jobs", "error_jobs",
    "failed_attempts", "pending_jobs", "blocking_edges", "blocked_jobs", "unblocked_jobs",
    "sharepoint_keys", "flag_sharepoint", "sharepoint_flags", "throttled", "ready_jobs",
    "ordered_backlog", "backlog_size", "needs_refresh", "stale_jobs",
]
