"""What the run history tells about failures, launches, inputs and load.

Rows that belong together in time (a failure and the next run, a run and the
data it read) are matched by running values over parts of time, so one job
may hold any share of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key
from runledger.functions.timecols import wall_micros
from runledger.functions.timeparts import latest_at, running_sum
from runledger.operators.graph import materialize, materialize_counted, upward_arcs

MINUTE = 60_000_000
#: A run may start this long before its launch is logged.
EARLY_START = MINUTE
#: How long after a launch its run may start: the time after which a cycle is given up.
LAUNCH_SPAN = 12 * 60 * MINUTE

GUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def succeeded() -> Column:
    return equals_ci("result", "ok") | equals_ci("result", "success")


def failed() -> Column:
    return equals_ci("result", "error") | equals_ci("result", "failed")


def plain_cycle_id() -> Column:
    """``execution_id`` without the double quotes that some writers put around it."""
    return F.regexp_replace("execution_id", r'(?s)\A"(.*)"\z', "$1")


# ---- repair -------------------------------------------------------------------------

def clean_run_history(executions: DataFrame) -> DataFrame:
    """One row per run (job name ignoring case, and start time), under its plain cycle id.

    The row that ended last stays, so a finished one beats an open one. Rows
    without a start belong to no known run: of equal ones, one stays.
    """
    rows = executions.withColumn("execution_id", plain_cycle_id())
    order = ["end_time", "created_at", "result", "error_message", "execution_id", "job_type", "object_type",
             "job_name", "start_time"]
    best = (rows.where("start_time IS NOT NULL").groupBy(key("job_name").alias("_k"), F.col("start_time").alias("_s"))
            .agg(F.max(F.struct(*order)).alias("row")).select("row.*"))
    return (best.select(*executions.columns)
            .unionByName(rows.where("start_time IS NULL").select(*executions.columns).distinct()))


# ---- failures -------------------------------------------------------------------------

def failure_cause() -> Column:
    """``error_message`` with ids and numbers as ``#`` and plain spacing; null if nothing is left."""
    text = F.regexp_replace("error_message", GUID, "#")
    text = F.regexp_replace(text, "[0-9]+", "#")
    return F.nullif(F.trim(F.regexp_replace(text, "[ \t\r\n]+", " ")), F.lit(""))


def failure_causes(executions: DataFrame) -> DataFrame:
    """Per cause: its failures, the jobs hit, and how often the job's next run succeeded.

    Runs that end at the same time are all next runs; one success among them is enough.
    """
    ok = succeeded()
    calls = executions.where(ok | failed()).select(
        key("job_name").alias("_k"), "end_time", ok.alias("ok"), F.when(~ok, failure_cause()).alias("cause"),
        (-wall_micros("end_time")).alias("at"))
    ended = calls.where("at IS NOT NULL").withColumn("call", F.struct("at", "ok"))
    matched = latest_at(ended, ["_k"], "at", "call", "next", strict=True)
    failures = (matched.where("NOT ok").select("_k", "end_time", "cause", F.col("next.ok").alias("recovered"))
                .unionByName(calls.where("at IS NULL AND NOT ok").select("_k", "end_time", "cause"),
                             allowMissingColumns=True))
    return failures.groupBy("cause").agg(
        F.count("*").alias("failed_runs"), F.countDistinct("_k").alias("jobs"),
        F.min("end_time").alias("first_seen"), F.max("end_time").alias("last_seen"),
        F.count("recovered").alias("retried_runs"), F.count_if("recovered").alias("recovered_runs"))


def job_outages(executions: DataFrame) -> DataFrame:
    """Each stretch of a job's failures up to its next success.

    The failures of one stretch share that success, so they are grouped by it.
    Of a failure and a success at the same time, the failure comes first.
    """
    ok = succeeded()
    calls = executions.where((ok | failed()) & F.col("end_time").isNotNull()).select(
        key("job_name").alias("job_name"), "start_time", "end_time", ok.alias("ok")).distinct()
    calls = calls.withColumn("at", -wall_micros("end_time"))
    calls = calls.withColumn("success", F.when(F.col("ok"), F.struct("at", "end_time")))
    stretches = latest_at(calls, ["job_name"], "at", "success", "next").where("NOT ok")
    return (stretches.groupBy("job_name", F.col("next.end_time").alias("recovered_at"))
            .agg(F.min("end_time").alias("failing_since"), F.max("end_time").alias("last_failure"),
                 F.count("*").alias("failed_runs"))
            .select("job_name", "failing_since", "last_failure", "failed_runs", "recovered_at"))


# ---- launches ---------------------------------------------------------------------------

def launch_outcomes(attempts: DataFrame, executions: DataFrame) -> DataFrame:
    """Per accepted launch, the first run that it led to, and whether that succeeded.

    A run belongs to the last launch of its job before it, if that is not too
    long ago, so no run belongs to two.
    """
    launches = attempts.where("phase = 'trigger_refresh_post' AND (http_status IS NULL OR http_status LIKE '2%')")
    begins = launches.select(key("job_name").alias("_k"), (wall_micros("logged_at") - EARLY_START).alias("at"),
                             "attempt_log_id")
    begins = begins.select("_k", "at", F.struct("at", "attempt_log_id").alias("launch"))
    runs = (executions.where(F.col("start_time").isNotNull() & ~equals_ci("result", "neverrun"))
            .groupBy(key("job_name").alias("_k"), "start_time").agg(F.max(succeeded()).alias("succeeded"))
            .select("_k", wall_micros("start_time").alias("at"), F.struct("start_time", "succeeded").alias("run")))
    owned = latest_at(begins.unionByName(runs, allowMissingColumns=True), ["_k"], "at", "launch", "owner")
    first = (owned.where(F.col("run").isNotNull() & (F.col("at") < F.col("owner.at") + LAUNCH_SPAN))
             .groupBy(F.col("owner.attempt_log_id").alias("attempt_log_id")).agg(F.min("run").alias("run")))
    return launches.join(first, "attempt_log_id", "left").select(
        "attempt_log_id", "job_name", "logged_at", F.col("run.start_time").alias("run_start"), "run.succeeded")


# ---- inputs and cycles --------------------------------------------------------------------

def run_inputs(executions: DataFrame, edges: DataFrame) -> DataFrame:
    """For every successful run and direct precedent, the precedent's last success before the run."""
    done = executions.where(succeeded()).select(key("job_name").alias("_k"), "start_time", "end_time")
    runs = done.where("start_time IS NOT NULL").select("_k", "start_time").distinct()
    asked = runs.join(upward_arcs(edges).withColumnRenamed("src", "_k"), "_k").select(
        "dst", wall_micros("start_time").alias("at"),
        F.struct(F.col("_k").alias("job_name"), "start_time").alias("run"))
    given = done.where("end_time IS NOT NULL").distinct().select(
        F.col("_k").alias("dst"), wall_micros("end_time").alias("at"),
        F.struct("end_time", "start_time").alias("input"))
    found = latest_at(asked.unionByName(given, allowMissingColumns=True), ["dst"], "at", "input", "last")
    return found.where("run IS NOT NULL").select(
        "run.job_name", "run.start_time", F.col("dst").alias("precedent_job_name"),
        F.col("last.start_time").alias("input_start_time"), F.col("last.end_time").alias("input_end_time"))


def cycle_critical_path(executions: DataFrame, edges: DataFrame) -> DataFrame:
    """For every job completed in a cycle, the precedent it waited for and the whole chain behind it.

    Chains are followed by doubling: each step joins the chain known so far
    with the chain of the job at its end, so long chains take few steps. A
    precedent ends before the job starts, so no chain is circular.
    """
    done = (executions.where(equals_ci("result", "ok") & (F.col("end_time") >= F.col("start_time")))
            .groupBy(plain_cycle_id().alias("execution_id"), key("job_name").alias("job_name"))
            .agg(F.min(F.struct("end_time", (-wall_micros("start_time")).alias("late"), "start_time")).alias("run"))
            .select("execution_id", "job_name", "run.start_time", "run.end_time"))
    done = materialize(done)
    before = done.select("execution_id", F.col("job_name").alias("dst"), F.col("end_time").alias("input_end"))
    held = (done.join(upward_arcs(edges).withColumnRenamed("src", "job_name"), "job_name")
            .join(before, ["execution_id", "dst"]).where("input_end < start_time")
            .groupBy("execution_id", "job_name")
            .agg(F.min(F.struct((-wall_micros("input_end")).alias("late"), "dst")).alias("h"))
            .select("execution_id", "job_name", F.col("h.dst").alias("held_by")))
    chains = done.join(held, ["execution_id", "job_name"], "left").select(
        "*", F.col("held_by").alias("end"), F.lit(1).alias("chain_length"), F.col("start_time").alias("chain_start"))
    chains, unfinished = materialize_counted(chains, F.count("end"))
    while unfinished:
        rest = chains.select("execution_id", F.col("job_name").alias("end"), F.col("end").alias("_end"),
                             F.col("chain_length").alias("_length"), F.col("chain_start").alias("_start"))
        longer = (chains.where("end IS NOT NULL").join(rest, ["execution_id", "end"])
                  .withColumns({"end": F.col("_end"), "chain_length": F.col("chain_length") + F.col("_length"),
                                "chain_start": F.col("_start")}).select(*chains.columns))
        chains, unfinished = materialize_counted(chains.where("end IS NULL").unionByName(longer), F.count("end"))
    return chains.drop("end")


# ---- load -----------------------------------------------------------------------------------

def datasource_peaks(sources: DataFrame, executions: DataFrame) -> DataFrame:
    """Per datasource the most runs that read it at one time, and when that was first so.

    Every start adds one and every end takes one away; the running sum of
    these steps is the number of runs in progress.
    """
    named = sources.where("datasource_connection IS NOT NULL").select(
        key("datasource_connection").alias("datasource_connection"), key("job_name").alias("_k")).distinct()
    runs = executions.where("end_time > start_time").select(key("job_name").alias("_k"), "start_time", "end_time")
    steps = F.array(F.struct(F.col("start_time").alias("time"), F.lit(1).alias("step")),
                    F.struct(F.col("end_time").alias("time"), F.lit(-1).alias("step")))
    by_job = (runs.distinct().select("_k", F.inline(steps)).groupBy("_k", "time")
              .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started")))
    by_source = (by_job.join(named, "_k").groupBy("datasource_connection", "time")
                 .agg(F.sum("step").alias("step"), F.sum("started").alias("started"))
                 .withColumn("at", wall_micros("time")))
    level = running_sum(by_source, ["datasource_connection"], "at", "step", "level")
    peaks = level.groupBy("datasource_connection").agg(
        F.sum("started").alias("runs"),
        F.max(F.struct("level", (-F.col("at")).alias("early"), "time")).alias("peak"))
    return named.select("datasource_connection").distinct().join(peaks, "datasource_connection", "left").select(
        "datasource_connection", F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("peak.level", F.lit(0)).alias("peak_runs"), F.col("peak.time").alias("peak_at"))
