"""What a job inherits from everything upstream of it.

A value is passed along the dependency edges until nothing changes. Each node
holds one value at any time, so the work follows the edges and not the number
of (job, upstream job) pairs, and cycles need no care. Every step is written
with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key
from runledger.functions.timecols import micros_between
from runledger.operators.graph import (downward_arcs, materialize, materialize_counted, spread_lowest,
                                       upward_arcs)


# ---- the age of a job's data ----------------------------------------------------

def last_successes(executions: DataFrame) -> DataFrame:
    """``_k`` and ``last_success`` of every job that ever succeeded."""
    return (executions.where(equals_ci("result", "ok") & F.col("end_time").isNotNull())
            .groupBy(key("job_name").alias("_k")).agg(F.max("end_time").alias("last_success")))


def data_freshness(defs: DataFrame, edges: DataFrame, executions: DataFrame) -> DataFrame:
    """Per definition its own last success and the oldest one among it and all names upstream.

    ``stalest_job`` is the name that sets ``data_as_of``. A name that never
    succeeded is older than any other and makes ``data_as_of`` null. Ties go
    to the smallest name.
    """
    arcs = materialize(downward_arcs(edges))
    names = (defs.select(key("job_name").alias("_k")).unionByName(arcs.select(F.col("src").alias("_k")))
             .unionByName(arcs.select(F.col("dst").alias("_k"))).distinct())
    own = materialize(names.join(last_successes(executions), "_k", "left"))
    age = F.struct(F.col("last_success").isNotNull().alias("succeeded"), "last_success", F.col("_k").alias("name"))
    oldest = spread_lowest(arcs, own.select(F.col("_k").alias("node"), age.alias("low")))
    return (defs.select("job_name", key("job_name").alias("_k")).join(own, "_k")
            .join(oldest.withColumnRenamed("node", "_k"), "_k")
            .select("job_name", "last_success", F.col("low.last_success").alias("data_as_of"),
                    F.col("low.name").alias("stalest_job")))


# ---- when pending jobs can finish ---------------------------------------------------

def usual_seconds(jobs: DataFrame, executions: DataFrame) -> DataFrame:
    """``jobs`` with their mean duration of successful runs in whole seconds.

    Jobs without one get the mean over all jobs' runs, or 0 if there are none.
    """
    micros = micros_between("start_time", "end_time")
    runs = (executions.where(equals_ci("result", "ok") & (F.col("end_time") >= F.col("start_time")))
            .groupBy(key("job_name").alias("_k")).agg(F.count("*").alias("n"), F.sum(micros).alias("total")))
    runs = materialize(runs)

    def rounded(total, n):
        # Quotient and rest of whole numbers, so that exact halves round up.
        size = n * F.lit(1_000_000)
        return F.floor((total - total % size) / size) + (2 * (total % size) >= size).cast("long")

    overall = runs.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        F.coalesce(rounded(F.col("total"), F.col("n")), F.lit(0)).alias("s"))
    return (jobs.join(runs, "_k", "left")
            .withColumn("usual_seconds", F.coalesce(rounded(F.col("total"), F.col("n")), overall.scalar()))
            .drop("n", "total"))


def completion_forecast(pending: DataFrame, edges: DataFrame, completed: DataFrame,
                        executions: DataFrame) -> DataFrame:
    """Per pending job, how long until it can finish, and the precedent that decides it.

    ``pending`` has ``_k`` and ``job_name``, ``completed`` the ``_k`` of jobs
    done in this cycle. Jobs are settled in dependency order: a job's time is
    known once all of its open precedents are settled. Jobs that never get
    there wait for a cycle or an undefined name and have no time.
    """
    open_arcs = materialize(upward_arcs(edges).join(completed.select(F.col("_k").alias("dst")), "dst", "left_anti")
                            .join(pending.select(F.col("_k").alias("src")), "src", "left_semi"))
    counts = open_arcs.groupBy(F.col("src").alias("_k")).agg(F.count("*").alias("open"))
    jobs = materialize(usual_seconds(pending.select("_k", "job_name"), executions))
    # The precedent that finishes last is the lowest of (-finish, name).
    nothing = F.lit(None).cast("struct<early: bigint, name: string>").alias("last")
    state, settled = materialize_counted(
        jobs.join(counts, "_k", "left").select("_k", "usual_seconds", F.coalesce("open", F.lit(0)).alias("open"),
                                               nothing), F.count_if(F.col("open") == 0))
    done = []
    while settled:
        finished = state.where("open = 0").select(
            "_k", F.coalesce(-F.col("last.early"), F.lit(0)).alias("wait_seconds"), F.col("last.name").alias("waits_for"),
            (F.coalesce(-F.col("last.early"), F.lit(0)) + F.col("usual_seconds")).alias("finish_seconds"))
        done.append(finished)
        news = (open_arcs.join(finished.select(F.col("_k").alias("dst"), "finish_seconds"), "dst")
                .groupBy(F.col("src").alias("_k"))
                .agg(F.count("*").alias("n"), F.min(F.struct((-F.col("finish_seconds")).alias("early"),
                                                             F.col("dst").alias("name"))).alias("new")))
        waiting = state.where("open > 0").join(news, "_k", "left")
        state, settled = materialize_counted(
            waiting.select("_k", "usual_seconds", (F.col("open") - F.coalesce("n", F.lit(0))).alias("open"),
                           F.least("last", "new").alias("last")), F.count_if(F.col("open") == 0))
    times = jobs.select("_k").limit(0).select("_k", *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("wait_seconds", "long"), ("waits_for", "string"), ("finish_seconds", "long"))])
    for part in done:
        times = times.unionByName(part)
    return jobs.join(times, "_k", "left").select(
        "job_name", F.col("usual_seconds").cast("long").alias("usual_seconds"), "wait_seconds", "finish_seconds",
        "waits_for")
