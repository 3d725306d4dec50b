"""Refresh cycles over time, and what a planned edit would do to the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key
from runledger.functions.ranges import sums_inside
from runledger.functions.ranking import global_rank
from runledger.functions.timecols import wall_micros
from runledger.functions.timeparts import latest_at
from runledger.operators.freshness import blocking_edges, launch_order, throttled
from runledger.operators.graph import materialize, materialize_counted
from runledger.operators.requests import edited_lists

#: Microseconds in an hour.
HOUR = 3_600_000_000


# ---- all cycles ---------------------------------------------------------------------

def opened_cycles(requests: DataFrame) -> DataFrame:
    """``opened_seq``, ``cutoff_utc`` and ``ended_at`` of each cycle that a stored cutoff opened.

    The next request that sets or clears the cutoff ends it. It is found by
    rank, without a window over all requests.
    """
    changes = requests.where("(action = 'set_cutoff' AND cutoff_utc IS NOT NULL) OR action = 'clear_cutoff'")
    ranked = global_rank(changes.select("seq", "logged_at", "action", "cutoff_utc"), [F.col("seq").asc()], "_r")
    following = ranked.select((F.col("_r") - 1).alias("_r"), F.col("logged_at").alias("ended_at"))
    return (ranked.where("action = 'set_cutoff'").join(following, "_r", "left")
            .select(F.col("seq").alias("opened_seq"), "cutoff_utc", "ended_at"))


def cycle_history(requests: DataFrame, executions: DataFrame) -> DataFrame:
    """Per cycle the jobs that completed and the runs that failed in it.

    Cycles may overlap, and a run counts in each. The begins and ends of all
    cycles cut time into numbered places, and each run gets the place in which
    it ended. A job's successes in a cycle are one more than the steps from one
    success to the next inside it. So the completed jobs are the successes less
    the steps, and no cycle meets its runs one by one. Cycles without runs
    stay, with 0.
    """
    cycles, opened = materialize_counted(opened_cycles(requests))
    ok, failed = equals_ci("result", "ok"), equals_ci("result", "error")
    runs = executions.where(F.col("end_time").isNotNull() & (ok | failed)).select(
        key("job_name").alias("_k"), wall_micros("end_time").alias("at"), ok.alias("ok"))
    bounds = cycles.select("opened_seq", wall_micros("cutoff_utc").alias("begin"), wall_micros("ended_at").alias("stop"))
    cuts = bounds.select(F.explode(F.array("begin", "stop")).alias("at")).where("at IS NOT NULL").distinct()
    cuts = global_rank(cuts, [F.col("at").asc()], "cut").select("at", F.col("cut").cast("long").alias("cut"))
    placed = latest_at(runs.unionByName(cuts, allowMissingColumns=True), [], "at", "cut", "place", part=HOUR)

    by_job = (placed.where("ok IS NOT NULL AND place IS NOT NULL").groupBy("_k", "place")
              .agg(F.max("ok").alias("ok"), F.count_if(~F.col("ok")).alias("failed")))
    # A job has at most one row per place here.
    earlier = Window.partitionBy("_k").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.max(F.when(F.col("ok"), F.col("place"))).over(earlier)

    def span(kind: str, first: str, n: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(first).alias("first"), F.col("place").alias("last"), n.alias("n"))

    success = F.col("ok").cast("long")
    spans = (by_job.withColumn("previous", previous)
             .select(F.inline(F.array(span("completed", "place", success), span("completed", "previous", -success),
                                      span("failed", "place", F.col("failed")))))
             .where("first IS NOT NULL AND n != 0").groupBy("kind", "first", "last").agg(F.sum("n").alias("n")))

    after_all = 2 * opened + 1
    ranges = (bounds.join(cuts.select(F.col("at").alias("begin"), F.col("cut").alias("first")), "begin")
              .join(cuts.select(F.col("at").alias("stop"), F.col("cut").alias("end")), "stop", "left")
              .select(F.col("opened_seq").alias("id"), "first", F.coalesce("end", F.lit(after_all)).alias("end"),
                      F.explode(F.array(F.lit("completed"), F.lit("failed"))).alias("kind")))
    totals = sums_inside(materialize(spans), ranges, after_all)

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("total")))

    counts = totals.groupBy(F.col("id").alias("opened_seq")).agg(
        total("completed").alias("completed_jobs"), total("failed").alias("failed_runs"))
    return cycles.join(counts, "opened_seq", "left").select(
        "opened_seq", "cutoff_utc", "ended_at", F.coalesce("completed_jobs", F.lit(0)).alias("completed_jobs"),
        F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"))


# ---- what an edit of precedents would change -----------------------------------------------

def _place(row=None) -> Column:
    """A job's place in launch order, as a value that can be compared."""
    names = ["attempt_count", "priority", "_k", "job_name"]
    return F.struct(*[(F.col(name) if row is None else F.lit(row[name])).alias(name) for name in names])


def precedent_edit_impact(requests: DataFrame, edges: DataFrame, pending: DataFrame, stats: DataFrame,
                          limit: int) -> DataFrame:
    """Per edit request, the jobs that would become ready or stop being ready.

    ``pending`` is flagged with ``is_sharepoint``, ``stats`` are the cycle's
    figures per job, ``limit`` is how many SharePoint jobs may run at a time.
    Each request is judged alone, against the edges as given. It can only
    change whether its own job waits. If that job needs one of the limited
    places, one more job is affected: the last one that has a place, or the
    first one that has none.
    """
    blocked = materialize(blocking_edges(edges, stats).distinct())
    free_now = pending.join(blocked, "_k", "left_anti")
    # One row more than there are places.
    queue = throttled(free_now, limit + 1).orderBy(*launch_order()).collect()

    edits = edited_lists(edges, requests).where(
        F.col("new_list").isNotNull() & ~F.exists("new_list", lambda x: F.lower(x) == F.col("_k")))
    edits = materialize(edits.select("seq", F.col("job_name").alias("edited_job_name"), "_k", "new_list")
                        .join(pending.select("_k", "job_name", "attempt_count", "priority", "is_sharepoint"), "_k"))
    listed = edits.select("seq", F.explode("new_list").alias("name")).withColumn("_k", F.lower("name"))
    done = stats.where("successes > 0").select("_k")
    waits_after = listed.join(done, "_k", "left_anti").select("seq").distinct().withColumn("waits", F.lit(True))
    changed = (edits.join(waits_after, "seq", "left").join(blocked.withColumn("waited", F.lit(True)), "_k", "left")
               .withColumn("ready_after", F.col("waits").isNull())
               .where(F.col("ready_after") != F.col("waited").isNull()))
    has_place = _place() <= _place(queue[limit - 1]) if len(queue) >= limit else F.lit(True)
    changed = changed.where(~F.col("is_sharepoint") | has_place)
    found = changed.select("seq", "edited_job_name", "job_name", "ready_after")
    # The job at each side of the limit gives up its place or gets one.
    for at, gains in ((limit - 1, False), (limit, True)):
        if len(queue) > at:
            moved = changed.where(F.col("is_sharepoint") & (F.col("ready_after") != gains))
            found = found.unionByName(moved.select("seq", "edited_job_name", F.lit(queue[at]["job_name"])
                                                   .alias("job_name"), F.lit(gains).alias("ready_after")))
    return found
