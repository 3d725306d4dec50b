"""Ordered merges of change feeds into the run history and the latest state.

Each feed (run observations, pipeline lifecycle events, saved definitions)
is defined as rows applied one at a time in ``seq`` order. The merges here
reach the same table in one set-based pass: per key, ``min_by``/``max_by``
over ``seq`` pick the first and last call (one struct per column rule, so
a column cleared by a later call is not resurrected by ``coalesce``), and
one outer join applies them. Both aggregates combine partially on the map
side, so a key holding a large share of the feed is pre-reduced in every
task before the shuffle. The same function therefore gives the same result
for one batch or any split into ordered batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import key

EXECUTION_COLUMNS = ["execution_id", "job_name", "start_time", "end_time", "result",
                     "error_message", "created_at", "object_type", "job_type"]
JOB_COLUMNS = ["execution_id", "job_name", "start_time", "end_time", "result",
               "error_message", "created_at", "job_type", "object_type"]

_RUN_FIELDS = ["execution_id", "end_time", "result", "error_message", "job_type", "object_type"]


def _last_non_null(c: str):
    """Aggregate: the value of the latest (by ``seq``) row where ``c`` is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq")))


# ---- run observations -> run history ----------------------------------------

def observation_upsert_aggs() -> list:
    """Per run key: the first call (name, time) and the last call's run fields,
    each with the ``seq`` that chose it."""
    return [F.min_by(F.struct("job_name", "logged_at"), F.col("seq")).alias("first"),
            F.min("seq").alias("first_seq"),
            F.max_by(F.struct(*_RUN_FIELDS), F.col("seq")).alias("last"),
            F.max("seq").alias("last_seq")]


def named_runs(calls: DataFrame) -> DataFrame:
    """Calls that name their job and run; the history never holds others, so they are rejected."""
    return calls.where(F.col("job_name").isNotNull() & F.col("execution_id").isNotNull())


def keyed_observations(observations: DataFrame) -> DataFrame:
    """Accepted observations that have a run key (job name and start time)."""
    return named_runs(observations).where(F.col("start_time").isNotNull())


def observation_upserts(observations: DataFrame) -> DataFrame:
    """Per run key ``(_k, start_time)``: the first call (name, time) and the last
    call's run fields. Observations without a start never match any run and
    are not part of this table."""
    return (keyed_observations(observations)
            .groupBy(key("job_name").alias("_k"), "start_time")
            .agg(*observation_upsert_aggs()))


def collapse_observation_upserts(rows: DataFrame) -> DataFrame:
    """One row per run key from several partial upsert rows (e.g. accumulated
    state and a new micro-batch). First and last calls are chosen by ``seq``,
    not by arrival, so the result does not depend on how the feed was split
    or in which order its parts arrived."""
    return rows.groupBy("_k", "start_time").agg(*collapse_observation_aggs())


def collapse_observation_aggs() -> list:
    return [F.min_by("first", F.col("first_seq")).alias("first"), F.min("first_seq").alias("first_seq"),
            F.max_by("last", F.col("last_seq")).alias("last"), F.max("last_seq").alias("last_seq")]


def inserted_runs(calls: DataFrame) -> DataFrame:
    """The run that each row of upserts adds if the history has none with its key."""
    return calls.select(
        F.col("last.execution_id").alias("execution_id"), F.col("first.job_name").alias("job_name"),
        "start_time", F.col("last.end_time").alias("end_time"),
        F.col("last.result").alias("result"), F.col("last.error_message").alias("error_message"),
        F.col("first.logged_at").alias("created_at"),
        F.col("last.object_type").alias("object_type"), F.col("last.job_type").alias("job_type"))


def apply_observation_upserts(executions: DataFrame, upserts: DataFrame,
                              unkeyed: DataFrame | None = None) -> DataFrame:
    """Apply per-key upserts to the history; ``unkeyed`` observations are appended.

    The history is joined *to* the calls (one row per key), never shuffled
    against them in a full outer join: when a batch of calls is small next to
    the history, the planner broadcasts it (by its size estimate, or at run
    time) and the history streams through map-side. Keys seen only in the
    feed are found with a semi-join on the two key columns of the history.
    Runs without a start never match and stay as they are.
    """
    ex = executions.withColumn("_k", key("job_name"))
    calls = upserts.select("_k", "start_time", "first", "last")
    hit = calls.select("_k", "start_time", "last").withColumn("_hit", F.lit(True))
    updated = ex.join(hit, ["_k", "start_time"], "left").select(*[
        F.when(F.col("_hit"), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)
        if c in _RUN_FIELDS else F.col(c) for c in EXECUTION_COLUMNS])
    seen = (ex.select("_k", "start_time")
            .join(calls.select("_k", "start_time"), ["_k", "start_time"], "left_semi"))
    inserted = inserted_runs(calls.join(seen, ["_k", "start_time"], "left_anti"))
    out = updated.unionByName(inserted)
    if unkeyed is not None:
        out = out.unionByName(unkeyed_runs(unkeyed))
    return out


def unkeyed_runs(observations: DataFrame) -> DataFrame:
    """Accepted observations without start time: each inserts its own run."""
    return (named_runs(observations).where(F.col("start_time").isNull())
            .select(*[F.col("logged_at").alias(c) if c == "created_at" else F.col(c)
                      for c in EXECUTION_COLUMNS]))


def register_observations(executions: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into the history on (job ignoring case, start time).

    A match updates every existing row of the key (repeats included) with the
    last call's id, end, result, error and types; name, start and creation
    time stay. A new key inserts one row named and timestamped by its first
    call. Observations without a start always insert; those without a job
    name or run id are rejected.
    """
    return apply_observation_upserts(executions, observation_upserts(observations), observations)


# ---- run observations -> latest state -----------------------------------------

def status_upsert_aggs() -> list:
    """Per job: first call (spelling, time), last call's run fields, and the last
    non-null types, each with the ``seq`` that chose it."""
    return [F.min_by(F.struct("job_name", "logged_at"), F.col("seq")).alias("first"),
            F.min("seq").alias("first_seq"),
            F.max_by(F.struct("execution_id", "start_time", "end_time", "result",
                              "error_message"), F.col("seq")).alias("last"),
            F.max("seq").alias("last_seq"),
            _last_non_null("job_type").alias("_jt"),
            F.max(F.when(F.col("job_type").isNotNull(), F.col("seq"))).alias("_jt_seq"),
            _last_non_null("object_type").alias("_ot"),
            F.max(F.when(F.col("object_type").isNotNull(), F.col("seq"))).alias("_ot_seq")]


def status_upserts(observations: DataFrame) -> DataFrame:
    """Per job key: first call (spelling, time), last call's run fields, and the
    last non-null types."""
    named = observations.where(F.col("job_name").isNotNull())
    return named.groupBy(key("job_name").alias("_k")).agg(*status_upsert_aggs())


def collapse_status_upserts(rows: DataFrame) -> DataFrame:
    """One row per job from several partial rows, every part chosen by ``seq``."""
    return (rows.groupBy("_k")
            .agg(F.min_by("first", F.col("first_seq")).alias("first"),
                 F.min("first_seq").alias("first_seq"),
                 F.max_by("last", F.col("last_seq")).alias("last"),
                 F.max("last_seq").alias("last_seq"),
                 F.max_by("_jt", F.col("_jt_seq")).alias("_jt"), F.max("_jt_seq").alias("_jt_seq"),
                 F.max_by("_ot", F.col("_ot_seq")).alias("_ot"), F.max("_ot_seq").alias("_ot_seq")))


def apply_status_upserts(jobs: DataFrame, upserts: DataFrame) -> DataFrame:
    cur = jobs.distinct().withColumn("_k", key("job_name")).withColumn("_cur", F.lit(True))
    j = cur.join(upserts, "_k", "full_outer")
    seen = F.col("last").isNotNull()
    has = F.coalesce(F.col("_cur"), F.lit(False))

    def run_field(c):
        return F.when(seen, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)

    return j.select(
        run_field("execution_id"),
        F.when(has, F.col("job_name")).otherwise(F.col("first.job_name")).alias("job_name"),
        run_field("start_time"), run_field("end_time"), run_field("result"),
        run_field("error_message"),
        F.when(has, F.col("created_at")).otherwise(F.col("first.logged_at")).alias("created_at"),
        F.coalesce(F.col("_jt"), F.col("job_type")).alias("job_type"),
        F.coalesce(F.col("_ot"), F.col("object_type")).alias("object_type"))


def merge_job_status(jobs: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert observations into the latest state: the last call wins even when it
    reports an older run; types keep their last non-null value; a new job is
    created with its first call's spelling and time."""
    return apply_status_upserts(jobs, status_upserts(observations))


# ---- lifecycle events ------------------------------------------------------------

#: Runs of one id that are joined in one task.
ROWS_PER_PART = 1_000_000

LIFECYCLE_ACTIONS = ("start", "success", "failure")


def lifecycle_actions(events: DataFrame) -> DataFrame:
    """Events with a recognised action, compared ignoring case, as ``_act``."""
    return (events.withColumn("_act", F.lower("action"))
            .where(F.col("_act").isin(*LIFECYCLE_ACTIONS)))


def finish_summary_aggs() -> list:
    """Per pipeline run id: the last finish and the last failure (by ``seq``)."""
    return [F.max_by(F.struct("seq", "logged_at", "_act"), F.col("seq")).alias("lf"),
            F.max_by(F.struct("seq", "error_message"),
                     F.when(F.col("_act") == "failure", F.col("seq"))).alias("lfail")]


def finishes(events: DataFrame) -> DataFrame:
    """Success and failure events (actions compared ignoring case)."""
    return lifecycle_actions(events).where(F.col("_act") != "start")


def finish_summary(events: DataFrame) -> DataFrame:
    """Per pipeline run id: the last finish and the last failure (by ``seq``)."""
    return finishes(events).groupBy("execution_id").agg(*finish_summary_aggs())


def collapse_finish_summaries(rows: DataFrame) -> DataFrame:
    """One row per run id from several partial summaries; latest by ``seq`` wins."""
    return (rows.groupBy("execution_id")
            .agg(F.max_by("lf", F.col("lf.seq")).alias("lf"),
                 F.max_by("lfail", F.col("lfail.seq")).alias("lfail")))


def started_runs(events: DataFrame) -> DataFrame:
    """One new run per start event, remembering the event's ``seq``; a start
    without job name or run id is rejected."""
    return (named_runs(lifecycle_actions(events)).where(F.col("_act") == "start")
            .select("execution_id", "job_name", F.col("logged_at").alias("start_time"),
                    F.lit(None).cast("timestamp_ntz").alias("end_time"),
                    F.lit(None).cast("string").alias("result"),
                    F.lit(None).cast("string").alias("error_message"),
                    F.col("logged_at").alias("created_at"),
                    F.lit(None).cast("string").alias("object_type"),
                    F.lit(None).cast("string").alias("job_type"),
                    F.col("seq").alias("_ins")))


def _join_in_parts(rows: DataFrame, lookup: DataFrame, name: str, rows_per_part: int) -> DataFrame:
    """Left join of ``rows`` to ``lookup``, which has ``name`` once, with the rows of frequent values dealt in parts.

    The frequent values are counted first. There are at most as many as
    ``rows_per_part`` fits into the rows, so their list can be broadcast.
    """
    busy = (rows.groupBy(name).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_part)
            .select(name, F.ceil(F.col("_n") / rows_per_part).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (rows.join(F.broadcast(busy), name, "left")
             .withColumn("_part", F.pmod(F.hash("job_name", "start_time", "_ins"), parts)).drop("_parts"))
    copies = (lookup.join(F.broadcast(busy), name, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return dealt.join(copies, [name, "_part"], "left").drop("_part")


def close_runs(runs: DataFrame, finishes: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Apply finishes to runs: a finish closes every run with its id that existed
    before it (``_ins`` is the creating event's seq, null for older rows).

    Later finishes overwrite earlier ones, so only the last finish after a
    run's creation matters; a success leaves the error message alone, so the
    message is the last failure's after the creation, if any. One row per
    run id on the right side keeps the join from multiplying runs. Ids with
    more runs than ``rows_per_part`` are joined in parts.
    """
    j = _join_in_parts(runs, finishes, "execution_id", rows_per_part)
    since = F.coalesce(F.col("_ins"), F.lit(-1).cast("long"))
    closes = F.coalesce(F.col("lf.seq") > since, F.lit(False))
    fails = F.coalesce(F.col("lfail.seq") > since, F.lit(False))
    return j.select(
        "execution_id", "job_name", "start_time",
        F.when(closes, F.col("lf.logged_at")).otherwise(F.col("end_time")).alias("end_time"),
        F.when(closes, F.when(F.col("lf._act") == "success", F.lit("Success"))
               .otherwise(F.lit("Failed"))).otherwise(F.col("result")).alias("result"),
        F.when(fails, F.col("lfail.error_message")).otherwise(F.col("error_message"))
        .alias("error_message"),
        "created_at", "object_type", "job_type")


def lifecycle_logging(executions: DataFrame, events: DataFrame) -> DataFrame:
    """Run history after pipeline start/success/failure calls in ``seq`` order."""
    existing = executions.select(*EXECUTION_COLUMNS, F.lit(None).cast("long").alias("_ins"))
    runs = existing.unionByName(started_runs(events))
    return close_runs(runs, finish_summary(events))


def event_status_aggs() -> list:
    """Per job: first spelling, the last event, and the last start's time, each
    with the ``seq`` that chose it."""
    return [F.min_by("job_name", F.col("seq")).alias("first_name"),
            F.min("seq").alias("first_seq"),
            F.max_by(F.struct("seq", "execution_id", "logged_at", "_act", "error_message"),
                     F.col("seq")).alias("last"),
            F.max_by("logged_at", F.when(F.col("_act") == "start", F.col("seq")))
            .alias("last_start_at"),
            F.max(F.when(F.col("_act") == "start", F.col("seq"))).alias("last_start_seq")]


def named_lifecycle_actions(events: DataFrame) -> DataFrame:
    return lifecycle_actions(events).where(F.col("job_name").isNotNull())


def event_status(events: DataFrame) -> DataFrame:
    """Per job key: first spelling, the last event, and the last start's time."""
    return (named_lifecycle_actions(events).groupBy(key("job_name").alias("_k"))
            .agg(*event_status_aggs()))


def collapse_event_status(rows: DataFrame) -> DataFrame:
    """One row per job from several partial status rows, chosen by ``seq``."""
    return (rows.groupBy("_k")
            .agg(F.min_by("first_name", F.col("first_seq")).alias("first_name"),
                 F.min("first_seq").alias("first_seq"),
                 F.max_by("last", F.col("last.seq")).alias("last"),
                 F.max_by("last_start_at", F.col("last_start_seq")).alias("last_start_at"),
                 F.max("last_start_seq").alias("last_start_seq")))


def apply_event_status(jobs: DataFrame, status: DataFrame) -> DataFrame:
    cur = jobs.distinct().withColumn("_k", key("job_name")).withColumn("_cur", F.lit(True))
    j = cur.join(status, "_k", "full_outer")
    seen = F.col("last").isNotNull()
    has = F.coalesce(F.col("_cur"), F.lit(False))
    started = F.col("last._act") == "start"
    failed = F.col("last._act") == "failure"
    start_time = (F.when(started, F.col("last.logged_at"))
                  .when(F.col("last_start_seq").isNotNull(), F.col("last_start_at"))
                  .otherwise(F.col("start_time")))
    return j.select(
        F.when(seen, F.col("last.execution_id")).otherwise(F.col("execution_id"))
        .alias("execution_id"),
        F.when(has, F.col("job_name")).otherwise(F.col("first_name")).alias("job_name"),
        F.when(seen, start_time).otherwise(F.col("start_time")).alias("start_time"),
        F.when(seen, F.when(started, F.lit(None)).otherwise(F.col("last.logged_at")))
        .otherwise(F.col("end_time")).cast("timestamp_ntz").alias("end_time"),
        F.when(seen, F.when(started, F.lit(None))
               .when(failed, F.lit("Failed")).otherwise(F.lit("Success")))
        .otherwise(F.col("result")).alias("result"),
        F.when(seen, F.when(failed, F.col("last.error_message")))
        .otherwise(F.col("error_message")).alias("error_message"),
        F.when(seen, F.col("last.logged_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(has, F.col("job_type")).otherwise(F.lit("Pipeline")).alias("job_type"),
        F.when(has, F.col("object_type")).otherwise(F.lit("Pipeline")).alias("object_type"))


def job_status_from_events(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Latest state after pipeline events: a start opens (clears end, result and
    error); a finish closes and keeps the start; new jobs get type Pipeline."""
    return apply_event_status(jobs, event_status(events))
