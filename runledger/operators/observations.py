"""Landed run-history responses -> run observations and audit rows.

Every response yields one observation of its item's latest run. Semantic
models report ``startTime``/``endTime``/``serviceExceptionJson`` and their
first run is the latest; other items report ``startTimeUtc``/``endTimeUtc``/
``failureReason.message`` newest first, where cancelled runs (and, for
dataflows, runs other than refreshes) are skipped. On-demand responses hold
the single run that was launched. Statuses are mapped to the run-history
vocabulary and a response without a run records ``NeverRun`` at the request
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.ranking import global_rank
from runledger.operators.freshness import needs_refresh
from runledger.sources.payloads import is_json_object, parse

# Service statuses and the run-history results they map to.
STATUS_RESULTS = {"Completed": "OK", "Failed": "Error", "Cancelled": "Error",
                  "InProgress": "Ongoing", "NotStarted": "Ongoing", "Deduped": "Ongoing"}
# Item types and the job type their refresh runs under.
ITEM_JOB_TYPES = {"Dataflow": "Refresh", "DataPipeline": "Pipeline", "CopyJob": "Execute",
                  "SemanticModel": "DefaultJob", "Notebook": "RunNotebook"}

# What the log says of a launch that was not due.
SKIPPED_RESPONSE = '{"skipped":true}'
SKIPPED_REASON = '{"reason":"trigger condition was false"}'

OBSERVATION_COLUMNS = ["response_id", "execution_id", "job_name", "start_time", "end_time",
                       "result", "error_message", "job_type", "object_type", "is_valid"]


def _mapped(c: Column, mapping: dict, otherwise: Column) -> Column:
    out = None
    for src, dst in mapping.items():
        out = F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst))
    return out.otherwise(otherwise)


def normalize_status(status: Column) -> Column:
    return _mapped(status, STATUS_RESULTS, status)


def job_type_of(object_type: Column) -> Column:
    return _mapped(object_type, ITEM_JOB_TYPES, object_type)


def _instant(text: Column) -> Column:
    """ISO-8601 UTC text -> zone-less timestamp; unparseable text gives null."""
    return text.try_cast("timestamp_ntz")


def latest_runs(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """One observation per response; ``is_valid`` marks 2xx responses whose body
    is a JSON object (others carry no run)."""
    valid = (F.col("http_status").between(200, 299)) & is_json_object("body")
    runs = F.coalesce(F.col("_runs"), F.array().cast("array<" + schemas.HISTORY_RUN.simpleString()
                                                    + ">"))
    semantic = F.col("object_type") == "SemanticModel"
    unfiltered = F.coalesce(semantic | (F.col("call_kind") == "on_demand"), F.lit(False))
    dataflow = F.coalesce(F.col("object_type") == "Dataflow", F.lit(False))
    eligible = F.filter(runs, lambda r: F.coalesce(r["status"] != "Cancelled", F.lit(True))
                        & (~dataflow | F.coalesce(r["jobType"] == "Refresh", F.lit(False))))
    picked = F.when(unfiltered, F.get(runs, 0)).otherwise(F.get(eligible, 0))
    run = F.col("_run")
    sm = F.coalesce(semantic, F.lit(False))
    start = F.when(sm, run["startTime"]).otherwise(run["startTimeUtc"])
    end = F.when(sm, run["endTime"]).otherwise(run["endTimeUtc"])
    error = F.when(sm, run["serviceExceptionJson"]).otherwise(run["failureReason"]["message"])
    has_run = run.isNotNull()

    def field(on_run: Column, never: Column) -> Column:
        return F.when(~F.col("_valid"), F.lit(None)).when(has_run, on_run).otherwise(never)

    # Each step has its own column, so a body is parsed once.
    chosen = (responses.withColumn("_valid", F.coalesce(valid, F.lit(False)))
              .withColumn("_runs", parse("body", schemas.HISTORY_BODY)["value"])
              .withColumn("_run", picked))
    out = chosen.select(
        "response_id", F.col("pipeline_run_id").alias("execution_id"), "job_name",
        field(_instant(start), F.col("requested_at")).cast("timestamp_ntz").alias("start_time"),
        field(_instant(end), F.col("requested_at")).cast("timestamp_ntz").alias("end_time"),
        field(normalize_status(run["status"]), F.lit("NeverRun")).cast("string").alias("result"),
        field(error, F.lit(None)).cast("string").alias("error_message"),
        job_type_of(F.col("object_type")).alias("job_type"), "object_type",
        F.col("_valid").alias("is_valid"),
        *(["requested_at", "http_status", "body"] if keep_body else []))
    return out


def as_observations(runs: DataFrame) -> DataFrame:
    """Valid latest-run rows as a run-observation feed (``seq`` = response id,
    ``logged_at`` = request time)."""
    return runs.where(F.col("is_valid")).select(
        F.col("response_id").alias("seq"), F.col("requested_at").alias("logged_at"),
        "execution_id", "job_name", "start_time", "end_time", "result", "error_message",
        "job_type", "object_type")


def attempt_log_rows(runs: DataFrame, log: DataFrame, cutoff, backoff_hours: int = 1
                     ) -> DataFrame:
    """Audit rows for one batch of polls: a ``latest_refresh_get`` row per
    response and, for readable responses, the launch decision
    (``trigger_refresh_post`` or ``trigger_skipped``) judged at the request time.

    Ids continue densely from the log's current maximum in response order;
    the maximum is a scalar subquery, the numbering a distributed rank over the
    response ids alone, which the bodies join afterwards.
    """
    steps = F.when(F.col("is_valid"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    ranked = global_rank(runs.select("response_id", F.explode(steps).alias("_step")),
                         [F.col("response_id").asc(), F.col("_step").asc()], "_n")
    poll = runs.select(
        "response_id", F.lit(0).alias("_step"), F.col("requested_at").alias("logged_at"),
        F.col("execution_id").alias("pipeline_run_id"), "job_name",
        F.lit(None).cast("string").alias("workspace_id"),
        F.lit(None).cast("string").alias("object_id"), "object_type",
        F.lit("latest_refresh_get").alias("phase"), F.col("result").alias("item_status"),
        F.col("http_status").cast("string").alias("http_status"),
        F.col("body").alias("api_response_json"),
        F.get_json_object("body", "$.error.message").alias("error_message"))
    launch = needs_refresh(F.col("result"), F.col("end_time"), cutoff, F.col("requested_at"),
                           backoff_hours, F.lit(True))
    decision = runs.where(F.col("is_valid")).select(
        "response_id", F.lit(1).alias("_step"), F.col("requested_at").alias("logged_at"),
        F.col("execution_id").alias("pipeline_run_id"), "job_name",
        F.lit(None).cast("string").alias("workspace_id"),
        F.lit(None).cast("string").alias("object_id"), "object_type",
        F.when(launch, F.lit("trigger_refresh_post")).otherwise(F.lit("trigger_skipped"))
        .alias("phase"),
        F.col("result").alias("item_status"), F.lit(None).cast("string").alias("http_status"),
        F.when(~launch, F.lit(SKIPPED_RESPONSE)).alias("api_response_json"),
        F.when(~launch, F.lit(SKIPPED_REASON)).alias("error_message"))
    start = log.agg(F.coalesce(F.max("attempt_log_id"), F.lit(0)).alias("m")).select("m").scalar()
    return (poll.unionByName(decision).join(ranked, ["response_id", "_step"])
            .select((start + F.col("_n")).cast("long").alias("attempt_log_id"),
                    *[f.name for f in schemas.ATTEMPT_LOG.fields if f.name != "attempt_log_id"]))
