"""Change jobs: merge feeds and requests into the next tables.

The functions of ``(spark, base_dir)`` return the next version of the table
a feed changes. Jobs that must also persist their outputs (run history and
latest state from observations or pipeline events; saved definitions with
their rejects, edges and state tags; deletes and restores) write them under
one batch folder in the shared work area and return the written table, so
every output of a batch comes from the same accepted rows and a replay of
the batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.operators import merges as m
from runledger.operators import catalog as cat
from runledger.operators import replay
from runledger.operators import requests as rq
from runledger.operators import sync
from runledger.operators.graph import materialize, precedent_name_lists
from runledger.session import run_dir
from runledger.sources.sinks import read_back, write_batch_output
from runledger.sources.tables import TableSet
from runledger.streaming.merges import RunTables


# ---- run observations ---------------------------------------------------------

def observation_batch(spark: SparkSession, executions: DataFrame, jobs: DataFrame,
                      observations: DataFrame, out_root: str, batch_id) -> dict:
    """Merge one batch of observations into the run history and latest state under ``out_root``.

    ``executions`` and ``jobs`` are the tables before the first batch there.
    Only the start dates and jobs that the batch touches are written.
    """
    tables = RunTables(spark, out_root, executions, jobs)
    observations = materialize(observations)
    tables.add_observations(observations, batch_id)
    tables.add_status_calls(observations, batch_id)
    return {"executions": tables.current_executions(), "jobs": tables.current_jobs()}


def register_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    out = observation_batch(spark, t.executions, t.jobs, t.run_observations,
                            run_dir(spark, "observations"), 0)
    return out["executions"]


def merge_job_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return m.merge_job_status(t.jobs, t.run_observations)


# ---- pipeline lifecycle events ----------------------------------------------------

def lifecycle_batch(spark: SparkSession, executions: DataFrame, jobs: DataFrame,
                    events: DataFrame, out_root: str, batch_id) -> dict:
    """Merge one batch of pipeline events into the run history and latest state under
    ``out_root``; of the history, only the start dates of runs that it opens or closes are written."""
    tables = RunTables(spark, out_root, executions)
    tables.add_events(events, batch_id)
    jobs_path = write_batch_output(m.job_status_from_events(jobs, events),
                                   out_root, "jobs", batch_id)
    return {"executions": tables.current_executions(),
            "jobs": read_back(spark, jobs_path, schemas.JOBS)}


def lifecycle_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    out = lifecycle_batch(spark, t.executions, t.jobs, t.lifecycle_events,
                          run_dir(spark, "lifecycle"), 0)
    return out["executions"]


def job_status_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return m.job_status_from_events(t.jobs, t.lifecycle_events)


# ---- definition requests ------------------------------------------------------------

def definition_batch(spark: SparkSession, defs: DataFrame, edges: DataFrame, jobs: DataFrame,
                     requests: DataFrame, out_root: str, batch_id) -> dict:
    """Validate create-or-replace requests once and write every output from the
    same accepted rows: definitions, rejects, precedence edges, state tags."""
    accepted = materialize(rq.accepted_definition_requests(requests))
    paths = {
        "refresh_jobs": write_batch_output(rq.apply_definition_requests(defs, accepted),
                                           out_root, "refresh_jobs", batch_id),
        "rejects": write_batch_output(rq.definition_request_rejects(requests),
                                      out_root, "rejects", batch_id),
        "refresh_job_precedence": write_batch_output(rq.replace_precedents(edges, accepted),
                                                     out_root, "refresh_job_precedence",
                                                     batch_id),
        "jobs": write_batch_output(rq.tag_jobs(jobs, accepted), out_root, "jobs", batch_id),
    }
    return {name: read_back(spark, path) for name, path in paths.items()}


def apply_definition_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    out = definition_batch(spark, t.refresh_jobs, t.refresh_job_precedence, t.jobs,
                           t.control_requests, run_dir(spark, "definitions"), 0)
    return out["refresh_jobs"].select(*rq.DEFINITION_COLUMNS)


def definition_request_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.definition_request_rejects(TableSet(spark, base_dir).control_requests)


def parsed_precedents(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.parsed_precedents(TableSet(spark, base_dir).control_requests)


def replace_precedents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    accepted = rq.accepted_definition_requests(t.control_requests)
    return rq.replace_precedents(t.refresh_job_precedence, accepted)


def tag_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    accepted = rq.accepted_definition_requests(t.control_requests)
    return rq.tag_jobs(t.jobs, accepted)


def edit_precedents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return rq.edit_precedents(t.refresh_job_precedence, t.control_requests)


# ---- deletes and restores --------------------------------------------------------

def delete_restore_batch(spark: SparkSession, defs: DataFrame, requests: DataFrame,
                         out_root: str, batch_id) -> dict:
    """Decide every delete/restore once; write the rejects and the next definitions."""
    decisions = materialize(rq.delete_restore_decisions(defs, requests))
    rejects = decisions.where("reject_reason IS NOT NULL").select(
        "seq", "action", "job_name", "reject_reason")
    paths = {
        "rejects": write_batch_output(rejects, out_root, "rejects", batch_id),
        "refresh_jobs": write_batch_output(rq.apply_delete_restore(defs, decisions),
                                           out_root, "refresh_jobs", batch_id),
    }
    return {name: read_back(spark, path) for name, path in paths.items()}


def delete_restore_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    out = delete_restore_batch(spark, t.refresh_jobs, t.control_requests,
                               run_dir(spark, "delete-restore"), 0)
    return out["refresh_jobs"].select(*rq.DEFINITION_COLUMNS)


# ---- the whole request log -----------------------------------------------------------------

def replay_batch(spark: SparkSession, defs: DataFrame, edges: DataFrame, requests: DataFrame,
                 out_root: str, batch_id) -> dict:
    """Apply one batch of mixed requests; write the rejects, definitions and edges."""
    saves = materialize(rq.accepted_definition_requests(requests))
    found = replay.decide(defs, edges, requests, saves)
    found = found._replace(states=materialize(found.states), edits=materialize(found.edits))
    defs_path = write_batch_output(replay.resulting_definitions(defs, found), out_root, "refresh_jobs", batch_id)
    next_defs = read_back(spark, defs_path, schemas.REFRESH_JOBS)
    edges_path = write_batch_output(replay.resulting_edges(next_defs, edges, found),
                                    out_root, "refresh_job_precedence", batch_id)
    return {"refresh_jobs": next_defs,
            "refresh_job_precedence": read_back(spark, edges_path, schemas.EDGES),
            "rejects": read_back(spark, write_batch_output(found.rejects, out_root, "rejects", batch_id))}


def replay_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job configuration rebuilt from the complete request log, with each job's precedents."""
    t = TableSet(spark, base_dir)
    out = replay_batch(spark, t.refresh_jobs, t.refresh_job_precedence, t.control_requests,
                       run_dir(spark, "replay"), 0)
    lists = precedent_name_lists(out["refresh_jobs"], out["refresh_job_precedence"])
    return (out["refresh_jobs"].select(*rq.DEFINITION_COLUMNS)
            .join(lists.select("job_name", F.col("precedents_pipe").alias("precedents")), "job_name"))


# ---- renamed and moved items ---------------------------------------------------------------

def sync_batch(spark: SparkSession, defs: DataFrame, edges: DataFrame, catalog: DataFrame,
               out_root: str, batch_id) -> dict:
    """Bring definitions and edges in line with the catalog and write both.

    ``synced`` holds the definitions with ``previous_job_name`` and ``outcome``.
    """
    synced = materialize(sync.synced_definitions(defs, catalog))
    paths = {
        "refresh_jobs": write_batch_output(synced.select(*defs.columns), out_root, "refresh_jobs", batch_id),
        "refresh_job_precedence": write_batch_output(sync.synced_edges(edges, synced), out_root,
                                                     "refresh_job_precedence", batch_id),
    }
    return {name: read_back(spark, path) for name, path in paths.items()} | {"synced": synced}


def sync_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job configuration after items were renamed or moved, with each job's precedents."""
    t = TableSet(spark, base_dir)
    out = sync_batch(spark, t.refresh_jobs, t.refresh_job_precedence,
                     cat.build_catalog(cat.listing_rows(t.landed_payloads)), run_dir(spark, "sync"), 0)
    lists = precedent_name_lists(out["refresh_jobs"], out["refresh_job_precedence"])
    return (out["synced"].join(lists.select("job_name", F.col("precedents_pipe").alias("precedents")), "job_name")
            .select("previous_job_name", *rq.DEFINITION_COLUMNS, "precedents", "outcome"))


# ---- run-now -----------------------------------------------------------------------------------

def on_demand_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return rq.on_demand_requests(t.control_requests, t.refresh_jobs, t.udf_config)
