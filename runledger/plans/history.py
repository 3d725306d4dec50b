"""Run-history, timeline and report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.operators import history as h
from runledger.operators import reports as r
from runledger.operators import timeline as tl
from runledger.operators import waves
from runledger.plans.cycle import AS_OF
from runledger.session import run_dir
from runledger.sources.sinks import write_table
from runledger.sources.tables import TableSet

# What the run-history pages are saved with.
SAVED_SELECTION = {"datasource": ["Sharepoint"]}


def active_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.active_runs(TableSet(spark, base_dir).executions, AS_OF)


def active_failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.active_failed_runs(TableSet(spark, base_dir).executions, AS_OF)


def active_runs_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.active_runs_by_job(TableSet(spark, base_dir).executions, AS_OF)


def executions_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return h.executions_enriched(t.executions, t.jobs, t.refresh_job_sources)


def hourly_run_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.hourly_run_profile(executions_enriched(spark, base_dir))


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter lists of the run-history page as it is saved, with SharePoint runs selected."""
    return h.facet_values(executions_enriched(spark, base_dir), SAVED_SELECTION)


def timeline_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """SharePoint runs in progress per minute of the last day, in local time.

    The page's job and start-hour lists, under the same selection, are written
    beside it.
    """
    t = TableSet(spark, base_dir)
    lists = h.facet_values(executions_enriched(spark, base_dir), SAVED_SELECTION,
                           ("job_name", "start_hour", "datasource"))
    write_table(lists.where("facet != 'datasource'"), f"{run_dir(spark, 'timeline')}/lists")
    shown = h.sharepoint_runs(t.executions, t.refresh_job_sources)
    return tl.timeline_page(shown, AS_OF, h.RUN_TZ)


def refresh_wave_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many jobs each wave of each refresh cycle had ready, launched, refused and skipped."""
    t = TableSet(spark, base_dir)
    return waves.refresh_wave_history(t.wave_runs, t.refresh_attempt_log)


def jobs_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.local_jobs(TableSet(spark, base_dir).jobs)


def definitions_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.local_definitions(TableSet(spark, base_dir).refresh_jobs)


def recent_executions(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.recent_executions(TableSet(spark, base_dir).executions)


def job_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.job_summary(TableSet(spark, base_dir).jobs)


def failed_executions(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.failed_executions(TableSet(spark, base_dir).executions)


def stuck_open_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.stuck_open_runs(TableSet(spark, base_dir).executions, AS_OF)


def duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.duration_quantiles_approx(TableSet(spark, base_dir).executions)


def daily_distinct_jobs_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.daily_distinct_jobs_approx(TableSet(spark, base_dir).executions)


def attempt_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return h.attempt_log_summary(TableSet(spark, base_dir).refresh_attempt_log)


def definition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.definition_stats(TableSet(spark, base_dir).refresh_jobs)


def single_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.single_values(TableSet(spark, base_dir).refresh_jobs)


def pivot_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.pivot_config(TableSet(spark, base_dir).udf_config)
