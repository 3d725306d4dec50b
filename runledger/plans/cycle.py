"""Refresh-cycle jobs over a folder of tables.

Each public function takes ``(spark, base_dir)`` and returns the DataFrame of
one report: the cutoff, completion and error lists, pending / blocked /
unblocked jobs, the SharePoint throttle, the ready list and launch order,
the backlog size and the launch decision per job.

The cycle is evaluated as of ``AS_OF`` unless ``now`` is given. The cutoff
is resolved first (one tiny aggregate) and then used as a literal, so scans
of the run history can skip row groups by their time statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.operators import freshness as fr
from runledger.operators import cycles
from runledger.operators.graph import materialize
from runledger.session import run_dir
from runledger.sources.sinks import write_batch_output
from runledger.sources.tables import TableSet

AS_OF = "2026-03-31 00:00:00"
THROTTLE_LIMIT = 2


class Cycle:
    """The shared inputs of one cycle evaluation: tables, cutoff, per-job stats.

    The per-job statistics are one row per job, however long the history;
    they are checkpointed so the history is scanned once per evaluation.
    """

    def __init__(self, spark: SparkSession, base_dir: str, now=AS_OF,
                 executions: DataFrame | None = None):
        self.tables = TableSet(spark, base_dir)
        self.now = now
        self.cutoff_df = fr.current_cutoff(self.tables.control_requests, now)
        self.cutoff = fr.cutoff_instant(self.cutoff_df)
        self.executions = executions if executions is not None else self.tables.executions
        # One scan of the run history; the per-job result is written once and
        # every later view (completion, attempts, blocking) reads that copy.
        self.stats = materialize(fr.cycle_stats(self.executions, self.cutoff))

    def pending(self) -> DataFrame:
        return fr.pending_jobs(self.tables.refresh_jobs, self.stats)

    def unblocked_flagged(self) -> DataFrame:
        unblocked = fr.unblocked_jobs(self.pending(), self.tables.refresh_job_precedence,
                                      self.stats)
        return fr.flag_sharepoint(unblocked, self.tables.refresh_job_sources)

    def ready(self) -> DataFrame:
        return fr.ready_jobs(self.unblocked_flagged(), THROTTLE_LIMIT)


def _stats_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-job statistics for a report that reads them only once."""
    t = TableSet(spark, base_dir)
    return fr.cycle_stats(t.executions, fr.cutoff_instant(fr.current_cutoff(t.control_requests, AS_OF)))


def _pending_view(df: DataFrame) -> DataFrame:
    return df.select(*fr.PENDING_COLUMNS)


def current_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.current_cutoff(TableSet(spark, base_dir).control_requests, AS_OF)


def completed_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.completed_jobs(_stats_once(spark, base_dir))


def error_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.error_jobs(_stats_once(spark, base_dir))


def failed_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.failed_attempts(_stats_once(spark, base_dir))


def pending_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pending_view(Cycle(spark, base_dir).pending())


def blocked_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    cyc = Cycle(spark, base_dir)
    return _pending_view(
        fr.blocked_jobs(cyc.pending(), cyc.tables.refresh_job_precedence, cyc.stats))


def unblocked_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    cyc = Cycle(spark, base_dir)
    return _pending_view(
        fr.unblocked_jobs(cyc.pending(), cyc.tables.refresh_job_precedence, cyc.stats))


def sharepoint_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return fr.sharepoint_flags(t.refresh_jobs, t.refresh_job_sources)


def throttled_sharepoint_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = fr.throttled(Cycle(spark, base_dir).unblocked_flagged(), THROTTLE_LIMIT)
    return ranked.select("sp_rank", *fr.PENDING_COLUMNS)


def ready_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which jobs are ready to refresh now (the entry point of a refresh wave)."""
    return _pending_view(Cycle(spark, base_dir).ready())


def ordered_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.ordered_backlog(Cycle(spark, base_dir).ready())


def backlog_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.backlog_size(Cycle(spark, base_dir).pending())


def stale_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    cutoff = fr.cutoff_instant(fr.current_cutoff(t.control_requests, AS_OF))
    return fr.stale_jobs(t.refresh_jobs, t.jobs, cutoff, AS_OF)


def cycle_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cycles that a stored cutoff opened; the stored cutoff itself is written as a table."""
    t = TableSet(spark, base_dir)
    none = spark.createDataFrame([], "cutoff_utc timestamp_ntz")
    write_batch_output(fr.apply_cutoff_changes(none, t.control_requests), run_dir(spark, "cutoff"),
                       "cutoff_override", 0)
    return cycles.cycle_history(t.control_requests, t.executions)


def precedent_edit_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    cyc = Cycle(spark, base_dir)
    t = cyc.tables
    pending = fr.flag_sharepoint(cyc.pending(), t.refresh_job_sources)
    return cycles.precedent_edit_impact(t.control_requests, t.refresh_job_precedence, pending, cyc.stats,
                                        THROTTLE_LIMIT)
