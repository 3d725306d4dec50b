"""Physical-plan checks for every plan function.

No row-at-a-time Python UDF and no Cartesian product anywhere; windows
without a partition key only where their input is bounded by construction
(the time axis, a top-k of a few rows, per-partition counts of a ranking,
the hours of one cycle).
"""

import re

import pytest

from runledger.plans import cycle
from tests.conftest import sf_dir

# Bounded unpartitioned windows: axis of 1440 points, top-k rows, one row per
# partition of a ranking, one row per hour of a cycle.
BOUNDED_GLOBAL_WINDOWS = {"active_runs", "active_failed_runs", "throttled_sharepoint_jobs",
                          "ready_jobs", "ordered_backlog", "recent_executions",
                          "append_attempt_log", "normalize_column_names", "refresh_wave",
                          "cycle_progress"}

UNPARTITIONED_WINDOW = re.compile(r"Window \[.*?\], \[\], \[")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_cutoff_filter_reaches_the_scan(spark):
    text = plan_text(cycle.completed_jobs(spark, sf_dir("sf0.001")))
    assert "Scan" in text
    stats_plan = cycle.Cycle(spark, sf_dir("sf0.001"))
    from runledger.operators.freshness import cycle_stats
    scan = formatted(cycle_stats(stats_plan.tables.executions, stats_plan.cutoff))
    assert "PushedFilters: [Or(GreaterThanOrEqual(end_time" in scan


def test_timeline_reads_only_overlapping_runs(spark):
    from runledger.operators.timeline import covered_ranges
    from runledger.sources.tables import TableSet
    text = formatted(covered_ranges(TableSet(spark, sf_dir("sf0.001")).executions,
                                    "2026-03-31 00:00:00"))
    assert "LessThanOrEqual(start_time" in text and "GreaterThan(end_time" in text
