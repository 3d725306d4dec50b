"""Run-history analyses against their reference SQL, and one job that holds the whole history."""

import os

import pytest

from runledger.operators import run_analysis as ra
from runledger.plans import run_analysis, run_analysis_sql
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same, duck

CASES = {
    "clean_run_history": (run_analysis.clean_run_history, run_analysis_sql.CLEAN_RUN_HISTORY),
    "failure_causes": (run_analysis.failure_causes, run_analysis_sql.FAILURE_CAUSES),
    "job_outages": (run_analysis.job_outages, run_analysis_sql.JOB_OUTAGES),
    "launch_outcomes": (run_analysis.launch_outcomes, run_analysis_sql.LAUNCH_OUTCOMES),
    "run_inputs": (run_analysis.run_inputs, run_analysis_sql.RUN_INPUTS),
    "cycle_critical_path": (run_analysis.cycle_critical_path, run_analysis_sql.CYCLE_CRITICAL_PATH),
    "datasource_peaks": (run_analysis.datasource_peaks, run_analysis_sql.DATASOURCE_PEAKS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_reference_sql(spark, name, scale):
    base = os.path.join(DATA_ROOT, scale)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)


@pytest.fixture(scope="module")
def one_job(spark):
    """Made-up history: one job runs each hour for 100 days and fails except at every 50th run."""
    return spark.sql("""
        SELECT '"c"' AS execution_id, 'Only Job' AS job_name, at AS start_time, at + INTERVAL 5 MINUTES AS end_time,
               if(id % 50 = 49, 'OK', 'Error') AS result, concat('code ', id) AS error_message,
               CAST(NULL AS TIMESTAMP_NTZ) AS created_at, 'Item' AS object_type, 'Refresh' AS job_type
        FROM (SELECT id, timestamp_ntz'2024-01-01' + make_dt_interval(0, CAST(id AS INT)) AS at FROM range(2400))""")


def test_outages_longer_than_a_day(one_job):
    outages = ra.job_outages(one_job).orderBy("failing_since").collect()
    assert [r["failed_runs"] for r in outages] == [49] * 48
    assert all((r["recovered_at"] - r["failing_since"]).total_seconds() == 49 * 3600 for r in outages)


def test_causes_look_past_midnight(one_job):
    row = ra.failure_causes(one_job).first()
    assert (row["cause"], row["failed_runs"], row["retried_runs"], row["recovered_runs"]) == ("code #", 2352, 2352, 48)


def test_repairing_twice_changes_nothing(one_job):
    once = ra.clean_run_history(one_job.unionByName(one_job))
    again = ra.clean_run_history(once)
    assert once.count() == 2400 and once.exceptAll(again).isEmpty() and again.count() == 2400


def test_long_chain_in_one_cycle(spark, one_job):
    """Made-up edges: 100 jobs, each waiting for the one before it."""
    runs = one_job.limit(100).withColumns({"job_name": ra.F.date_format("start_time", "MMddHH"),
                                           "result": ra.F.lit("OK")})
    edges = spark.sql("""
        SELECT date_format(at, 'MMddHH') AS job_name, date_format(at - INTERVAL 1 HOUR, 'MMddHH') AS precedent_job_name
        FROM (SELECT timestamp_ntz'2024-01-01' + make_dt_interval(0, CAST(id AS INT)) AS at FROM range(100))""")
    chains = ra.cycle_critical_path(runs, edges).orderBy("start_time").collect()
    assert [r["chain_length"] for r in chains] == list(range(1, 101))
    assert {r["chain_start"] for r in chains} == {chains[0]["start_time"]} and chains[0]["execution_id"] == "c"
