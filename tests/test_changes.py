"""Set-based merges and request jobs against their row-at-a-time replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger.operators import merges as m
from runledger.operators import requests as rq
from runledger.sources.tables import TableSet
from tests import sequential as seq
from tests.conftest import DATA_ROOT, sf_dir
from tests.oracle import _norm, sort_key, spark_rows

SCALES = ["sf0.01", "odd"]


def rows(base_dir, name):
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def same(df, expected):
    got = sorted(spark_rows(df), key=sort_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=sort_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g == e, (g, e)


@pytest.fixture(params=SCALES)
def base(request):
    path = sf_dir(request.param) if request.param != "odd" else os.path.join(DATA_ROOT, "odd")
    return path


def test_register_observations(spark, base):
    t = TableSet(spark, base)
    got = m.register_observations(t.executions, t.run_observations)
    same(got, seq.register_observations(rows(base, "executions"), rows(base, "run_observations")))


def test_register_observations_in_split_batches(spark, base):
    t = TableSet(spark, base)
    obs = t.run_observations
    # Batches must be applied in seq order: split on a seq boundary.
    cut = obs.selectExpr("percentile_approx(seq, 0.5) AS c").first()["c"]
    early, late = obs.where(f"seq <= {cut}"), obs.where(f"seq > {cut}")
    step = m.register_observations(t.executions, early)
    got = m.register_observations(step, late)
    same(got, seq.register_observations(rows(base, "executions"), rows(base, "run_observations")))


def test_merge_job_status(spark, base):
    t = TableSet(spark, base)
    got = m.merge_job_status(t.jobs, t.run_observations)
    same(got, seq.merge_job_status(rows(base, "jobs"), rows(base, "run_observations")))


def test_lifecycle_logging(spark, base):
    t = TableSet(spark, base)
    got = m.lifecycle_logging(t.executions, t.lifecycle_events)
    same(got, seq.lifecycle_logging(rows(base, "executions"), rows(base, "lifecycle_events")))


def test_job_status_from_events(spark, base):
    t = TableSet(spark, base)
    got = m.job_status_from_events(t.jobs, t.lifecycle_events)
    same(got, seq.job_status_from_events(rows(base, "jobs"), rows(base, "lifecycle_events")))


def test_definition_rejects(spark, base):
    t = TableSet(spark, base)
    same(rq.definition_request_rejects(t.control_requests),
         seq.definition_rejects(rows(base, "control_requests")))


def test_apply_definition_requests(spark, base):
    t = TableSet(spark, base)
    acc = rq.accepted_definition_requests(t.control_requests)
    got = rq.apply_definition_requests(t.refresh_jobs, acc)
    same(got, seq.apply_definitions(rows(base, "refresh_jobs"), rows(base, "control_requests")))


def test_replace_precedents(spark, base):
    t = TableSet(spark, base)
    acc = rq.accepted_definition_requests(t.control_requests)
    got = rq.replace_precedents(t.refresh_job_precedence, acc)
    same(got, seq.replace_precedents(rows(base, "refresh_job_precedence"),
                                     rows(base, "control_requests")))


def test_tag_jobs(spark, base):
    t = TableSet(spark, base)
    acc = rq.accepted_definition_requests(t.control_requests)
    same(rq.tag_jobs(t.jobs, acc), seq.tag_jobs(rows(base, "jobs"), rows(base, "control_requests")))


def test_delete_restore(spark, base):
    t = TableSet(spark, base)
    decisions = rq.delete_restore_decisions(t.refresh_jobs, t.control_requests)
    expected, rejected = seq.delete_restore(rows(base, "refresh_jobs"),
                                            rows(base, "control_requests"))
    same(rq.apply_delete_restore(t.refresh_jobs, decisions), expected)
    got_rejected = sorted(r["seq"] for r in
                          decisions.where("reject_reason IS NOT NULL").select("seq").collect())
    assert got_rejected == sorted(rejected)


def test_edit_precedents(spark, base):
    t = TableSet(spark, base)
    same(rq.edit_precedents(t.refresh_job_precedence, t.control_requests),
         seq.edit_precedents(rows(base, "refresh_job_precedence"), rows(base, "control_requests")))


def test_runs_of_one_id_are_closed_in_parts(spark):
    """Made-up history in which 80% of the runs share one id."""
    runs = spark.sql("""
        SELECT if(id % 5 = 0, concat('r', id), 'busy') AS execution_id, concat('job ', id) AS job_name,
               timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, CAST(id AS INT)) AS start_time,
               CAST(NULL AS TIMESTAMP_NTZ) AS end_time, CAST(NULL AS STRING) AS result,
               CAST(NULL AS STRING) AS error_message, CAST(NULL AS TIMESTAMP_NTZ) AS created_at,
               CAST(NULL AS STRING) AS object_type, CAST(NULL AS STRING) AS job_type, CAST(NULL AS BIGINT) AS _ins
        FROM range(1000)""")
    finishes = m.finish_summary(spark.sql("""
        SELECT seq, 'success' AS action, id AS execution_id, 'x' AS job_name,
               timestamp_ntz'2024-02-01' AS logged_at, CAST(NULL AS STRING) AS error_message
        FROM VALUES (1L, 'busy'), (2L, 'r5') AS t(seq, id)"""))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        whole = m.close_runs(runs, finishes).collect()
        parts = m.close_runs(runs, finishes, rows_per_part=50)
        tasks = parts.where("execution_id = 'busy'").groupBy(F.spark_partition_id()).count().collect()
        assert set(parts.collect()) == set(whole) and parts.count() == len(whole)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["result"] == "Success" for r in whole) == 801
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 400
