"""Which response bodies count as readable, and what is done with them."""

import datetime as dt

import pytest

from runledger import schemas
from runledger.operators import observations as obs
from runledger.operators import waves
from runledger.plans import landing
from runledger.sources.payloads import json_problem

NOON = dt.datetime(2026, 3, 1, 12)
# Made-up bodies, some of them deliberately broken.
BODIES = [
    ('{"a": 1}', None), ('{"a": 1, "a": 2}', None), ("{}", None), ('  {"a": [1, {"b": "]"}]} ', None),
    ('{"a": 1} x', "invalid json"), ('{"a": 1', "invalid json"), ("", "invalid json"), ("   ", "invalid json"),
    ("1, 2", "invalid json"), ("[1]", "not an object"), ("3", "not an object"), ('"text"', "not an object"),
    ("null", "not an object"), (None, "null body"),
    ('{"a": "' + "x" * 20_000_000 + '"}', None),
]


def test_readable_bodies(spark):
    rows = spark.createDataFrame([(k, b) for k, (b, _) in enumerate(BODIES)], "id int, body string")
    got = {r["id"]: r["problem"] for r in rows.select("id", json_problem("body").alias("problem")).collect()}
    assert got == {k: problem for k, (_, problem) in enumerate(BODIES)}


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, "run", job, "Notebook", "scheduled", NOON, status, body) for i, job, status, body in rows],
        schemas.TABLES["history_responses"])


def test_latest_runs_parse_a_body_once(spark):
    runs = obs.latest_runs(_responses(spark, [(1, "a", 200, '{"value": []}')]))
    plan = runs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_attempts_are_appended(spark, tmp_path):
    path = str(tmp_path / "log")
    log = spark.createDataFrame([(7, NOON) + (None,) * 10], schemas.ATTEMPT_LOG)
    log.write.parquet(path)
    before = {p: p.read_bytes() for p in (tmp_path / "log").glob("*.parquet")}
    finished = ('{"value": [{"status": "Completed", "startTimeUtc": "2026-03-01T10:00:00",'
                ' "endTimeUtc": "2026-03-01T11:00:00"}]}')
    runs = obs.latest_runs(_responses(spark, [(3, "b", 200, finished), (1, "a", 404, None)]), keep_body=True)
    cutoff = dt.datetime(2026, 3, 1, 10, 30)
    new = landing.append_attempts(spark, runs, log, cutoff, path).orderBy("attempt_log_id").collect()
    assert [(r["attempt_log_id"], r["job_name"], r["phase"]) for r in new] == [
        (8, "a", "latest_refresh_get"), (9, "b", "latest_refresh_get"), (10, "b", "trigger_skipped")]
    assert new[1]["api_response_json"] == finished
    assert new[2]["api_response_json"] == '{"skipped":true}'
    assert all(p.read_bytes() == content for p, content in before.items())
    assert spark.read.parquet(path).count() == 4


def test_first_harvest_without_items_gives_an_empty_catalog(spark, tmp_path):
    pages = spark.createDataFrame([], schemas.TABLES["landed_payloads"])
    catalog = landing.load_catalog(spark, pages, str(tmp_path / "catalog"))
    assert catalog.count() == 0 and catalog.schema == schemas.CATALOG


@pytest.mark.parametrize("http, outcome", [("202", "launched_jobs"), ("429", "refused_jobs")])
def test_attempts_belong_to_the_latest_wave_that_lists_the_job(spark, http, outcome):
    def at(minute):
        return NOON + dt.timedelta(minutes=minute)

    runs = spark.createDataFrame(
        [(1, "c", at(0), ["A", "b"]), (2, "c", at(10), ["a", None]), (3, "c", at(20), None)],
        schemas.WAVE_RUNS)
    blank = dict.fromkeys(schemas.ATTEMPT_LOG.names)
    log = spark.createDataFrame([tuple({**blank, **row}.values()) for row in (
        {"attempt_log_id": 1, "pipeline_run_id": "c", "job_name": "a", "phase": "trigger_skipped",
         "logged_at": at(5)},
        {"attempt_log_id": 2, "pipeline_run_id": "c", "job_name": "A", "phase": "trigger_refresh_post",
         "http_status": http, "logged_at": at(25)})], schemas.ATTEMPT_LOG)
    got = {r["wave_id"]: r.asDict() for r in waves.refresh_wave_history(runs, log).collect()}
    assert [got[k]["wave_number"] for k in (1, 2, 3)] == [1, 2, 3]
    assert (got[1]["ready_jobs"], got[1]["skipped_jobs"], got[1]["undecided_jobs"]) == (2, 1, 1)
    assert (got[2]["ready_jobs"], got[2][outcome]) == (1, 1)
    assert got[3]["ready_jobs"] == 0
