"""The request log applied at once against applying it one request at a time."""

import datetime as dt
import os
import random

import pytest

from runledger import schemas
from runledger.functions.columns import key
from runledger.operators.graph import precedent_name_lists
from runledger.plans.changes import replay_batch, replay_requests
from runledger.session import run_dir
from tests import sequential as seq
from tests.conftest import DATA_ROOT
from tests.test_changes import rows, same


def with_precedents(defs, edges):
    return defs.join(precedent_name_lists(defs, edges).select("job_name", "precedents_pipe"), "job_name").select(
        *seq.DEF_COLS, "precedents_pipe")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_of_the_tables(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    expected, _ = seq.replay(rows(base, "refresh_jobs"), rows(base, "refresh_job_precedence"),
                             rows(base, "control_requests"))
    same(replay_requests(spark, base).select(*seq.DEF_COLS, "precedents"), expected)


def made_up_log(seed, n=400):
    """Requests of all kinds on few jobs, four of five on one of them; made up for the test."""
    pick = random.Random(seed)
    jobs = ["Hot", "a", "B", "new", "Ünew", "late"]
    start = dt.datetime(2026, 3, 1)
    log = []
    for k in range(n):
        job = "Hot" if pick.random() < 0.8 else pick.choice(jobs)
        job = pick.choice([job, job.upper(), job.lower()])
        names = [pick.choice(["x", "X", "y", "Y ", "z", "a", "hot", None, "b"]) for _ in range(pick.randrange(4))]
        action = pick.choice(["create_or_replace", "edit_precedents", "edit_precedents", "edit_precedents",
                              "delete", "restore", "run_now"])
        row = dict.fromkeys(schemas.CONTROL_REQUESTS.names)
        row.update(seq=3 * k, logged_at=start + dt.timedelta(seconds=k, microseconds=pick.randrange(10 ** 6)),
                   action=action, job_name=pick.choice([job, job, job, f" {job} ", None, ""]),
                   modified_by=pick.choice(["me", " you ", "me", " "]))
        if action == "create_or_replace":
            row.update(workspace_id="w", workspace_name="W", object_type="Report", object_id=str(k), object_name="o",
                       priority=pick.choice(["1", " 4 ", "high"]), update_priority=pick.choice([True, False, None]),
                       precedent_job_names="|".join(n or "" for n in names))
        if action == "edit_precedents":
            row.update(precedent_mode=pick.choice(["No Change", "Append", "Append", "Remove", "Replace", "Clear", "?"]),
                       selected_precedents=pick.choice([names, names, None]))
        log.append(row)
    return log


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_job_with_most_requests_in_two_batches(spark, seed):
    log = made_up_log(seed)
    defs = [dict(job_name=name, workspace_id="w", workspace_name="W", object_type="T", object_id="1", object_name="o",
                 priority=2, deleted=gone, last_modified_by=None, last_modified_on=None)
            for name, gone in (("Hot", None), ("A", dt.date(2026, 1, 1)), ("b", None), ("still", None))]
    edges = [dict(job_name=a, precedent_job_name=b) for a, b in
             [("HOT", "x"), ("hot", "X"), ("Hot", "hOt"), ("a", "A"), ("a", "y"), ("still", "b"), ("still", "B"),
              ("unknown", "x"), ("late", "late")]]
    expected, rejected = seq.replay(defs, edges, log)
    jobs = spark.createDataFrame([tuple(d[c] for c in seq.DEF_COLS) for d in defs], schemas.REFRESH_JOBS)
    arcs = spark.createDataFrame([tuple(e.values()) for e in edges], schemas.EDGES)
    requests = spark.createDataFrame([tuple(r.values()) for r in log], schemas.CONTROL_REQUESTS)
    root, refused = run_dir(spark, "replay-test"), []
    for batch, part in enumerate(["seq < 500", "seq >= 500"]):
        out = replay_batch(spark, jobs, arcs, requests.where(part), root, batch)
        jobs, arcs = out["refresh_jobs"], out["refresh_job_precedence"]
        refused += [row.seq for row in out["rejects"].collect()]
    same(with_precedents(jobs, arcs), expected)
    assert sorted(refused) == sorted(rejected)
    assert arcs.where(key("job_name") == "unknown").count() == 1
