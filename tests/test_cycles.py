"""Cycle history and the impact of edits against plain Python and against readiness computed twice."""

import datetime as dt
import os
import random

import pytest

from runledger import schemas
from runledger.operators import cycles
from runledger.operators import freshness as fr
from runledger.operators.requests import edited_lists
from runledger.plans.cycle import Cycle, cycle_history, precedent_edit_impact
from runledger.sources.tables import TableSet
from tests.conftest import DATA_ROOT
from tests.test_changes import rows, same


def expected_history(requests, executions):
    found, current = [], None
    for r in sorted(requests, key=lambda r: r["seq"]):
        sets = r["action"] == "set_cutoff" and r["cutoff_utc"] is not None
        if (sets or r["action"] == "clear_cutoff") and current:
            current[2], current = r["logged_at"], None
        if sets:
            current = [r["seq"], r["cutoff_utc"], None]
            found.append(current)
    out = []
    for seq, cutoff, ended in found:
        runs = [(e["job_name"].lower(), (e["result"] or "").lower()) for e in executions
                if e["end_time"] and e["end_time"] >= cutoff and (ended is None or e["end_time"] < ended)]
        out.append((seq, cutoff, ended, len({k for k, result in runs if result == "ok"}),
                    sum(result == "error" for _, result in runs)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cycle_history_of_the_tables(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    same(cycle_history(spark, base), expected_history(rows(base, "control_requests"), rows(base, "executions")))


def test_overlapping_and_empty_cycles(spark):
    start = dt.datetime(2026, 3, 1)

    def request(seq, action, cutoff=None):
        row = dict.fromkeys(schemas.CONTROL_REQUESTS.names)
        return row | dict(seq=seq, action=action, logged_at=start + dt.timedelta(hours=seq),
                          cutoff_utc=None if cutoff is None else start + dt.timedelta(hours=cutoff))
    log = [request(1, "set_cutoff", 0), request(2, "set_cutoff"), request(3, "set_cutoff", -50), request(4, "clear_cutoff"),
           request(5, "clear_cutoff"), request(6, "set_cutoff", 900), request(7, "set_cutoff", 1), request(8, "delete")]
    pick = random.Random(1)
    runs = [dict.fromkeys(schemas.EXECUTIONS.names) | dict(
        execution_id="e", job_name=pick.choice("aAb"), result=pick.choice(["OK", "error", None]),
        end_time=pick.choice([None, start + dt.timedelta(minutes=30 * pick.randrange(-200, 40))])) for _ in range(300)]
    for part in (runs, []):
        frame = spark.createDataFrame([tuple(r.values()) for r in part], schemas.EXECUTIONS)
        requests = spark.createDataFrame([tuple(r.values()) for r in log], schemas.CONTROL_REQUESTS)
        same(cycles.cycle_history(requests, frame), expected_history(log, part))


def most_rows(df):
    """The most rows that any step of the plan gave while ``df`` was computed."""
    df.collect()
    steps, most = [df._jdf.queryExecution().executedPlan()], 0
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        children, metrics = step.children(), step.metrics()
        steps += [children.apply(k) for k in range(children.size())]
        if metrics.contains("numOutputRows"):
            most = max(most, metrics.apply("numOutputRows").value())
    return most


def test_overlapping_cycles_do_not_multiply_runs(spark):
    """Each of 90 cycles holds most of 3,000 runs, and no step makes a row for each pair."""
    start = dt.datetime(2026, 3, 1)
    pick = random.Random(2)
    log = [dict.fromkeys(schemas.CONTROL_REQUESTS.names) | dict(
        seq=k, action="set_cutoff", logged_at=start + dt.timedelta(hours=200, minutes=k),
        cutoff_utc=start + dt.timedelta(minutes=pick.randrange(600))) for k in range(90)]
    runs = [dict.fromkeys(schemas.EXECUTIONS.names) | dict(
        execution_id="e", job_name=f"j{pick.randrange(400)}", result=pick.choice(["OK", "Error"]),
        end_time=start + dt.timedelta(minutes=pick.randrange(12_500))) for _ in range(3000)]
    found = cycles.cycle_history(spark.createDataFrame([tuple(r.values()) for r in log], schemas.CONTROL_REQUESTS),
                                 spark.createDataFrame([tuple(r.values()) for r in runs], schemas.EXECUTIONS))
    same(found, expected_history(log, runs))
    assert most_rows(found) < 15 * len(runs)


def ready_names(defs_edges, pending, stats, limit):
    free = fr.unblocked_jobs(pending, defs_edges, stats)
    return {r.job_name for r in fr.ready_jobs(free, limit).collect()}


def test_edit_impact_equals_readiness_computed_twice(spark):
    """Few jobs, so that many edits meet the limit of SharePoint jobs."""
    names = [f"J{k}" for k in range(9)]
    pending = spark.createDataFrame(
        [(n.lower(), n, *["x"] * 5, k % 3, k % 2, k != 4) for k, n in enumerate(names)],
        "_k string, job_name string, workspace_id string, workspace_name string, object_type string, "
        "object_id string, object_name string, priority int, attempt_count long, is_sharepoint boolean")
    stats = spark.createDataFrame([("done", 1), ("j0", 0)], "_k string, successes long")
    pick = random.Random(5)
    requests = []
    for seq in range(14):
        row = dict.fromkeys(schemas.CONTROL_REQUESTS.names)
        requests.append(row | dict(
            seq=seq, logged_at=dt.datetime(2026, 3, 1), action="edit_precedents",
            job_name=pick.choice(names + ["j1", " J2", "none"]),
            precedent_mode=pick.choice(["Append", "Replace", "Clear", "Remove", "No Change", "?"]),
            selected_precedents=pick.choice([["Done"], ["J3", "done"], ["nobody"], ["j1"], None])))
    log = spark.createDataFrame([tuple(r.values()) for r in requests], schemas.CONTROL_REQUESTS)
    for given, limit in (([("J1", "j2"), ("j5", "Done"), ("J6", "nobody")], 2), ([(n, "nobody") for n in names[1:]], 2),
                         ([("J1", "J2")], 1)):
        edges = spark.createDataFrame(given, schemas.EDGES)
        before, expected = ready_names(edges, pending, stats, limit), []
        for r in edited_lists(edges, log).collect():
            if r.new_list is None or r._k in map(str.lower, r.new_list):
                continue
            after = [e for e in given if e[0].lower() != r._k] + [(r.job_name, p) for p in r.new_list]
            ready = ready_names(spark.createDataFrame(after, schemas.EDGES), pending, stats, limit)
            expected += [(r.seq, r.job_name, n, n in ready) for n in before ^ ready]
        assert expected
        same(cycles.precedent_edit_impact(log, edges, pending, stats, limit), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_edit_impact_of_the_tables(spark, scale):
    """The first few edits that change anything, computed again with the edge table changed."""
    base = os.path.join(DATA_ROOT, scale)
    found = precedent_edit_impact(spark, base).collect()
    t, cyc = TableSet(spark, base), Cycle(spark, base)
    ready = {r.job_name for r in cyc.ready().collect()}
    lists = {r.seq: r for r in edited_lists(t.refresh_job_precedence, t.control_requests).collect()}
    assert all((r.job_name in ready) != r.ready_after for r in found)
    for seq in sorted({r.seq for r in found})[:3]:
        edit = lists[seq]
        added = spark.createDataFrame([(edit.job_name, p) for p in edit.new_list], schemas.EDGES)
        edges = t.refresh_job_precedence.where(fr.key("job_name") != edit._k).unionByName(added)
        pending = fr.flag_sharepoint(cyc.pending(), t.refresh_job_sources)
        after = ready_names(edges, pending, cyc.stats, 2)
        assert {(r.job_name, r.ready_after) for r in found if r.seq == seq} == {(n, n in after) for n in ready ^ after}
