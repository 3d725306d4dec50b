"""Insight reports against plain-Python computations over the same rows."""

import collections
import math
import os

import pyarrow.parquet as pq

from runledger.operators import freshness as fr
from runledger.operators import insights as ins
from runledger.plans.cycle import AS_OF
from runledger.sources.tables import TableSet
from tests.conftest import DATA_ROOT

BASE = os.path.join(DATA_ROOT, "sf0.01")


def rows(name):
    return pq.read_table(os.path.join(BASE, f"{name}.parquet")).to_pylist()


def test_datasource_impact(spark):
    t = TableSet(spark, BASE)
    got = {(r["datasource_type"], r["datasource_connection"]): (r["direct_jobs"],
                                                               r["impacted_jobs"])
           for r in ins.datasource_impact(t.refresh_job_sources,
                                          t.refresh_job_precedence).collect()}
    down = collections.defaultdict(set)
    for e in rows("refresh_job_precedence"):
        down[e["precedent_job_name"].lower()].add(e["job_name"].lower())
    readers = collections.defaultdict(set)
    for s in rows("refresh_job_sources"):
        if s["job_name"] is None or (s["datasource_type"] is None
                                     and s["datasource_connection"] is None):
            continue
        readers[(s["datasource_type"], s["datasource_connection"])].add(s["job_name"].lower())
    expected = {}
    for ds, jobs in readers.items():
        seen, stack = set(jobs), list(jobs)
        while stack:
            for nxt in down.get(stack.pop(), ()):
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        expected[ds] = (len(jobs), len(seen))
    assert got == expected


def test_cycle_progress(spark):
    t = TableSet(spark, BASE)
    cutoff = fr.cutoff_instant(fr.current_cutoff(t.control_requests, AS_OF))
    got = [tuple(r) for r in ins.cycle_progress(t.refresh_jobs, t.executions, cutoff,
                                                AS_OF).orderBy("hour_index").collect()]
    import datetime as dt
    now = dt.datetime.fromisoformat(AS_OF)
    defs = {d["job_name"].lower() for d in rows("refresh_jobs")}
    first = {}
    for e in rows("executions"):
        if (e["end_time"] is not None and cutoff <= e["end_time"] <= now
                and (e["result"] or "").lower() == "ok" and e["job_name"].lower() in defs):
            k = e["job_name"].lower()
            first[k] = min(first.get(k, e["end_time"]), e["end_time"])
    hours = max(math.ceil((now - cutoff).total_seconds() / 3600) - 1, 0)
    per_hour = collections.Counter(int((v - cutoff).total_seconds() // 3600)
                                   for v in first.values())
    total = 0
    for i, row in enumerate(got):
        total += per_hour.get(i, 0)
        assert row[0] == i and row[1] == cutoff + dt.timedelta(hours=i)
        assert (row[2], row[3], row[4]) == (per_hour.get(i, 0), total, len(defs))
    assert len(got) == hours + 1


def test_job_duration_drift(spark):
    t = TableSet(spark, BASE)
    got = {r["job_name"]: r for r in ins.job_duration_drift(t.executions).collect()}
    runs = collections.defaultdict(list)
    names = collections.defaultdict(set)
    for e in rows("executions"):
        if e["start_time"] and e["end_time"] and e["end_time"] >= e["start_time"]:
            k = e["job_name"].lower()
            runs[k].append((e["start_time"], (e["end_time"] - e["start_time"]).total_seconds()))
            names[k].add(e["job_name"])
    checked = 0
    for k, rs in runs.items():
        last_start = max(s for s, _ in rs)
        before = sorted(d for s, d in rs if s < last_start)
        if not before:
            assert min(names[k]) not in got
            continue
        r = got[min(names[k])]
        assert r["runs_before"] == len(before)
        assert r["last_seconds"] == max(d for s, d in rs if s == last_start)
        exact = before[math.ceil(0.5 * len(before)) - 1]
        assert abs(r["median_before_seconds"] - exact) <= 0.02 * exact + 1e-6
        checked += 1
    assert checked == len(got)


def test_runs_of_one_job_meet_its_last_run_in_parts(spark):
    """Made-up history of a single job: its runs are dealt by job and part."""
    history = spark.sql("""
        select 'only job' as job_name, start_time, start_time + interval 5 minutes as end_time
        from (select timestamp_ntz'2024-01-01' + make_dt_interval(0, cast(id as int)) as start_time
              from range(2000))""")
    row = ins.job_duration_drift(history).first()
    assert (row["runs_before"], row["drift_ratio"]) == (1999, 1.0)
    plan = ins.job_duration_drift(history)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
