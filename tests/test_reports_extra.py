"""Approximate reports within their error bounds, run-now resolution, facet
lists and the refresh-wave composition."""

import collections
import math
import os

import pyarrow.parquet as pq
from runledger.operators import history as h
from runledger.operators import requests as rq
from runledger.sources.tables import TableSet
from runledger.streaming.merges import RunTables
from tests import sequential as seq
from tests.conftest import DATA_ROOT
from tests.oracle import sort_key, spark_rows

BASE = os.path.join(DATA_ROOT, "sf0.1")


def rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def test_duration_quantiles_within_two_percent(spark):
    t = TableSet(spark, BASE)
    got = {r["object_type"]: r for r in h.duration_quantiles_approx(t.executions).collect()}
    groups = collections.defaultdict(list)
    for e in rows(BASE, "executions"):
        if e["start_time"] and e["end_time"] and e["end_time"] >= e["start_time"]:
            groups[e["object_type"]].append((e["end_time"] - e["start_time"]).total_seconds())
    assert set(got) == set(groups)
    for otype, values in groups.items():
        values.sort()
        r = got[otype]
        assert r["runs"] == len(values)
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            exact = values[math.ceil(q * len(values)) - 1]
            assert abs(r[col] - exact) <= 0.02 * exact + 1e-9, (otype, col, r[col], exact)


def test_daily_distinct_jobs_within_five_percent(spark):
    t = TableSet(spark, BASE)
    got = {r["start_date"]: r for r in h.daily_distinct_jobs_approx(t.executions).collect()}
    runs, jobs = collections.Counter(), collections.defaultdict(set)
    for e in rows(BASE, "executions"):
        if e["start_time"] is not None:
            day = e["start_time"].date()
            runs[day] += 1
            jobs[day].add(e["job_name"].lower())
    assert set(got) == set(runs)
    for day, n in runs.items():
        assert got[day]["runs"] == n
        exact = len(jobs[day])
        assert abs(got[day]["distinct_jobs"] - exact) <= 0.05 * exact


def test_on_demand_requests(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    t = TableSet(spark, base)
    got = sorted(spark_rows(rq.on_demand_requests(t.control_requests, t.refresh_jobs,
                                                  t.udf_config)), key=sort_key)
    defs = {d["job_name"].lower(): d for d in rows(base, "refresh_jobs")}
    ws = max([c["config_value"] for c in rows(base, "udf_config")
              if c["config_key"].lower() == "pipeline_workspace_name"], default=None)
    expected = []
    for r in rows(base, "control_requests"):
        if r["action"] != "run_now":
            continue
        name, by = seq.utrim(r["job_name"]), seq.utrim(r["modified_by"])
        d = defs.get((name or "").lower())
        reason = ("blank job_name" if seq.blank(name) else "blank modified_by" if seq.blank(by)
                  else "unknown job" if d is None else "deleted job" if d["deleted"] else None)
        ok = reason is None
        expected.append((r["seq"], name, d["workspace_id"] if ok else None,
                         d["object_id"] if ok else None, d["object_type"] if ok else None,
                         ws, reason))
    assert got == sorted(expected, key=sort_key)


def test_facet_values_respect_other_selections(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    t = TableSet(spark, base)
    enriched = h.executions_enriched(t.executions, t.jobs, t.refresh_job_sources)
    pick = {"object_type": ["Notebook"], "datasource": ["Other"]}
    got = collections.defaultdict(set)
    for r in h.facet_values(enriched, pick).collect():
        got[r["facet"]].add(r["value"])
    rows_ = enriched.collect()

    def allowed(facet):
        return {r[facet] for r in rows_
                if all(r[f] in vals for f, vals in pick.items() if f != facet)}
    for facet in ("object_type", "job_name", "start_hour", "datasource"):
        assert got[facet] == allowed(facet), facet
