"""Values passed along the dependency graph against searches in plain Python."""

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from runledger import schemas
from runledger.operators import upstream as up
from runledger.operators.graph import dependency_cycles, downstream_counts
from runledger.plans.cycle import Cycle
from runledger.sources.tables import TableSet
from tests.conftest import DATA_ROOT
from tests.test_changes import same

SCALES = ["sf0.01", "odd"]


def rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def upstream_names(edges):
    arcs = defaultdict(set)
    for e in edges:
        arcs[e["job_name"].lower()].add(e["precedent_job_name"].lower())

    def reach(name):
        seen, queue = set(), [name]
        while queue:
            for after in arcs[queue.pop()] - seen:
                seen.add(after)
                queue.append(after)
        return seen
    return arcs, reach


def expected_freshness(defs, edges, executions):
    _, reach = upstream_names(edges)
    last = {}
    for r in executions:
        if (r["result"] or "").lower() == "ok" and r["end_time"]:
            k = r["job_name"].lower()
            last[k] = max(last.get(k, r["end_time"]), r["end_time"])
    out = []
    for d in defs:
        k = d["job_name"].lower()
        oldest = min((n in last, last.get(n, dt.datetime.min), n) for n in reach(k) | {k})
        out.append((d["job_name"], last.get(k), last.get(oldest[2]), oldest[2]))
    return out


def expected_forecast(pending, edges, completed, executions):
    arcs, _ = upstream_names(edges)
    times = defaultdict(list)
    for r in executions:
        if (r["result"] or "").lower() == "ok" and r["end_time"] and r["start_time"] and r["end_time"] >= r["start_time"]:
            times[r["job_name"].lower()].append((r["end_time"] - r["start_time"]) // dt.timedelta(microseconds=1))
    every = [t for found in times.values() for t in found]

    def usual(k):
        found = times.get(k) or every
        return (2 * sum(found) + len(found) * 10 ** 6) // (2 * len(found) * 10 ** 6) if found else 0

    known = {name.lower() for name in pending}
    memo = {}

    def finish(k, path):
        """(wait, finish, waits_for), or None if it cannot finish."""
        if k in path or k not in known:
            return None
        if k not in memo:
            found = {n: finish(n, path | {k}) for n in arcs[k] if n not in completed}
            if None in found.values():
                memo[k] = None
            else:
                latest = min(((-f[1], n) for n, f in found.items()), default=(0, None))
                memo[k] = (-latest[0], usual(k) - latest[0], latest[1])
        return memo[k]
    return [(name, usual(name.lower()), *(finish(name.lower(), frozenset()) or (None,) * 3)) for name in pending]


@pytest.mark.parametrize("scale", SCALES)
def test_tables(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    t = TableSet(spark, base)
    same(up.data_freshness(t.refresh_jobs, t.refresh_job_precedence, t.executions), expected_freshness(
        rows(base, "refresh_jobs"), rows(base, "refresh_job_precedence"), rows(base, "executions")))
    cyc = Cycle(spark, base)
    done = cyc.stats.where("successes > 0").select("_k")
    got = up.completion_forecast(cyc.pending(), t.refresh_job_precedence, done, t.executions)
    same(got, expected_forecast([r.job_name for r in cyc.pending().collect()], rows(base, "refresh_job_precedence"),
                                {r[0] for r in done.collect()}, rows(base, "executions")))


@pytest.mark.parametrize("seed", [1, 2])
def test_dense_graph_with_cycles_and_ties(spark, seed):
    pick = random.Random(seed)
    names = [f"N{k:02}" for k in range(40)]
    defs = [dict.fromkeys(schemas.REFRESH_JOBS.names) | {"job_name": n} for n in names]
    # Mostly edges to lower numbers; some close cycles, some lead to undefined names.
    edges = {(names[a], names[b].lower()) for a, b in (sorted(pick.sample(range(40), 2), reverse=True) for _ in range(60))}
    edges |= {("N05", "n09"), ("N09", "N05"), ("N20", "N20"), ("N30", "unknown")}
    edges = [dict(job_name=a, precedent_job_name=b) for a, b in sorted(edges)]
    start = dt.datetime(2026, 3, 1)
    runs = [dict.fromkeys(schemas.EXECUTIONS.names) | dict(
        execution_id="e", job_name=pick.choice(names), result=pick.choice(["OK", "ok", "Error"]), start_time=start,
        end_time=start + dt.timedelta(seconds=pick.randrange(4), microseconds=pick.choice([0, 500_000])))
        for _ in range(120)]
    frame = {"defs": spark.createDataFrame([tuple(d.values()) for d in defs], schemas.REFRESH_JOBS),
             "edges": spark.createDataFrame([tuple(e.values()) for e in edges], schemas.EDGES),
             "runs": spark.createDataFrame([tuple(r.values()) for r in runs], schemas.EXECUTIONS)}
    same(up.data_freshness(frame["defs"], frame["edges"], frame["runs"]), expected_freshness(defs, edges, runs))
    completed = {"n01", "n02", "n07"}
    pending = frame["defs"].selectExpr("lower(job_name) AS _k", "job_name").where(f"_k NOT IN {tuple(completed)}")
    got = up.completion_forecast(pending, frame["edges"], spark.createDataFrame([(k,) for k in completed], "_k string"),
                                 frame["runs"])
    same(got, expected_forecast([n for n in names if n.lower() not in completed], edges, completed, runs))
    _, reach = upstream_names(edges)
    on_cycle = {n: {m for m in reach(n) if n in reach(m)} for n in map(str.lower, names) if n in reach(n)}
    same(dependency_cycles(frame["edges"]), [(n, min(group), len(group)) for n, group in on_cycle.items()])


def test_downstream_counts_on_a_large_graph(spark):
    """Made-up graph of 200 names with cycles, loops and a name that every other one leads to."""
    pick = random.Random(5)
    pairs = [(f"N{pick.randrange(200)}", f"n{pick.randrange(200)}") for _ in range(220)]
    pairs += [("hub", f"n{i}") for i in range(200)] + [("n1", "n1")]
    defs = spark.createDataFrame([(f"N{i}",) for i in range(200)] + [("alone",)], "job_name string")
    got = {r["job_name"].lower(): (r["direct_count"], r["downstream_count"]) for r in
           downstream_counts(defs, spark.createDataFrame(pairs, schemas.EDGES)).collect()}
    # Search from precedent to dependent: swap the ends.
    arcs, reach = upstream_names([{"job_name": p, "precedent_job_name": j} for j, p in pairs])
    names = [f"n{i}" for i in range(200)] + ["alone"]
    assert got == {n: (len(arcs[n]), len(reach(n) - {n})) for n in names}
