"""Graph walks and audit rows against plain-Python breadth-first searches."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger.operators import freshness as fr
from runledger.operators import graph as g
from runledger.operators import observations as obs
from runledger.plans.cycle import AS_OF, Cycle
from runledger.sources.tables import TableSet
from tests import payload_reference as ref
from tests.conftest import DATA_ROOT


#: What the log holds for a launch that was not made.
SKIPPED = ('{"skipped":true}', '{"reason":"trigger condition was false"}')


def rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def bfs(adj, start):
    dist, queue = {}, collections.deque([(start, 0)])
    seen_start = False
    while queue:
        node, d = queue.popleft()
        for nxt in adj.get(node, ()):
            if nxt == start and not seen_start:
                seen_start = True
                dist[nxt] = d + 1
            if nxt not in dist:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(DATA_ROOT, request.param)


def test_upstream_blockers(spark, base):
    cyc = Cycle(spark, base)
    done = cyc.stats.where("successes > 0").select("_k")
    got = {(r["job_name"], r["blocker_name"]): r["distance"]
           for r in g.upstream_blockers(cyc.pending(), cyc.tables.refresh_job_precedence,
                                        done).collect()}
    up = collections.defaultdict(set)
    for e in rows(base, "refresh_job_precedence"):
        up[e["job_name"].lower()].add(e["precedent_job_name"].lower())
    completed = {r["_k"] for r in done.collect()}
    expected = {}
    for p in cyc.pending().collect():
        start = p["job_name"].lower()
        for node, d in bfs(up, start).items():
            if node != start and node not in completed:
                expected[(start, node)] = d
    assert got == expected


def test_downstream_counts(spark, base):
    t = TableSet(spark, base)
    got = {r["job_name"]: (r["direct_count"], r["downstream_count"])
           for r in g.downstream_counts(t.refresh_jobs, t.refresh_job_precedence).collect()}
    down = collections.defaultdict(set)
    for e in rows(base, "refresh_job_precedence"):
        down[e["precedent_job_name"].lower()].add(e["job_name"].lower())
    expected = {}
    for d in rows(base, "refresh_jobs"):
        k = d["job_name"].lower()
        reach = set(bfs(down, k)) - {k}
        expected[d["job_name"]] = (len(down.get(k, ())), len(reach))
    assert got == expected


def test_walk_computes_its_arcs_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        computed.add(1)
        return name

    arcs = spark.createDataFrame([(f"n{k}", f"n{k + 1}") for k in range(5)], "src string, dst string")
    start = spark.createDataFrame([("root", "n0")], "src string, dst string")
    found = g.walk(start, arcs.select(counted("src").alias("src"), "dst")).collect()
    assert {(r.src, r.dst, r.distance) for r in found} == {("root", f"n{k}", k + 1) for k in range(6)}
    assert computed.value == 5


def test_levels_share_one_broadcast_threshold(spark):
    sides = g.JoinSides(spark)
    sides.left = 100
    assert [sides.of(size) is F.broadcast for size in (60, 60, 40, 1)] == [True, False, True, False]


def test_attempt_log_rows(spark, base):
    t = TableSet(spark, base)
    cutoff = fr.cutoff_instant(fr.current_cutoff(t.control_requests, AS_OF))
    runs = obs.latest_runs(t.history_responses, keep_body=True)
    got = [tuple(r) for r in obs.attempt_log_rows(runs, t.refresh_attempt_log, cutoff).collect()]
    start = max([r["attempt_log_id"] for r in rows(base, "refresh_attempt_log")] or [0])
    by_id = {r["response_id"]: r for r in rows(base, "history_responses")}
    expected = []
    for run in sorted(ref.latest_runs(rows(base, "history_responses")), key=lambda r: r[0]):
        resp = by_id[run[0]]
        body = resp["body"]
        err = None
        doc = ref.load(body)
        if isinstance(doc, dict) and isinstance(doc.get("error"), dict):
            err = ref.as_text(doc["error"].get("message"))
        expected.append((run[1], run[2], None, None, run[8], "latest_refresh_get", run[5],
                         str(resp["http_status"]), body, err, resp["requested_at"]))
        if run[9]:
            result, end, now = (run[5] or "").lower(), run[4], resp["requested_at"]
            if result == "neverrun":
                launch = True
            elif result == "ongoing":
                launch = False
            elif result == "ok" and end is not None and end >= cutoff:
                launch = False
            elif end is None:
                launch = False
            else:
                launch = end < cutoff or end <= now - dt.timedelta(hours=1)
            expected.append((run[1], run[2], None, None, run[8],
                             "trigger_refresh_post" if launch else "trigger_skipped", run[5],
                             None, *((None, None) if launch else SKIPPED), resp["requested_at"]))
    assert [r[0] for r in got] == list(range(start + 1, start + 1 + len(expected)))
    reshaped = [(r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[1])
                for r in got]
    assert reshaped == expected
