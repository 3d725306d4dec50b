"""Property tests on small generated inputs (made up for the tests).

* A merge gives the same table however its feed is split into ordered
  batches, and equals the row-by-row replay.
* Blocked and unblocked jobs partition the pending jobs.
* At most ``limit`` SharePoint jobs are admitted, and the ready list is the
  unflagged unblocked jobs plus those.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runledger import schemas
from runledger.operators import freshness as fr
from runledger.operators import merges as m
from tests import sequential as seq
from tests.oracle import sort_key, spark_rows

BASE_TIME = dt.datetime(2024, 1, 1, 0, 0)
NAMES = ["alpha", "Alpha", "beta", "BETA", "gamma", None]
RESULTS = ["OK", "Error", "Ongoing", None, "ok"]
ACTIONS = ["start", "success", "failure", "Start", "other"]

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def minutes(n):
    return None if n is None else BASE_TIME + dt.timedelta(minutes=n)


observation = st.tuples(st.sampled_from(NAMES), st.sampled_from([None, 0, 5, 10]),
                        st.sampled_from([None, 7, 20]), st.sampled_from(RESULTS),
                        st.sampled_from(["DefaultJob", None]))
event = st.tuples(st.sampled_from(NAMES), st.sampled_from(["p1", "p2", "p3", None]),
                  st.sampled_from(ACTIONS), st.sampled_from(["boom", None]))


def obs_rows(items):
    return [(i + 1, minutes(100 + i), f"e{i}", name, minutes(start), minutes(end), result,
             None, jt, None) for i, (name, start, end, result, jt) in enumerate(items)]


def event_rows(items):
    return [(i + 1, minutes(100 + i), run, name, action, msg)
            for i, (name, run, action, msg) in enumerate(items)]


def same(a, b):
    assert sorted(spark_rows(a), key=sort_key) == sorted(
        [tuple(r) for r in b] if not hasattr(b, "collect") else spark_rows(b), key=sort_key)


def history(spark):
    rows = [("x1", "alpha", minutes(0), minutes(3), "Error", None, minutes(4), None, None),
            ("x1", "alpha", minutes(0), minutes(3), "Error", None, minutes(4), None, None),
            ("x2", "Beta", minutes(5), None, "Ongoing", None, minutes(5), None, None),
            ("p1", "gamma", None, None, None, None, minutes(1), None, None)]
    return spark.createDataFrame(rows, schemas.EXECUTIONS)


@SETTINGS
@given(items=st.lists(observation, min_size=1, max_size=12), cut=st.integers(0, 12))
def test_observation_merge_split_invariance(spark, items, cut):
    rows = obs_rows(items)
    feed = spark.createDataFrame(rows, schemas.RUN_OBSERVATIONS)
    ex = history(spark)
    whole = m.register_observations(ex, feed)
    first = spark.createDataFrame(rows[:cut], schemas.RUN_OBSERVATIONS)
    rest = spark.createDataFrame(rows[cut:], schemas.RUN_OBSERVATIONS)
    same(m.register_observations(m.register_observations(ex, first), rest), whole)
    same(whole, seq.register_observations([r.asDict() for r in ex.collect()],
                                          [dict(zip(schemas.RUN_OBSERVATIONS.names, r))
                                           for r in rows]))
    jobs = spark.createDataFrame([], schemas.JOBS)
    same(m.merge_job_status(m.merge_job_status(jobs, first), rest),
         m.merge_job_status(jobs, feed))


@SETTINGS
@given(items=st.lists(event, min_size=1, max_size=12), cut=st.integers(0, 12))
def test_lifecycle_matches_replay(spark, items, cut):
    rows = event_rows(items)
    feed = spark.createDataFrame(rows, schemas.LIFECYCLE_EVENTS)
    ex = history(spark)
    expected = seq.lifecycle_logging([r.asDict() for r in ex.collect()],
                                     [dict(zip(schemas.LIFECYCLE_EVENTS.names, r)) for r in rows])
    same(m.lifecycle_logging(ex, feed), expected)
    jobs = spark.createDataFrame([], schemas.JOBS)
    first = spark.createDataFrame(rows[:cut], schemas.LIFECYCLE_EVENTS)
    rest = spark.createDataFrame(rows[cut:], schemas.LIFECYCLE_EVENTS)
    same(m.job_status_from_events(m.job_status_from_events(jobs, first), rest),
         m.job_status_from_events(jobs, feed))


job = st.sampled_from(["a", "b", "c", "d", "e", "f"])


@SETTINGS
@given(edges=st.lists(st.tuples(job, st.sampled_from(["a", "b", "c", "ghost"])), max_size=8),
       done=st.sets(job), sharepoint=st.sets(job), limit=st.integers(0, 3))
def test_readiness_partitions(spark, edges, done, sharepoint, limit):
    names = ["a", "b", "c", "d", "e", "f"]
    defs = spark.createDataFrame(
        [(n, "w", "W", "Notebook", n, n, i % 3, None, None, None) for i, n in enumerate(names)],
        schemas.REFRESH_JOBS)
    edge_df = spark.createDataFrame(sorted(set(edges)) or [("zz", "zz")], schemas.EDGES)
    runs = spark.createDataFrame(
        [("x", n.upper(), minutes(0), minutes(10), "OK", None, None, None, None) for n in done]
        or [("x", "none", None, None, None, None, None, None, None)], schemas.EXECUTIONS)
    sources = spark.createDataFrame(
        [(n, None, None, "SharePointList", None, None) for n in sharepoint]
        or [("none", None, None, "Sql", None, None)], schemas.JOB_SOURCES)
    stats = fr.cycle_stats(runs, BASE_TIME)
    pending = fr.pending_jobs(defs, stats)
    blocked = {r["job_name"] for r in fr.blocked_jobs(pending, edge_df, stats).collect()}
    unblocked = {r["job_name"] for r in fr.unblocked_jobs(pending, edge_df, stats).collect()}
    pend = {r["job_name"] for r in pending.collect()}
    assert pend == set(names) - done
    assert blocked | unblocked == pend and not blocked & unblocked
    flagged = fr.flag_sharepoint(fr.unblocked_jobs(pending, edge_df, stats), sources)
    ready = {r["job_name"] for r in fr.ready_jobs(flagged, limit).collect()}
    admitted = ready & sharepoint
    assert len(admitted) == min(limit, len(unblocked & sharepoint))
    assert ready - sharepoint == unblocked - sharepoint
