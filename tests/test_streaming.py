"""Streams equal their batch merges, whatever the split, arrival order or restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from runledger import schemas
from runledger.operators import merges as m
from runledger.sources.tables import TableSet
from runledger.streaming import merges as sm
from runledger.streaming.feeds import read_feed
from tests.conftest import sf_dir
from tests.oracle import sort_key, spark_rows

BASE = sf_dir("sf0.01")


def split_feed(table: str, parts: int) -> list:
    """The feed's rows cut into ``parts`` slices by seq, as Arrow tables."""
    data = pq.read_table(os.path.join(BASE, f"{table}.parquet")).sort_by("seq")
    size = -(-data.num_rows // parts)
    return [data.slice(i * size, size) for i in range(parts)]


def same(a, b):
    assert sorted(spark_rows(a), key=sort_key) == sorted(spark_rows(b), key=sort_key)


def run_two_sessions(spark, table, schema, start_fn, order, tables=None):
    """Land slices in ``order``: half, stop, the rest, restart from the checkpoint."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    slices = split_feed(table, len(order))
    changes = os.path.join(root, "changes")
    log = sm.RunTables(spark, changes, *tables) if tables else sm.ChangeLog(spark, changes)
    checkpoint = os.path.join(root, "checkpoints")
    half = len(order) // 2
    for step, group in enumerate((order[:half], order[half:])):
        for idx in group:
            pq.write_table(slices[idx], os.path.join(feed_dir, f"part-{step}-{idx}.parquet"))
        feed = read_feed(spark, feed_dir, schema, max_files_per_trigger=1)
        sm.await_all(start_fn(feed, log, checkpoint))
    return log


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [2, 0, 3, 1]])
def test_observation_stream_equals_batch(spark, order):
    t = TableSet(spark, BASE)
    tables = run_two_sessions(spark, "run_observations", schemas.RUN_OBSERVATIONS,
                              sm.stream_observations, order, (t.executions, t.jobs))
    assert max(tables.executions.versions().values()) == len(order) - 1
    same(tables.current_executions(), m.register_observations(t.executions, t.run_observations))
    same(tables.current_jobs(), m.merge_job_status(t.jobs, t.run_observations))


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]])
def test_lifecycle_stream_equals_batch(spark, order):
    t = TableSet(spark, BASE)
    tables = run_two_sessions(spark, "lifecycle_events", schemas.LIFECYCLE_EVENTS,
                              sm.stream_lifecycle_runs, order, (t.executions,))
    same(tables.current_executions(), m.lifecycle_logging(t.executions, t.lifecycle_events))


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_job_status_stream_equals_batch(spark, order):
    t = TableSet(spark, BASE)
    empty = spark.createDataFrame([], schemas.JOBS)
    log = run_two_sessions(spark, "lifecycle_events", schemas.LIFECYCLE_EVENTS,
                           sm.stream_job_status, order)
    same(sm.current_job_status(log, empty), m.job_status_from_events(empty, t.lifecycle_events))
    same(sm.current_job_status(log, t.jobs), m.job_status_from_events(t.jobs, t.lifecycle_events))


def test_batches_write_only_the_dates_they_touch(spark):
    t = TableSet(spark, BASE)
    tables = sm.RunTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), t.executions, t.jobs)
    calls = t.run_observations
    cut = calls.selectExpr("percentile_approx(seq, 0.9)").first()[0]
    tables.add_observations(calls.where(f"seq <= {cut}"), 0)
    before = tables.executions.versions()
    late = calls.where(f"seq > {cut}")
    for _ in range(2):  # the second time replays the batch
        tables.add_observations(late, 1)
        touched = {r[0] for r in m.named_runs(late).select(sm.start_date()).distinct().collect()}
        after = tables.executions.versions()
        assert set(before) - touched
        assert {date for date, batch in after.items() if batch == 1} == touched
        assert all(after[date] == batch for date, batch in before.items() if date not in touched)
        same(tables.current_executions(), m.register_observations(t.executions, calls))
    tables.add_observations(calls.where("false"), 2)
    assert tables.executions.versions() == after


def test_replayed_batch_overwrites_its_output(spark):
    log = sm.ChangeLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    write = log.writer("t")
    write(spark.range(5), 0)
    write(spark.range(2), 0)
    write(spark.range(3), 1)
    assert log.read("t").count() == 5
    assert log.last_committed("t") == 1
