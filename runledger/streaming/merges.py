"""Structured Streaming versions of the run-history and latest-state merges.

The merges into run history and latest state keep what they need to know of
all calls so far in tables beside the result: for each run or job its first
and last call by ``seq``. A micro-batch adds its calls to these and writes the
parts of ``executions`` (by start date) and ``jobs`` (by a hash of the name)
that they touch; all other parts keep their files. No call is too late, and
nothing grows in memory. A replayed micro-batch overwrites its own output, and
a restart resumes from the checkpoint.

The stream of pipeline events into the latest state keeps one row per job in
Spark's state store, and writes the rows that a micro-batch changes to a
change log, which is applied to the base table when it is read.

Because every part of the state is chosen by ``seq``, the tables equal the
batch merges of all calls in ``seq`` order whatever the micro-batch split or
the arrival order of the landed files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runledger.functions.columns import key
from runledger.functions.timecols import ts_lit
from runledger.operators import merges as m
from runledger.operators.graph import materialize
from runledger.streaming.store import PartTable

JOB_PARTS = 64
NO_DATE = "none"
EVENT_STATUS_STATE = "event_status_state"

_COMMITS = T.StructType([T.StructField("batch_id", T.LongType(), False)])


class ChangeLog:
    """Per-micro-batch folders of changed state rows, with commit markers.

    ``<root>/<table>/batch=<id>`` holds the rows a micro-batch changed;
    ``<root>/_commits/<table>`` lists the batches fully written. Readers only
    see committed batches, so a half-written folder of a failed attempt is
    invisible until its replay overwrites and commits it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def writer(self, table: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")
            marker = self.spark.createDataFrame([(int(batch_id),)], _COMMITS)
            marker.write.mode("append").parquet(f"{self.root}/_commits/{table}")
        return write

    def last_committed(self, table: str) -> int | None:
        try:
            commits = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/_commits/{table}")
        except AnalysisException:
            return None
        top = commits.agg(F.max("batch_id")).first()[0]
        return None if top is None else int(top)

    def read(self, table: str) -> DataFrame | None:
        """All committed change rows of ``table`` (with their ``batch`` column)."""
        last = self.last_committed(table)
        if last is None:
            return None
        rows = self.spark.read.parquet(f"{self.root}/{table}")
        return rows.where(F.col("batch") <= last)


def _start(frame: DataFrame, log: ChangeLog, table: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("update")
              .foreachBatch(log.writer(table))
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- tables that a stream keeps current ---------------------------------------------

def start_date() -> Column:
    """The part of the run history that a run is in."""
    return F.coalesce(F.to_date("start_time").cast("string"), F.lit(NO_DATE))


def job_part() -> Column:
    return F.pmod(F.xxhash64(key("job_name")), F.lit(JOB_PARTS)).cast("string")


def _parts(df: DataFrame, part: Column) -> list[str]:
    return [row[0] for row in df.select(part).distinct().collect()]


def _with(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.unionByName(new)


class RunTables:
    """The run history and the latest state, kept current under one root folder.

    ``executions`` and ``jobs`` are the tables at the start. Parts that no
    call touched are still read from them.
    """

    def __init__(self, spark: SparkSession, root: str, executions: DataFrame, jobs: DataFrame | None = None):
        self.base_executions, self.base_jobs = executions, jobs
        for name in ("executions", "jobs", "run_calls", "job_calls", "starts", "finishes"):
            setattr(self, name, PartTable(spark, f"{root.rstrip('/')}/{name}"))

    def current_executions(self) -> DataFrame:
        return self._current(self.executions, self.base_executions.select(*m.EXECUTION_COLUMNS), start_date())

    def current_jobs(self) -> DataFrame:
        return self._current(self.jobs, self.base_jobs.select(*m.JOB_COLUMNS).distinct(), job_part())

    @staticmethod
    def _current(table: PartTable, base: DataFrame, part: Column) -> DataFrame:
        touched = list(table.versions())
        return _with(table.read(), base.where(~part.isin(touched))) if touched else base

    def runs_started(self, dates: list[str]) -> DataFrame:
        """The runs of these dates in the table at the start; the scan skips what lies outside."""
        runs = self.base_executions.where(start_date().isin(dates))
        if NO_DATE in dates:
            return runs
        return runs.where((F.col("start_time") >= ts_lit(min(dates))) & (F.to_date("start_time") <= F.lit(max(dates))))

    def add_observations(self, calls: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of observations into the run history."""
        single = F.when(F.col("start_time").isNull(), F.col("seq"))
        new = materialize(m.named_runs(calls).withColumn("single", single)
                          .groupBy(key("job_name").alias("_k"), "start_time", "single")
                          .agg(*m.observation_upsert_aggs()))
        dates = _parts(new, start_date())
        if not dates:
            return
        known = _with(self.run_calls.read(dates, batch_id), new).groupBy("_k", "start_time", "single").agg(
            *m.collapse_observation_aggs())
        known = self.run_calls.write(known, start_date(), dates, batch_id)
        merged = m.apply_observation_upserts(self.runs_started(dates), known.where("single IS NULL"))
        runs = merged.unionByName(m.inserted_runs(known.where("single IS NOT NULL")))
        self.executions.write(runs, start_date(), dates, batch_id)

    def add_status_calls(self, calls: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of observations into the latest state."""
        part = F.pmod(F.xxhash64("_k"), F.lit(JOB_PARTS)).cast("string")
        new = materialize(m.status_upserts(calls))
        parts = _parts(new, part)
        if not parts:
            return
        known = m.collapse_status_upserts(_with(self.job_calls.read(parts, batch_id), new))
        known = self.job_calls.write(known, part, parts, batch_id)
        jobs = m.apply_status_upserts(self.base_jobs.where(job_part().isin(parts)), known)
        self.jobs.write(jobs, job_part(), parts, batch_id)

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of pipeline events into the run history.

        Events close runs of any date. The dates to rewrite are those of the
        started runs and of all runs with the id of a finish.
        """
        new_starts, new_finishes = materialize(m.started_runs(events)), materialize(
            m.finish_summary(events).where(F.col("execution_id").isNotNull()))
        part = F.pmod(F.xxhash64("execution_id"), F.lit(JOB_PARTS)).cast("string")
        parts, dates = _parts(new_finishes, part), _parts(new_starts, start_date())
        if parts:
            self.finishes.write(m.collapse_finish_summaries(_with(self.finishes.read(parts, batch_id), new_finishes)),
                                part, parts, batch_id)
        if dates:
            self.starts.write(_with(self.starts.read(dates, batch_id), new_starts).dropDuplicates(["_ins"]),
                              start_date(), dates, batch_id)
        starts, finishes = self.starts.read(before=batch_id + 1), self.finishes.read(before=batch_id + 1)
        runs = self.base_executions.select(*m.EXECUTION_COLUMNS, F.lit(None).cast("long").alias("_ins"))
        runs = runs if starts is None else runs.unionByName(starts)
        closed = _parts(runs.join(new_finishes.select("execution_id"), "execution_id", "left_semi"), start_date())
        dates = sorted({*dates, *closed})
        if dates:
            touched = runs.where(start_date().isin(dates))
            closing = new_finishes if finishes is None else finishes
            self.executions.write(m.close_runs(touched, closing), start_date(), dates, batch_id)


def _start_merge(feed: DataFrame, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_observations(feed: DataFrame, tables: RunTables, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of run observations into history and latest state."""
    def merge(calls: DataFrame, batch_id: int) -> None:
        calls = materialize(calls)
        tables.add_observations(calls, batch_id)
        tables.add_status_calls(calls, batch_id)
    return _start_merge(feed, merge, f"{checkpoint.rstrip('/')}/observations", available_now)


def stream_lifecycle_runs(feed: DataFrame, tables: RunTables, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start keeping the run history current from a stream of pipeline events."""
    return _start_merge(feed, tables.add_events, f"{checkpoint.rstrip('/')}/events", available_now)


# ---- pipeline events -> latest state ------------------------------------------------

def stream_job_status(feed: DataFrame, log: ChangeLog, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start maintaining per-job latest state from pipeline events (one state
    row per job in the state store)."""
    state = (m.named_lifecycle_actions(feed).groupBy(key("job_name").alias("_k"))
             .agg(*m.event_status_aggs()))
    return _start(state, log, EVENT_STATUS_STATE, checkpoint, available_now)


def current_job_status(log: ChangeLog, base_jobs: DataFrame) -> DataFrame:
    rows = log.read(EVENT_STATUS_STATE)
    if rows is None:
        return base_jobs.select(*m.JOB_COLUMNS)
    return m.apply_event_status(base_jobs, m.collapse_event_status(rows.drop("batch")))


def await_all(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
