"""Streaming jobs over a folder of tables.

Each reads its change feed as a stream (one micro-batch per landed file),
runs it to the end of the available data, and returns the current table.
Checkpoints and the tables or change log of each batch go to a new folder of the
shared work area; starting the same job again over that folder continues
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.session import run_dir
from runledger.sources.tables import TableSet
from runledger.streaming import merges as sm
from runledger.streaming.feeds import table_feed


def _log(spark: SparkSession, label: str) -> tuple[sm.ChangeLog, str]:
    root = run_dir(spark, label)
    return sm.ChangeLog(spark, f"{root}/changes"), f"{root}/checkpoints"


def stream_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    root = run_dir(spark, "observation-stream")
    tables = sm.RunTables(spark, root, t.executions, t.jobs)
    sm.await_all(sm.stream_observations(table_feed(spark, base_dir, "run_observations"), tables,
                                        f"{root}/checkpoints"))
    return tables.current_executions()


def stream_lifecycle_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    root = run_dir(spark, "lifecycle-stream")
    tables = sm.RunTables(spark, root, t.executions)
    sm.await_all(sm.stream_lifecycle_runs(table_feed(spark, base_dir, "lifecycle_events"), tables,
                                          f"{root}/checkpoints"))
    return tables.current_executions()


def stream_job_status(spark: SparkSession, base_dir: str) -> DataFrame:
    log, checkpoint = _log(spark, "status-stream")
    sm.await_all(sm.stream_job_status(table_feed(spark, base_dir, "lifecycle_events"),
                                      log, checkpoint))
    return sm.current_job_status(log, spark.createDataFrame([], schemas.JOBS))
