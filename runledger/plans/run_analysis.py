"""Run-history analyses and repair over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.operators import run_analysis as ra
from runledger.session import run_dir
from runledger.sources.sinks import read_back, write_table
from runledger.sources.tables import TableSet


def clean_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run history with every run once, as written to a new table."""
    path = write_table(ra.clean_run_history(TableSet(spark, base_dir).executions),
                       f"{run_dir(spark, 'clean-history')}/executions")
    return read_back(spark, path, schemas.EXECUTIONS)


def failure_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ra.failure_causes(TableSet(spark, base_dir).executions)


def job_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ra.job_outages(TableSet(spark, base_dir).executions)


def launch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return ra.launch_outcomes(t.refresh_attempt_log, t.executions)


def run_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return ra.run_inputs(t.executions, t.refresh_job_precedence)


def cycle_critical_path(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return ra.cycle_critical_path(t.executions, t.refresh_job_precedence)


def datasource_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return ra.datasource_peaks(t.refresh_job_sources, t.executions)
