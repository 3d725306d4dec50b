"""Insight reports over a folder of tables: source impact, cycle progress and
duration drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.operators import freshness as fr
from runledger.operators import insights as ins
from runledger.operators import upstream as up
from runledger.plans.cycle import AS_OF, Cycle
from runledger.sources.tables import TableSet


def datasource_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return ins.datasource_impact(t.refresh_job_sources, t.refresh_job_precedence)


def cycle_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    cutoff = fr.cutoff_instant(fr.current_cutoff(t.control_requests, AS_OF))
    return ins.cycle_progress(t.refresh_jobs, t.executions, cutoff, AS_OF)


def job_duration_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return ins.job_duration_drift(TableSet(spark, base_dir).executions)


def data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return up.data_freshness(t.refresh_jobs, t.refresh_job_precedence, t.executions)


def completion_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    cyc = Cycle(spark, base_dir)
    return up.completion_forecast(cyc.pending(), cyc.tables.refresh_job_precedence,
                                  cyc.stats.where("successes > 0").select("_k"), cyc.executions)
