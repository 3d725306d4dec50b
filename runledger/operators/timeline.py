"""Concurrency timelines: how many runs were in progress at each minute.

The axis has ``points`` instants ``step`` apart ending at ``now`` (not aligned
to minute boundaries). A run ``[start, end)`` is in progress at ``t`` when
``start <= t`` and ``end`` is null or later than ``t``; runs that began
before the axis count, open runs never end, and runs without a start are
ignored. Instants are compared in UTC.

Instead of joining every run with every point (a nested loop), each run is
reduced to the index range ``[lo, hi]`` of points it covers, turned into
``+1`` at ``lo`` and ``-1`` at ``hi + 1``, summed per index with map-side
partial aggregation, and integrated by a running sum over the bounded axis.
The work is linear in the number of runs, whatever their lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key
from runledger.functions.timecols import ceil_div, micros_between, to_local, ts_lit

AXIS_POINTS = 1440
STEP_MICROS = 60_000_000


def _axis_start(now, points: int, step_micros: int):
    return F.timestamp_add("MICROSECOND", F.lit(-(points - 1) * step_micros), ts_lit(now))


def time_axis(spark: SparkSession, now, points: int = AXIS_POINTS,
              step_micros: int = STEP_MICROS) -> DataFrame:
    """``(point_index, point_utc)`` for the ``points`` instants ending at ``now``."""
    start = _axis_start(now, points, step_micros)
    return spark.range(points).select(
        F.col("id").cast("int").alias("point_index"),
        F.timestamp_add("MICROSECOND", F.col("id") * F.lit(step_micros), start)
        .alias("point_utc"))


def covered_ranges(executions: DataFrame, now, points: int = AXIS_POINTS,
                   step_micros: int = STEP_MICROS) -> DataFrame:
    """Each run's covered point indexes ``[lo, hi]``, clipped to the axis; runs
    covering no point are dropped. Keeps the other run columns."""
    start = _axis_start(now, points, step_micros)
    lo = ceil_div(micros_between(start, F.col("start_time")), step_micros)
    hi = F.when(F.col("end_time").isNull(), F.lit(points - 1)).otherwise(
        ceil_div(micros_between(start, F.col("end_time")), step_micros) - 1)
    # Literal bounds first: Parquet skips row groups of runs that ended before
    # the axis or started after it, so only about one day of history is read.
    overlaps = ((F.col("start_time") <= ts_lit(now))
                & (F.col("end_time").isNull() | (F.col("end_time") > start)))
    return (executions.where(F.col("start_time").isNotNull() & overlaps)
            .withColumn("lo", F.greatest(lo, F.lit(0)))
            .withColumn("hi", F.least(hi, F.lit(points - 1)))
            .where(F.col("lo") <= F.col("hi")))


def _deltas(ranges: DataFrame, *carry: str) -> DataFrame:
    bounds = F.array(F.struct(F.col("lo").alias("idx"), F.lit(1).alias("d")),
                     F.struct((F.col("hi") + 1).alias("idx"), F.lit(-1).alias("d")))
    return ranges.select(*carry, F.inline(bounds))


def active_runs(executions: DataFrame, now, name: str = "active_runs",
                points: int = AXIS_POINTS, step_micros: int = STEP_MICROS) -> DataFrame:
    """``(point_index, point_utc, <name>)`` for every axis point (0 when idle)."""
    spark = executions.sparkSession
    changes = (_deltas(covered_ranges(executions, now, points, step_micros))
               .groupBy(F.col("idx").alias("point_index"))
               .agg(F.sum("d").alias("_d")))
    running = Window.orderBy("point_index").rowsBetween(Window.unboundedPreceding, 0)
    return (time_axis(spark, now, points, step_micros)
            .join(changes, "point_index", "left")
            .select("point_index", "point_utc",
                    F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(running).cast("long")
                    .alias(name)))


def active_failed_runs(executions: DataFrame, now, points: int = AXIS_POINTS,
                       step_micros: int = STEP_MICROS) -> DataFrame:
    """As ``active_runs``, counting only runs whose result is ``Error``."""
    failed = executions.where(equals_ci("result", "error"))
    return active_runs(failed, now, "active_failed_runs", points, step_micros)


def timeline_page(executions: DataFrame, now, tz: str, points: int = AXIS_POINTS,
                  step_micros: int = STEP_MICROS) -> DataFrame:
    """Active and failed runs per axis point, with the point and the axis bounds in ``tz``."""
    start = _axis_start(now, points, step_micros)
    failed = active_failed_runs(executions, now, points, step_micros).drop("point_utc")
    return (active_runs(executions, now, "active_runs", points, step_micros).join(failed, "point_index")
            .select("point_utc", to_local("point_utc", tz).alias("point_local"),
                    to_local(start, tz).alias("axis_min_local"),
                    to_local(ts_lit(now), tz).alias("axis_max_local"), "active_runs", "active_failed_runs"))


def active_runs_by_job(executions: DataFrame, now, points: int = AXIS_POINTS,
                       step_micros: int = STEP_MICROS) -> DataFrame:
    """``(job_name, point_index, active_runs)`` for every job and point with at least
    one run in progress; empty cells are omitted.

    Changes are summed per (job, index) first, so each window partition holds
    at most ``points + 1`` rows however many runs a job has; constant
    stretches are then expanded to their points. A job is shown under the
    smallest spelling among its runs on the axis, the same at every point.
    """
    ranges = covered_ranges(executions, now, points, step_micros).withColumn(
        "_k", key("job_name"))
    # At most points + 1 change rows per job survive the sum. They are
    # hash-partitioned by job with an explicit partition count: adaptive
    # execution would otherwise fold this small stage into a few tasks right
    # before the expansion to points multiplies it.
    partitions = int(executions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = (_deltas(ranges, "_k", "job_name").groupBy("_k", "idx")
               .agg(F.sum("d").alias("d"), F.min("job_name").alias("job_name"))
               .repartition(partitions, "_k"))
    by_job = Window.partitionBy("_k").orderBy("idx")
    stretches = (changes
                 .withColumn("cnt", F.sum("d").over(by_job.rowsBetween(
                     Window.unboundedPreceding, 0)))
                 .withColumn("until", F.lead("idx").over(by_job))
                 .withColumn("job_name", F.min("job_name").over(Window.partitionBy("_k")))
                 .where((F.col("cnt") > 0) & F.col("until").isNotNull()))
    return stretches.select(
        "job_name", F.explode(F.sequence(F.col("idx"), F.col("until") - 1)).alias("point_index"),
        F.col("cnt").cast("long").alias("active_runs")).withColumn(
        "point_index", F.col("point_index").cast("int")).select("job_name", "point_index", "active_runs")
