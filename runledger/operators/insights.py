"""Operational insights built on the core views.

* ``datasource_impact``: per datasource, the jobs that read it and every job
  downstream of those, i.e. what a failing source holds back.
* ``cycle_progress``: definitions completed by each hour since the cutoff,
  to see whether a cycle is on track.
* ``job_duration_drift``: each job's last run against the median of its
  earlier runs, to spot jobs that are slowing down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import equals_ci, key, smallest
from runledger.functions.timecols import add_micros, micros_between, ts_lit
from runledger.operators.graph import downward_arcs, numbered_nodes, reached_sets

MICROS_PER_HOUR = 3_600_000_000
#: Into how many parts the runs of one job are dealt where they meet its last run.
SALTS = 16


def datasource_impact(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Per (datasource type, connection): distinct jobs reading it directly, and
    distinct jobs affected (the readers plus everything downstream, defined or
    not). Unresolved lineage rows (no type and no connection) are left out."""
    reads = (sources.where(F.col("job_name").isNotNull()
                           & (F.col("datasource_type").isNotNull()
                              | F.col("datasource_connection").isNotNull()))
             .select(F.struct("datasource_type", "datasource_connection").alias("src"),
                     key("job_name").alias("dst")))
    arcs = downward_arcs(edges)
    nodes = numbered_nodes(arcs.select(F.explode(F.array("src", "dst")).alias("node"))
                           .unionByName(reads.select(F.col("dst").alias("node"))))
    readers = reads.distinct().withColumnRenamed("dst", "node")
    own = readers.join(nodes, "node").select("src", "block", F.col("bit").alias("bits"), F.lit(1).alias("direct"))
    below = readers.join(reached_sets(arcs, nodes), "node").select("src", "block", "bits", F.lit(0).alias("direct"))
    counts = (own.unionByName(below).groupBy("src", "block")
              .agg(F.bit_or("bits").alias("bits"), F.sum("direct").alias("direct"))
              .groupBy("src").agg(F.sum("direct").alias("direct_jobs"),
                                  F.sum(F.bit_count("bits")).alias("impacted_jobs")))
    return counts.select(F.col("src.datasource_type").alias("datasource_type"),
                         F.col("src.datasource_connection").alias("datasource_connection"),
                         "direct_jobs", "impacted_jobs")


def cycle_progress(defs: DataFrame, executions: DataFrame, cutoff, now) -> DataFrame:
    """Per hour since the cutoff (up to ``now``): definitions whose first ``OK`` run
    of the cycle ended in that hour, the running total, and the share of all
    definitions. Hours with no completion are listed with 0."""
    c, n = ts_lit(cutoff), ts_lit(now)
    first_ok = (executions.where((F.col("end_time") >= c) & (F.col("end_time") <= n)
                                 & equals_ci("result", "ok"))
                .groupBy(key("job_name").alias("_k")).agg(F.min("end_time").alias("done_at")))
    keys = defs.select(key("job_name").alias("_k")).distinct()
    done = (first_ok.join(keys, "_k", "left_semi")
            .select(F.floor(micros_between(c, F.col("done_at")) / F.lit(MICROS_PER_HOUR))
                    .cast("int").alias("hour_index"))
            .groupBy("hour_index").agg(F.count(F.lit(1)).alias("completed_in_hour")))
    spark = defs.sparkSession
    hours = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.greatest(
            F.ceil(micros_between(c, n) / F.lit(MICROS_PER_HOUR)).cast("int") - 1, F.lit(0))))
        .alias("hour_index"))
    total = keys.agg(F.count(F.lit(1)).alias("definitions"))
    running = Window.orderBy("hour_index").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.join(done, "hour_index", "left")
            .withColumn("completed_in_hour", F.coalesce("completed_in_hour", F.lit(0)))
            .withColumn("completed_total", F.sum("completed_in_hour").over(running))
            .withColumn("definitions", total.select("definitions").scalar())
            .select("hour_index",
                    add_micros(c, F.col("hour_index").cast("long") * F.lit(MICROS_PER_HOUR))
                    .alias("hour_start"),
                    F.col("completed_in_hour").cast("long").alias("completed_in_hour"),
                    F.col("completed_total").cast("long").alias("completed_total"),
                    "definitions",
                    F.round(F.col("completed_total") / F.nullif(F.col("definitions"), F.lit(0)),
                            4).alias("completed_share")))


def job_duration_drift(executions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: the most recently started finished run's duration, the number of
    earlier finished runs, their approximate median duration, and the ratio.

    The per-job median is a mergeable sketch (``percentile_approx``), so a job
    with a large share of the history is summarised per task before the
    shuffle instead of being collected into one. For the same reason its runs
    meet the last one in ``SALTS`` parts.
    """
    done = (executions.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                             & (F.col("end_time") >= F.col("start_time")))
            .select(key("job_name").alias("_k"), "job_name", "start_time",
                    (micros_between("start_time", "end_time") / F.lit(1_000_000.0))
                    .alias("seconds")))
    last = done.groupBy("_k").agg(
        F.max_by(F.struct("start_time", "seconds"), F.struct("start_time", "seconds"))
        .alias("last"), smallest("job_name").alias("job_name"))
    salted_last = last.select("_k", F.col("last.start_time").alias("_last_start"),
                              F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    earlier = (done.withColumn("_salt", F.pmod(F.hash("start_time"), F.lit(SALTS)))
               .join(salted_last, ["_k", "_salt"])
               .where(F.col("start_time") < F.col("_last_start"))
               .groupBy("_k").agg(F.count(F.lit(1)).alias("runs_before"),
                                  F.percentile_approx("seconds", 0.5, accuracy)
                                  .alias("median_before_seconds")))
    return (last.join(earlier, "_k")
            .select("job_name", F.col("last.start_time").alias("last_start_time"),
                    F.col("last.seconds").alias("last_seconds"), "runs_before",
                    F.col("median_before_seconds").cast("double").alias("median_before_seconds"),
                    F.round(F.col("last.seconds")
                            / F.nullif(F.col("median_before_seconds"), F.lit(0.0)), 4)
                    .alias("drift_ratio")))
