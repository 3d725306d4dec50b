"""What each wave of a refresh cycle did with the jobs it found ready."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import key


def refresh_wave_history(waves: DataFrame, log: DataFrame) -> DataFrame:
    """One row per wave: its number within the cycle and its ready jobs by outcome.

    An attempt belongs to the latest wave of its cycle that lists its job and
    had begun. Each listing therefore holds from its start to the job's next
    listing, and an attempt joins exactly one. A job counts as launched if any
    attempt was accepted, else as refused, else as skipped, else as undecided.
    """
    order = [F.col("started_at"), F.col("wave_id")]
    numbered = waves.withColumn("wave_number", F.row_number().over(
        Window.partitionBy("execution_id").orderBy(*order)))
    listed = (waves.select("wave_id", "execution_id", "started_at", F.explode("ready_jobs").alias("job"))
              .where(F.col("job").isNotNull())
              .select("wave_id", "execution_id", "started_at", key("job").alias("_k")).distinct()
              .withColumn("until", F.lead("started_at").over(
                  Window.partitionBy("execution_id", "_k").orderBy(*order))))
    post = F.col("phase") == "trigger_refresh_post"
    accepted = F.col("http_status").isNull() | F.col("http_status").startswith("2")
    rank = F.when(post & accepted, 1).when(post, 2).when(F.col("phase") == "trigger_skipped", 3)
    attempts = log.select(F.col("pipeline_run_id").alias("execution_id"), key("job_name").alias("_k"),
                          "logged_at", rank.alias("outcome")).where(F.col("outcome").isNotNull())
    decided = (listed.join(attempts, ["execution_id", "_k"])
               .where((F.col("logged_at") >= F.col("started_at"))
                      & (F.col("until").isNull() | (F.col("logged_at") < F.col("until"))))
               .groupBy("wave_id", "_k").agg(F.min("outcome").alias("outcome")))
    counts = (listed.join(decided, ["wave_id", "_k"], "left").groupBy("wave_id")
              .agg(F.count(F.lit(1)).alias("ready_jobs"),
                   F.count_if(F.col("outcome") == 1).alias("launched_jobs"),
                   F.count_if(F.col("outcome") == 2).alias("refused_jobs"),
                   F.count_if(F.col("outcome") == 3).alias("skipped_jobs"),
                   F.count_if(F.col("outcome").isNull()).alias("undecided_jobs")))
    return (numbered.select("wave_id", "execution_id", "wave_number", "started_at")
            .join(counts, "wave_id", "left")
            .na.fill(0, ["ready_jobs", "launched_jobs", "refused_jobs", "skipped_jobs", "undecided_jobs"]))
