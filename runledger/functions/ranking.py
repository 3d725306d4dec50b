"""Dense 1..n ranking of a whole DataFrame without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
``global_rank`` instead range-partitions and sorts the rows, numbers them
inside each partition, and adds the row count of all earlier partitions.
The per-partition counts are one row per partition, so joining them back
is a broadcast of a size fixed by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.session import work_dir


def global_rank(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """Add an int column ``name`` = position (1-based) of each row in ``order_cols`` order.

    The numbered rows are checkpointed once so that the counts and the rows
    come from the same partitioning (range bounds are sampled per run).
    """
    work_dir(df.sparkSession)
    pid = F.spark_partition_id()
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = (ordered
              .withColumn("_rank_pid", pid)
              .withColumn("_rank_row",
                          F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_rank_pid").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rank_pid", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    ranked = (tagged.join(F.broadcast(offsets), "_rank_pid")
              .withColumn(name, (F.col("_rank_offset") + F.col("_rank_row") + 1).cast("int"))
              .drop("_rank_pid", "_rank_row", "_rank_offset"))
    return ranked


def rank_small(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """``row_number`` over a DataFrame already cut to a few rows by ``limit``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
