"""Running values along time for keys of any size.

A window over a whole key puts all of its rows into one task. Here the rows
of a key are cut into parts of equal time. Each part has its own window, and
what the earlier parts add comes from a summary with one row per key and part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.timecols import floor_div

DAY = 86_400_000_000


def latest_at(rows: DataFrame, keys: list[str], at: str, value: str, name: str,
              strict: bool = False, part: int = DAY) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same keys whose ``at`` is
    not later, or with ``strict`` earlier, than the row's own.

    ``at`` is a long and not null. Values must rise with ``at``, so begin them
    with it; null ones are skipped. Keys must not be null. Negate ``at`` to
    look for the next value instead of the last.
    """
    return _running(rows, keys, at, F.max(value), F.max("_summary"), name, -1 if strict else 0, part,
                    lambda here, before: F.coalesce(here, before))


def running_sum(rows: DataFrame, keys: list[str], at: str, value: str, name: str, part: int = DAY) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same keys up to ``at``, ties included."""
    return _running(rows, keys, at, F.sum(value), F.sum("_summary"), name, 0, part,
                    lambda here, before: here + F.coalesce(before, F.lit(0)))


def _running(rows: DataFrame, keys: list[str], at: str, within: Column, across: Column, name: str,
             last: int, part: int, combine) -> DataFrame:
    cut = rows.withColumn("_part", floor_div(F.col(at), part))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy(*keys, "_part").agg(within.alias("_summary"))
              .select(*keys, "_part", across.over(earlier).alias("_before")))
    here = Window.partitionBy(*keys, "_part").orderBy(at).rangeBetween(Window.unboundedPreceding, last)
    return (cut.withColumn("_here", within.over(here)).join(before, [*keys, "_part"])
            .withColumn(name, combine(F.col("_here"), F.col("_before"))).drop("_part", "_here", "_before"))
