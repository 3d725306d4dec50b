"""Sums over all spans that lie inside a range, without comparing each span with each range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.timeparts import running_sum

#: A node of one level holds 2**6 nodes of the level below.
FANOUT_BITS = 6
#: Ends of spans that are summed up together.
PART = 1024


def sums_inside(spans: DataFrame, ranges: DataFrame, places: int) -> DataFrame:
    """``id``, ``kind`` and ``total``: the sum of ``n`` over the spans of that kind inside the range ``id``.

    ``spans`` has ``kind``, ``first``, ``last`` and ``n``; ``ranges`` has
    ``id``, ``kind``, ``first`` and ``end``. A span is inside when it begins at
    ``first`` or later and ``last`` is before ``end``. All are whole numbers
    from 1 to ``places``. Ranges without spans may be missing.

    The places form a tree of few levels. A span counts in one node of each
    level, by where it begins. A range asks the nodes that together hold all
    places from its first one on, each for the spans that end in time. So the
    rows grow with the spans and the ranges, not with their product.
    """
    levels = [level for level in range(11) if places >> (FANOUT_BITS * level)]
    held, asked = [], []
    for level in levels:
        shift, own_level = FANOUT_BITS * level, F.lit(level).alias("level")
        before = F.shiftright(F.col("first") - 1, shift)
        held.append(F.struct(own_level, F.shiftright("first", shift).alias("node")))
        # The later nodes below the same parent, as far as the range goes.
        begin = before + 1
        stop = F.least(before.bitwiseOR(F.lit((1 << FANOUT_BITS) - 1)), F.shiftright(F.col("end") - 1, shift))
        asked.append(F.when(begin <= stop, F.transform(
            F.sequence(begin, stop), lambda node: F.struct(own_level, node.alias("node")))))
    nothing = F.array().cast("array<struct<level:int,node:bigint>>")
    points = spans.select("kind", F.col("last").alias("at"), "n", F.inline(F.array(*held)))
    asks = (ranges.where("first < end")
            .select("id", "kind", (F.col("end") - 1).alias("at"), F.lit(0).cast("long").alias("n"),
                    F.inline(F.flatten(F.array(*[F.coalesce(nodes, nothing) for nodes in asked])))))
    summed = running_sum(points.unionByName(asks, allowMissingColumns=True), ["kind", "level", "node"],
                         "at", "n", "total", PART)
    return summed.where("id IS NOT NULL").groupBy("id", "kind").agg(F.sum("total").alias("total"))
