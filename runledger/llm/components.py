"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import save


def _lowest(links: DataFrame) -> DataFrame:
    """For every node, the lowest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) for every linked node.

    ``links`` has the long columns ``a`` and ``b``. Alternates two steps: all
    higher neighbours of a node move to the lowest one, then all lower ones
    do. A few passes leave a star around each component's lowest node. No
    node's neighbours meet in one task.
    """
    stars = save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    while True:
        leading = stars.select(F.col("b").alias("a")).distinct()
        twice = stars.groupBy("a").count().where("count > 1").select("a")
        if stars.join(leading, "a", "left_semi").select("a").unionAll(twice).isEmpty():
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = (both.join(_lowest(both), "a").where("b > a AND b != low")
                  .select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .unionByName(_lowest(both).where("a != low").select("a", F.col("low").alias("b"))).distinct())
        lower = (higher.join(_lowest(higher), "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        stars = save(lower, "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``found`` after further ``links``.

    Only the links between components are followed, so the passes cost what
    the new links do, not what all links together would.
    """
    of_a = found.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
    of_b = found.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    between = (links.join(of_a, "a", "left").join(of_b, "b", "left")
               .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    joined = connected_components(between)
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    return save(found.join(moved, "component", "left")
                .select("node", F.coalesce("lowest", "component").alias("component"))
                .unionByName(joined.join(found, "node", "left_anti")), "components")
