"""Carrying renamed and moved items over into the job configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import is_blank, key, utrim

ITEM_FIELDS = {"workspace_id": "workspace_id", "workspace_name": "workspace_name", "object_type": "type",
               "object_name": "display_name"}


def synced_definitions(defs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Definitions with the present names of their items, ``previous_job_name`` and ``outcome``.

    ``missing``: the catalog has no usable item, so nothing changes. ``kept``:
    same job name. ``name taken``: another definition has the new name or would
    get it too, so the old one stays. ``renamed``: the job has its new name.
    """
    usable = catalog.where(~(is_blank("display_name") | is_blank("type") | is_blank("workspace_name")))
    items = usable.select("object_id", F.struct(
        *[utrim(c).alias(name) for name, c in ITEM_FIELDS.items()], utrim("job_name").alias("job_name")).alias("item"))
    found = (defs.join(items, "object_id", "left")
             .withColumns({"_old": key("job_name"), "_new": key("item.job_name")}))
    renames = found.where("_new != _old").groupBy("_new").agg(F.count("*").alias("_wanted_by"))
    holders = found.select(F.col("_old").alias("_new"), F.lit(True).alias("_held")).distinct()
    found = found.join(renames, "_new", "left").join(holders, "_new", "left")
    outcome = (F.when(F.col("item").isNull(), "missing").when(F.col("_new") == F.col("_old"), "kept")
               .when(F.col("_held") | (F.col("_wanted_by") > 1), "name taken").otherwise("renamed"))
    found = found.withColumns({"outcome": outcome, "previous_job_name": F.col("job_name")})
    current = {name: F.when(F.col("item").isNull(), F.col(name)).otherwise(F.col(f"item.{name}"))
               for name in ITEM_FIELDS}
    current["job_name"] = F.when(F.col("outcome") == "renamed", F.col("item.job_name")).otherwise(F.col("job_name"))
    return found.withColumns(current).select("previous_job_name", *defs.columns, "outcome")


def synced_edges(edges: DataFrame, synced: DataFrame) -> DataFrame:
    """Edges with the new names of renamed jobs; edges that become equal count once.

    Edges that no new name touches stay as they are.
    """
    renamed = synced.where("outcome = 'renamed'").select(
        key("previous_job_name").alias("_old"), F.col("job_name").alias("_name"))
    ends = edges
    for end, new in (("job_name", "_job"), ("precedent_job_name", "_precedent")):
        ends = (ends.withColumn("_old", key(end))
                .join(renamed.withColumnRenamed("_name", new), "_old", "left").drop("_old"))
    ends = ends.withColumns({"_jk": key(F.coalesce("_job", "job_name")),
                             "_pk": key(F.coalesce("_precedent", "precedent_job_name"))})
    touched = F.col("_job").isNotNull() | F.col("_precedent").isNotNull()
    changed = (ends.groupBy("_jk", "_pk")
               .agg(F.max(touched).alias("_touched"), F.coalesce(F.max("_job"), F.min("job_name")).alias("job_name"),
                    F.coalesce(F.max("_precedent"), F.min("precedent_job_name")).alias("precedent_job_name"))
               .where("_touched"))
    return (ends.join(changed, ["_jk", "_pk"], "left_anti").select(*edges.columns)
            .unionByName(changed.select(*edges.columns)))
