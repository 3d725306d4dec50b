"""The item catalog, built from landed workspace and item listing pages.

Listing pages name their list differently (``workspaces`` or ``value`` for
workspaces, ``itemEntities`` or ``value`` for items); the first present key
wins and an empty array counts as present. The catalog keeps one row per
item id, taken from the latest landed element, named
``display name - type - workspace name``.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger import schemas
from runledger.functions.columns import key
from runledger.functions.ranking import global_rank
from runledger.sources.payloads import is_json_object, parse

REFRESHABLE_TYPES = ("Dataflow", "DataPipeline", "Notebook", "SemanticModel")
LISTING_COLUMNS = ["payload_id", "kind", "position", "id", "name", "type", "workspace_id"]
CATALOG_COLUMNS = ["object_id", "display_name", "type", "workspace_id", "workspace_name",
                   "job_name"]


def listing_rows(payloads: DataFrame) -> DataFrame:
    """One row per element of every readable workspace or item page, with the
    page's ``landed_at`` kept for picking the latest element."""
    pages = payloads.where(F.col("kind").isin("workspaces", "items") & is_json_object("body"))
    p = parse("body", schemas.LISTING_PAGE)
    elements = (F.when(F.col("kind") == "workspaces",
                       F.coalesce(p["workspaces"], p["value"]))
                .otherwise(F.coalesce(p["itemEntities"], p["value"])))
    exploded = pages.select("payload_id", "kind", "landed_at",
                            F.col("workspace_id").alias("_row_ws"),
                            F.posexplode(elements).alias("pos", "e"))
    return exploded.select(
        "payload_id", "kind", F.col("pos").cast("int").alias("position"),
        F.col("e.id").alias("id"), F.coalesce("e.name", "e.displayName").alias("name"),
        F.col("e.type").alias("type"),
        F.coalesce("e.workspaceId", "_row_ws").alias("workspace_id"), "landed_at")


def listing_elements(payloads: DataFrame) -> DataFrame:
    return listing_rows(payloads).select(*LISTING_COLUMNS)


def _latest(col_order=("landed_at", "payload_id", "position")):
    return F.struct(*[F.col(c) for c in col_order])


def workspace_list(rows: DataFrame) -> DataFrame:
    """Catalogued workspaces: personal ones dropped (untyped kept), one row per id
    from the latest landed element."""
    ws = rows.where((F.col("kind") == "workspaces") & F.col("id").isNotNull()
                    & ~F.coalesce(F.col("type") == "Personal", F.lit(False)))
    return (ws.groupBy(F.col("id").alias("workspace_id"))
            .agg(F.max_by(F.struct(F.col("name").alias("workspace_name"), "type"), _latest())
                 .alias("w"))
            .select("workspace_id", "w.workspace_name", "w.type"))


def build_catalog(rows: DataFrame) -> DataFrame:
    """One row per item of a catalogued workspace (apps excluded), latest element wins."""
    ws = workspace_list(rows).select("workspace_id", "workspace_name")
    items = (rows.where((F.col("kind") == "items") & F.col("id").isNotNull()
                        & ~F.coalesce(F.col("type") == "App", F.lit(False)))
             .join(ws, "workspace_id"))
    latest = (items.groupBy(F.col("id").alias("object_id"))
              .agg(F.max_by(F.struct(F.col("name").alias("display_name"), "type",
                                     "workspace_id", "workspace_name"), _latest()).alias("i")))
    return latest.select(
        "object_id", "i.display_name", "i.type", "i.workspace_id", "i.workspace_name",
        F.concat_ws(" - ", "i.display_name", "i.type", "i.workspace_name").alias("job_name"))


def candidate_items(catalog: DataFrame, types=REFRESHABLE_TYPES, search: str | None = None
                    ) -> DataFrame:
    """Items the job picker offers: refreshable types, no staging items, and an
    optional case-insensitive name search."""
    keep = (F.col("type").isin(*types)
            & ~F.coalesce(F.lower("display_name").contains("staging"), F.lit(False)))
    if search:
        keep = keep & F.coalesce(F.lower("display_name").contains(search.lower()), F.lit(False))
    return catalog.where(keep)


def registered_items(catalog: DataFrame, defs: DataFrame) -> DataFrame:
    """1 when a definition (deleted ones included) has the item's job name, else 0."""
    known = defs.select(key("job_name").alias("_k")).distinct().withColumn("_hit", F.lit(1))
    return (catalog.withColumn("_k", key("job_name")).join(known, "_k", "left")
            .select("object_id", "job_name",
                    F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("is_in_refresh_jobs")))


def picker_items(catalog: DataFrame, defs: DataFrame, types=REFRESHABLE_TYPES,
                 search: str | None = None) -> DataFrame:
    """Candidate items that have no definition yet (what the job picker offers)."""
    flags = registered_items(catalog, defs).where(F.col("is_in_refresh_jobs") == 0)
    return candidate_items(catalog, types, search).join(flags.select("object_id"), "object_id",
                                                       "left_semi")


def picker_filters(items: DataFrame) -> DataFrame:
    """What the picker's two lists, ``type`` and ``workspace_name``, still offer.

    One row per list, choice in the other list (``has_choice`` false: none) and
    offered value, with the number of items behind it. A null workspace name
    is a value like any other.
    """
    def offered(shown: str, other: str):
        return [F.struct(F.lit(shown).alias("filter"), F.lit(chosen).alias("has_choice"),
                         (F.col(other) if chosen else F.lit(None).cast("string")).alias("chosen"),
                         F.col(shown).alias("value")) for chosen in (False, True)]

    rows = F.array(*offered("type", "workspace_name"), *offered("workspace_name", "type"))
    return (items.select(F.inline(rows)).groupBy("filter", "has_choice", "chosen", "value")
            .agg(F.count(F.lit(1)).alias("item_count")))


def items_by_type(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy("type").agg(F.count(F.lit(1)).alias("item_count"))
            .orderBy(F.col("type").asc_nulls_first()))


def resolve_item_names(defs: DataFrame, rows: DataFrame) -> DataFrame:
    """Resolve each definition's workspace and item names to listed ids.

    The first listed element (page, then position) with the exact name wins.
    Unresolved names give ``workspace not found`` or ``item not found``.
    """
    order = F.struct("payload_id", "position")
    ws = (rows.where(F.col("kind") == "workspaces")
          .groupBy(F.col("name").alias("workspace_name"))
          .agg(F.min_by("id", order).alias("resolved_workspace_id")))
    items = (rows.where(F.col("kind") == "items")
             .groupBy(F.col("workspace_id").alias("resolved_workspace_id"),
                      F.col("name").alias("object_name"), F.col("type").alias("object_type"))
             .agg(F.min_by("id", order).alias("resolved_object_id")))
    j = (defs.join(ws, "workspace_name", "left")
         .join(items, ["resolved_workspace_id", "object_name", "object_type"], "left"))
    reason = (F.when(F.col("resolved_workspace_id").isNull(), F.lit("workspace not found"))
              .when(F.col("resolved_object_id").isNull(), F.lit("item not found")))
    matches = (F.col("resolved_workspace_id") == F.col("workspace_id")) & (
        F.col("resolved_object_id") == F.col("object_id"))
    return j.select(
        "job_name", "resolved_workspace_id", "resolved_object_id", reason.alias("reject_reason"),
        (reason.isNull() & F.coalesce(matches, F.lit(False))).alias("ids_match"))


# ---- column-name normalisation -------------------------------------------------------

def snake_case(raw) -> F.Column:
    """The base snake-case form of a raw field name (before making it unique)."""
    n = F.regexp_replace(F.col(raw) if isinstance(raw, str) else raw, "%", " pct ")
    n = F.regexp_replace(n, "&", " and ")
    n = F.regexp_replace(n, "#", " num ")
    n = F.regexp_replace(F.lower(n), "[^a-z0-9]+", "_")
    n = F.regexp_replace(n, "^_+|_+$", "")
    n = F.when(n == "", F.lit("col")).otherwise(n)
    return F.when(n.rlike("^[0-9]"), F.concat(F.lit("c_"), n)).otherwise(n)


def _snake_text(raw: str) -> str:
    n = raw.replace("%", " pct ").replace("&", " and ").replace("#", " num ").lower()
    n = re.sub(r"[^a-z0-9]+", "_", n).strip("_") or "col"
    return "c_" + n if n[0].isdigit() else n


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's own columns to unique snake-case names, in column order.

    Column names are schema metadata, so the names are worked out on the
    driver with the same rules as ``snake_case`` and applied in one ``toDF``.
    """
    taken, names = set(), []
    for raw in df.columns:
        base = name = _snake_text(raw)
        n = 2
        while name in taken:
            name = f"{base}_{n}"
            n += 1
        taken.add(name)
        names.append(name)
    return df.toDF(*names)


_UNIQUE_SCHEMA = T.StructType([T.StructField("position", T.IntegerType()),
                               T.StructField("raw_name", T.StringType()),
                               T.StructField("column_name", T.StringType())])


def normalize_column_names(raw_names: DataFrame) -> DataFrame:
    """Snake-case distinct raw names (column ``raw_name``) into unique column names.

    Names are numbered 1..n by code point. Uniqueness needs the earlier names,
    but a suffixed name ``x_2`` can only collide with names whose base ends
    in the same root once trailing ``_<digits>`` groups are stripped, so the
    sequential pass runs per root family, in parallel across families.
    """
    def unique_within_family(pdf: pd.DataFrame) -> pd.DataFrame:
        # Suffix repeats with _2, _3, ... (smallest free suffix) in position order.
        taken, out = set(), []
        ordered = pdf.sort_values("position")[["position", "raw_name", "base"]]
        for pos, raw, base in ordered.itertuples(index=False):
            name, n = base, 2
            while name in taken:
                name = f"{base}_{n}"
                n += 1
            taken.add(name)
            out.append((pos, raw, name))
        return pd.DataFrame(out, columns=["position", "raw_name", "column_name"])

    ranked = global_rank(raw_names.select("raw_name").distinct(), [F.col("raw_name")],
                         "position")
    based = (ranked.withColumn("base", snake_case("raw_name"))
             .withColumn("root", F.regexp_replace("base", "(_[0-9]+)+$", "")))
    return (based.groupBy("root")
            .applyInPandas(unique_within_family, _UNIQUE_SCHEMA))
