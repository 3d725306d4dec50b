"""Item lineage from landed scan results: datasource instances, their display
description, datasource usages per artifact, and the lineage table.

A scan body holds workspaces with three artifact collections (``datasets``
are semantic models; ``dataflows`` and ``Dataflow`` are dataflows), each
artifact listing datasource usages, plus the scan's datasource instances.
Nested arrays are flattened with higher-order functions inside a single
projection per scan, keeping array order, so no shuffle is needed until
rows are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger import schemas
from runledger.functions.columns import nonempty
from runledger.sources.payloads import is_json_object, parse

LINEAGE_COLUMNS = ["job_name", "object_id", "object_type", "datasource_type",
                   "datasource_connection", "datasource_id"]
ARTIFACT_COLLECTIONS = (("datasets", "SemanticModel"), ("dataflows", "Dataflow"),
                        ("Dataflow", "Dataflow"))
# Declared lengths of the database copy of the lineage table; the connection is not cut.
SOURCE_COLUMN_LENGTHS = {"job_name": 200, "object_id": 100, "object_type": 100,
                         "datasource_type": 200, "datasource_id": 100}


def _empty(dtype: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(dtype))


def empty_instances() -> Column:
    return _empty(schemas.DATASOURCE_INSTANCE)


def scans(payloads: DataFrame) -> DataFrame:
    """Readable scan bodies parsed with the declared scan schema, as ``s``."""
    return (payloads.where((F.col("kind") == "scan") & is_json_object("body"))
            .select("payload_id", parse("body", schemas.SCAN_RESULT).alias("s")))


def _instance_list(s: Column) -> Column:
    def tag(arr, misconfigured):
        return F.transform(F.coalesce(arr, _empty(schemas.DATASOURCE_INSTANCE)),
                           lambda i: F.struct(i.alias("i"), F.lit(misconfigured).alias("mis")))
    return F.concat(tag(s["datasourceInstances"], False),
                    tag(s["misconfiguredDatasourceInstances"], True))


def datasource_instances(scan_rows: DataFrame) -> DataFrame:
    """One row per (scan, datasource id): healthy then misconfigured instances in
    array order, the last listing of an id winning; ids null or empty dropped."""
    listed = (scan_rows.select("payload_id", F.posexplode(_instance_list(F.col("s"))))
              .select("payload_id", "pos", F.col("col.i").alias("i"), F.col("col.mis").alias("mis"))
              .where(nonempty(F.col("i.datasourceId")).isNotNull()))
    last = (listed.groupBy("payload_id", F.col("i.datasourceId").alias("datasource_id"))
            .agg(F.max_by(F.struct(F.col("i.datasourceType").alias("datasource_type"),
                                   F.col("mis").alias("is_misconfigured"),
                                   F.col("i.connectionDetails").alias("connection_details")),
                          F.col("pos")).alias("x")))
    return last.select("payload_id", "datasource_id", "x.datasource_type", "x.is_misconfigured",
                       "x.connection_details")


def _detail(name: str) -> Column:
    return nonempty(F.try_element_at(F.col("connection_details"), F.lit(name)))


def datasource_descriptions(instances: DataFrame) -> DataFrame:
    """Display type and a single connection string per instance.

    Extensions show their kind (else ``Extension``) and their path (else the
    kind). Others show the first of url, SharePoint site, path,
    ``server;database``, server, or else the details as compact JSON with
    keys sorted, or null without details. Empty strings count as missing.
    """
    kind, path = _detail("extensionDataSourceKind"), _detail("extensionDataSourcePath")
    server, database = _detail("server"), _detail("database")
    details = F.col("connection_details")
    sorted_json = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(details))))
    other = F.coalesce(
        _detail("url"), _detail("sharePointSiteUrl"), _detail("path"),
        F.when(server.isNotNull() & database.isNotNull(), F.concat(server, F.lit(";"), database)),
        server,
        F.when(F.coalesce(F.size(details), F.lit(0)) > 0, sorted_json))
    is_ext = F.coalesce(F.col("datasource_type") == "Extension", F.lit(False))
    ext_conn = F.when(path.isNotNull() & (kind.isNull() | (path != kind)), path).otherwise(kind)
    return instances.select(
        "payload_id", "datasource_id",
        F.when(is_ext, F.coalesce(kind, F.lit("Extension"))).otherwise(F.col("datasource_type"))
        .alias("datasource_type"),
        F.when(is_ext, ext_conn).otherwise(other).alias("datasource_connection"))


def _usage_rows(s: Column) -> Column:
    """All usage rows of one scan, in workspace / collection / artifact / usage order."""
    def tagged(otype):
        return lambda a: F.struct(a.alias("a"), F.lit(otype).alias("t"))

    def artifacts(w):
        return F.concat(*[
            F.transform(F.coalesce(w[name], _empty(schemas.SCAN_ARTIFACT)), tagged(otype))
            for name, otype in ARTIFACT_COLLECTIONS])

    def object_id(x):
        return F.coalesce(nonempty(x["a"]["objectId"]), nonempty(x["a"]["id"]))

    def usages(w, x):
        def tag(arr, misconfigured):
            return F.transform(F.coalesce(arr, _empty(schemas.DATASOURCE_USAGE)),
                               lambda u: F.struct(u["datasourceInstanceId"].alias("d"),
                                                  F.lit(misconfigured).alias("m")))
        listed = F.concat(tag(x["a"]["datasourceUsages"], False),
                          tag(x["a"]["misconfiguredDatasourceUsages"], True))
        return F.transform(listed, lambda u: F.struct(
            w["name"].alias("workspace_name"), x["t"].alias("object_type"),
            object_id(x).alias("object_id"), x["a"]["name"].alias("object_name"),
            u["d"].alias("datasource_id"), u["m"].alias("is_misconfigured_usage")))

    def valid(x):
        return object_id(x).isNotNull() & nonempty(x["a"]["name"]).isNotNull()

    workspaces = F.coalesce(s["workspaces"], _empty(schemas.SCAN_WORKSPACE))
    return F.flatten(F.transform(workspaces, lambda w: F.flatten(
        F.transform(F.filter(artifacts(w), valid), lambda x: usages(w, x)))))


def scan_usages(scan_rows: DataFrame) -> DataFrame:
    """One row per datasource usage of every named artifact with an id, numbered
    by ``ordinal`` in nesting and array order; repeats kept."""
    rows = scan_rows.select("payload_id", F.posexplode(_usage_rows(F.col("s"))))
    return rows.select(
        "payload_id", F.col("pos").cast("int").alias("ordinal"),
        "col.workspace_name", "col.object_type", "col.object_id", "col.object_name",
        "col.datasource_id", "col.is_misconfigured_usage",
        F.concat_ws(" - ", "col.object_name", "col.object_type", "col.workspace_name")
        .alias("job_name_fallback"))


def lineage(usages: DataFrame, descriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (item, datasource): the first usage in scan and array order,
    described from its own scan's instances (null for unknown ones), named
    from the catalog or else by the fallback name."""
    described = usages.join(descriptions, ["payload_id", "datasource_id"], "left")
    first = (described.groupBy("object_id", "datasource_id")
             .agg(F.min_by(F.struct("object_type", "datasource_type", "datasource_connection",
                                    "job_name_fallback"),
                           F.struct("payload_id", "ordinal")).alias("u")))
    names = catalog.select("object_id", F.col("job_name").alias("_catalog_name"))
    return (first.join(names, "object_id", "left")
            .select(F.coalesce("_catalog_name", "u.job_name_fallback").alias("job_name"),
                    "object_id", "u.object_type", "u.datasource_type",
                    "u.datasource_connection", "datasource_id"))


def fit_source_lengths(sources: DataFrame, lengths: dict = SOURCE_COLUMN_LENGTHS) -> DataFrame:
    """Map columns by name and cut text to the target's declared lengths."""
    return sources.select(*[
        F.substring(F.col(c), 1, lengths[c]).alias(c) if c in lengths else F.col(c)
        for c in LINEAGE_COLUMNS])
