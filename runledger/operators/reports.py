"""Report measures over the definitions and configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import key

LAUNCHER_KEYS = ("SP_TENANT_ID", "SP_CLIENT_ID", "SP_CLIENT_SECRET", "PIPELINE_WORKSPACE_NAME")


def definition_stats(defs: DataFrame) -> DataFrame:
    """Definition count and latest edit per workspace, plus an overall row
    (``workspace_id`` null). The latest edit time is the report's change marker.
    One pass: ``rollup`` emits the per-workspace and overall groups together."""
    return (defs.rollup("workspace_id")
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.max("last_modified_on").alias("last_modified_on")))


def _single(c: str):
    n_rows = F.count(F.lit(1))
    n_vals = F.count(c)
    lo, hi = F.min(c), F.max(c)
    only_value = (n_vals == n_rows) & (lo == hi)
    return F.when(only_value, lo)


def single_values(defs: DataFrame, by: str = "workspace_name") -> DataFrame:
    """Per group, each attribute's value when the group has exactly one distinct
    value (null counting as a value), else null."""
    return (defs.groupBy(by)
            .agg(_single("object_type").alias("single_object_type"),
                 _single("priority").alias("single_priority"),
                 _single("deleted").alias("single_deleted"))
            .withColumn("deleted_text", F.date_format("single_deleted", "yyyy-MM-dd")))


def pivot_config(config: DataFrame, keys=LAUNCHER_KEYS) -> DataFrame:
    """Key/value rows to exactly one row with a column per key (keys ignore case;
    the largest value wins when a key repeats; a missing key gives null)."""
    return config.agg(*[
        F.max(F.when(key("config_key") == k.lower(), F.col("config_value"))).alias(k.lower())
        for k in keys])
