"""Loading staged sale facts into the sales fact table.

Each staged row gets a stable text id derived only from its source key (a
rerun of the same staging produces the same ids, so reloading is a no-op),
a sale time rounded half-up to the whole second, and an amount rounded
half-up to two decimals as ``DECIMAL(10,2)``; an amount that does not fit
fails the load instead of being cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.timecols import round_half_up_seconds

SALE_ID_NAMESPACE = "sale:"


def stable_id(source_key) -> Column:
    """A UUID-shaped text id from SHA-256 of the source key (same key, same id)."""
    digest = F.sha2(F.concat(F.lit(SALE_ID_NAMESPACE), F.col(source_key).cast("string")), 256)
    parts = [F.substring(digest, start, length)
             for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def load_sales(staging: DataFrame, source_key: str) -> DataFrame:
    """Sales rows for staged ``(source_key, sale_date, amount, created_at)`` rows."""
    amount = F.round(F.col("amount").cast("decimal(38,10)"), 2).cast("decimal(10,2)")
    return staging.select(
        source_key, stable_id(source_key).alias("sale_id"),
        round_half_up_seconds("sale_date").alias("sale_date"),
        amount.alias("amount"), F.col("created_at").cast("timestamp_ntz").alias("created_at"))


def append_sales(spark: SparkSession, sales: DataFrame, table_path: str,
                 first_load: bool = False) -> DataFrame:
    """Append new sales to the table at ``table_path``; ids already present are
    skipped, so a rerun of the same staging appends nothing."""
    rows = sales.select(*[f.name for f in schemas.SALES.fields])
    if not first_load:
        existing = spark.read.schema(schemas.SALES).parquet(table_path).select("sale_id")
        rows = rows.join(existing, "sale_id", "left_anti")
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(schemas.SALES).parquet(table_path)
