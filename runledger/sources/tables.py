"""Typed scans of the control and staging tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Every read declares its schema, so column pruning and
filter pushdown reach the Parquet scan and no file is sampled for types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger import schemas


def read_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` in ``fmt`` with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class TableSet:
    """Lazy, typed access to the named tables of one folder.

    ``TableSet(spark, folder).executions`` scans ``folder/executions.parquet``
    with the declared run-history schema. Nothing is read until an action.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.base_dir, name),
                          schemas.TABLES[name], self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
