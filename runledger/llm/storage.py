"""Intermediate tables in the shared work folder.

A table written there cuts the lineage: a lost executor costs a re-read, not
a re-computation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.session import run_dir
from runledger.sources.tables import table_path


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the work folder and read it back."""
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until ``df`` has no such column."""
    taken, found = {column.lower() for column in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "pages"))
