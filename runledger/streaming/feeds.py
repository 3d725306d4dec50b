"""Streaming reads of the change feeds with declared schemas.

A feed is a folder (or glob) of Parquet files that grows as calls are
landed. ``max_files_per_trigger`` bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger import schemas


def read_feed(spark: SparkSession, path: str, schema: StructType,
              base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_feed(spark: SparkSession, base_dir: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed files of one table in a folder of tables, read as a stream."""
    base = base_dir.rstrip("/")
    # A one-character class turns the table's path into a glob, which the
    # file stream source accepts for a file as well as for a folder.
    return read_feed(spark, f"{base}/{table}.parque[t]", schemas.TABLES[table], base,
                     max_files_per_trigger)
