"""Batch-versioned outputs for ``foreachBatch`` sinks.

``VersionedStore`` keeps whole tables, ``PartTable`` one that every batch
changes in a few parts.

Every micro-batch writes each of its tables to ``<root>/<table>/v=<batch>``
with overwrite, then appends its id to a small commit list. A micro-batch
that is replayed after a failure rewrites exactly its own folders, so the
sink is idempotent; readers take the highest committed version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = T.StructType([T.StructField("batch_id", T.LongType(), False)])


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, df: DataFrame, table: str, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, version))

    def read(self, table: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, version))

    def commit(self, version: int) -> None:
        row = self.spark.createDataFrame([(int(version),)], _COMMITS)
        row.write.mode("append").parquet(f"{self.root}/_commits")

    def latest(self) -> int | None:
        """Highest committed batch id, or None before the first commit."""
        try:
            commits = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None
        top = commits.agg({"batch_id": "max"}).first()[0]
        return None if top is None else int(top)


class PartTable:
    """A table of which each batch rewrites only the parts that it touches.

    A batch writes its parts to ``<root>/batch=<id>/part=<part>`` and then
    appends them to a list of commits. Readers take the latest version of each
    part, so untouched parts keep their files. A replayed batch does not see
    its own first attempt, and overwrites it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, before: int | None = None) -> dict[str, int]:
        """The latest batch of each part, of those before ``before``. Parts are few: dates or a fixed number."""
        try:
            commits = self.spark.read.schema("part string, batch_id long").parquet(f"{self.root}/_commits")
        except AnalysisException:
            return {}
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        return {row[0]: row[1] for row in commits.groupBy("part").agg(F.max("batch_id")).collect()}

    def read(self, parts: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """All parts or the given ones; None if nothing was written to them."""
        paths = [f"{self.root}/batch={batch}/part={part}" for part, batch in sorted(self.versions(before).items())
                 if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, part: Column, parts: list[str], batch_id: int) -> DataFrame:
        """Write the new version of ``parts`` and return it; ``df`` has rows in each of them."""
        (df.withColumn("part", part).write.mode("overwrite").partitionBy("part")
         .parquet(f"{self.root}/batch={batch_id}"))
        commits = self.spark.createDataFrame([(part, int(batch_id)) for part in parts], "part string, batch_id long")
        commits.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return self.read(parts, batch_id + 1)
