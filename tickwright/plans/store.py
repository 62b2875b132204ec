"""A folder of named Parquet tables that the loaders append to and replace with Spark's own writers.

A table is a folder of Parquet files, with a subfolder for each append, so that what an
interrupted one left behind never mixes with the next. Read it with the option
``recursiveFileLookup``. Rows that lie elsewhere can be attached and are then read in
place, before the written ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwright.session import work_root


class EmptyReplacementError(RuntimeError):
    """Raised when a replacement batch holds no rows; the old table is kept."""


class TableStore:
    """Named Parquet tables under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached: dict[str, DataFrame] = {}
        work_root(spark)

    def path(self, name: str) -> str:
        """The table's folder."""
        return f"{self.root}/{name}"

    def _files(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Whether the table was ever written here."""
        try:
            self._files(name, T.StructType()).inputFiles()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def attach(self, name: str, df: DataFrame) -> None:
        """Takes ``df`` as the table's first rows, read where they are; the next replacement drops them."""
        self.attached[name] = df

    def written(self, name: str, schema: T.StructType) -> DataFrame:
        """The table without attached rows; an empty one if it was never written."""
        return self._files(name, schema) if self.has(name) else self.spark.createDataFrame([], schema)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The table, or an empty one with ``schema`` if it has no rows yet."""
        if name not in self.attached:
            return self.written(name, schema)
        first = self.attached[name].select(*schema.fieldNames())
        return first.unionByName(self.written(name, schema)) if self.has(name) else first

    def append(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """Appends ``df`` to the table; returns the appended rows. Without rows nothing is written.

        The rows are checkpointed first, so ``df`` may read the table itself.
        ``sort_by`` orders rows within each file, which keeps Parquet statistics
        selective.
        """
        rows = df.checkpoint()
        if not rows.isEmpty():
            (rows.sortWithinPartitions(*sort_by) if sort_by else rows).write.parquet(f"{self.path(name)}/batch-{uuid.uuid4().hex}")
        return rows

    def replace(self, name: str, df: DataFrame, sort_by: list[str] | None = None, allow_empty: bool = False) -> DataFrame:
        """Replaces the table in full with ``df``; returns the new table.

        Unless ``allow_empty``, the rows are checkpointed first, and a batch
        without any leaves the old table as it was and raises
        ``EmptyReplacementError``. ``sort_by`` orders the written files (a
        range-partitioned sort).
        """
        if not allow_empty:
            df = df.checkpoint()
            if df.isEmpty():
                raise EmptyReplacementError(f"refusing to replace {name!r} with an empty batch")
        (df.orderBy(*sort_by) if sort_by else df).write.mode("overwrite").parquet(self.path(name))
        self.attached.pop(name, None)
        return self.written(name, df.schema)

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the initial content of table ``name``."""
        return self.replace(name, df, allow_empty=True)

    def publish_table(self, name: str, database: str) -> str:
        """Register table ``name`` in the catalog as ``database.name``.

        Creates the database if it does not exist; the table is external, so
        dropping it from the catalog leaves the files.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = f"`{database}`.`{name}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{self.path(name)}'")
        return f"{database}.{name}"

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Expose ``df`` as a temporary view named ``name`` without storing it."""
        df.createOrReplaceTempView(name)
        return df
