"""Schema-bound reads of the landed and stored tables.

Each table is a Parquet folder (or file) read with its schema spelled out,
so filters and projections reach the scan and types are never inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwright import schemas


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` bound to ``schema``."""
    return spark.read.schema(schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path``; a missing path reads as an empty table.

    Only a path that does not exist counts as empty. Any other failure
    (unreadable files, a wrong schema) propagates, so a broken target is
    never mistaken for an empty one.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.inputFiles()
        return df
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def source_path(folder: str, name: str) -> str:
    """Location of landed table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def landed_files(folder: str, name: str) -> str:
    """A path pattern matching landed table ``name`` in ``folder``.

    A file stream source needs a folder or a pattern rather than one file;
    the single-alternative pattern matches exactly the landed file.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` (one of ``schemas.SOURCES``) from ``folder``."""
    return read_parquet(spark, source_path(folder, name), schemas.SOURCES[name])
