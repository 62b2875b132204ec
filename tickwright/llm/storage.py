"""Intermediate tables in the shared work folder, so that lost executors cost no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.session import fresh_dir


def stored(df: DataFrame, label: str = "stored") -> DataFrame:
    """The same rows, written once as Parquet to the session's shared work folder and read back from there."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
