"""Written intermediate tables, so long jobs restart from files instead of lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path` (a new folder on shared storage) and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
