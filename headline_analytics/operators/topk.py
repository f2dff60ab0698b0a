"""Newest-first reports: sort plus limit, planned as a distributed top-k."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TIES = ("url", "title")


def latest_first(df: DataFrame, n: int, time_col: str, ties: Sequence[str] = TIES) -> DataFrame:
    """The `n` rows with the latest `time_col`, ties in ascending order of the `ties` columns, NULLs last.

    Sort plus limit becomes TakeOrderedAndProject: each partition keeps its own top n and
    only those rows reach the final merge.
    """
    return df.orderBy(F.desc_nulls_last(time_col), *[F.asc_nulls_last(c) for c in ties]).limit(n)


def latest_predictions(df: DataFrame, n: int = 50, time_col: str = "ingested_at") -> DataFrame:
    """Newest predictions by ingestion time."""
    return latest_first(df, n, time_col)


def newest_articles(df: DataFrame, n: int = 50, time_col: str = "published_at") -> DataFrame:
    """Newest articles by publication time, as a provider's sortBy=publishedAt page."""
    return latest_first(df, n, time_col)


def latest_in_newest_days(spark: SparkSession, path: str, n: int = 50, day_col: str = "ingest_day",
                          time_col: str = "ingested_at") -> DataFrame:
    """The `n` newest rows of the table at `path`, partitioned by the UTC day of `time_col`."""
    return latest_of_days(spark.read.parquet(path), n, day_col, time_col)


def latest_of_days(table: DataFrame, n: int = 50, day_col: str = "ingest_day", time_col: str = "ingested_at",
                   ties: Sequence[str] = TIES) -> DataFrame:
    """The `n` newest rows of a table partitioned by the UTC day of `time_col`.

    Rows of a newer day partition always rank before rows of an older one, so only the
    newest days holding at least `n` rows need reading. Their row counts come from one
    small aggregation (one row per day, answered from file metadata, not column data);
    the top-k then scans only the chosen partitions. Rows without a time (the NULL
    partition) are read only when the dated rows number fewer than `n`.
    """
    per_day = table.groupBy(day_col).count().collect()
    dated = sorted((r for r in per_day if r[day_col] is not None), key=lambda r: r[day_col], reverse=True)
    chosen, total = [], 0
    for r in dated:
        if total >= n:
            break
        chosen.append(r[day_col])
        total += r["count"]
    keep = F.col(day_col).isin(chosen) if chosen else F.lit(False)
    if total < n:
        keep = keep | F.col(day_col).isNull()
    return latest_first(table.where(keep), n, time_col, ties)
