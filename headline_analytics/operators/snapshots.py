"""Keyed tables kept as immutable, versioned Parquet snapshots.

Plain Parquet has no MERGE, so an upsert writes the merged state to a new version folder
and only then records the version in a small log table. Readers take the highest logged
version, so a run that fails half-way leaves the previous state readable and untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # no folder yet, or one without data files


def _log_path(base: str) -> str:
    return f"{base}/_versions"


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def current_version(spark: SparkSession, base: str) -> int | None:
    log = read_optional(spark, _log_path(base))
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest committed state, or None for a table that does not exist yet."""
    v = current_version(spark, base)
    return None if v is None else spark.read.parquet(f"{base}/v={v}")


def read_sidecar(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """A named companion dataset committed with the latest version, or None."""
    v = current_version(spark, base)
    return None if v is None else read_optional(spark, f"{base}/v={v}/_{name}")


def commit_snapshot(spark: SparkSession, base: str, state: DataFrame,
                    sidecars: dict[str, DataFrame] | None = None) -> int:
    """Write `state` (and its sidecars) as the next version, then log it; returns the version.

    Sidecars live in `_name` folders inside the version folder, which Parquet readers of
    the state skip, so state and sidecars become visible together when the log row lands.
    """
    v = (current_version(spark, base) or 0) + 1
    state.write.mode("overwrite").parquet(f"{base}/v={v}")
    for name, df in (sidecars or {}).items():
        df.write.mode("overwrite").parquet(f"{base}/v={v}/_{name}")
    spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(_log_path(base))
    return v
