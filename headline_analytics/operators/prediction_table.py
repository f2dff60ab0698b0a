"""The one predictions table that scoring jobs append to and dashboards read.

A table is a folder of Parquet files, one subfolder for each UTC day of ingestion. Jobs append to
it. What has to change stored rows (merging small files, withdrawing articles) writes all rows
anew beside the old ones and then names the new folder in a small log, so readers see either state
whole. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.times import utc_day
from headline_analytics.model import score
from headline_analytics.operators.snapshots import read_optional
from headline_analytics.sources.predictions import PREDICTION_TABLE_COLUMNS, PREDICTION_TABLE_SCHEMA

INGEST_DAY = "ingest_day"
TABLE_SCHEMA = f"{PREDICTION_TABLE_SCHEMA}, {INGEST_DAY} date"


def data_folder(spark: SparkSession, table: str) -> str:
    """The folder with the current rows: the table's own until they are first replaced."""
    log = read_optional(spark, f"{table}/_versions")
    return table if log is None else f"{table}/{log.agg(F.max_by('folder', 'version')).first()[0]}"


def stored_predictions(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows with their `ingest_day`, or None if nothing has been stored yet."""
    folder = data_folder(spark, table)
    if read_optional(spark, folder) is None:
        return None
    return spark.read.schema(TABLE_SCHEMA).parquet(folder)


def all_predictions(spark: SparkSession, table: str) -> DataFrame:
    """All rows with their `ingest_day`; none if nothing has been stored yet."""
    rows = stored_predictions(spark, table)
    return spark.createDataFrame([], TABLE_SCHEMA) if rows is None else rows


def _write(predictions: DataFrame, folder: str, extra: Sequence[str] = ()) -> None:
    """Rows are regrouped by day first, so that a day gets few files; adaptive execution splits large days."""
    (predictions.select(*PREDICTION_TABLE_COLUMNS, *extra).withColumn(INGEST_DAY, utc_day("ingested_at"))
     .hint("rebalance", INGEST_DAY).write.mode("append").partitionBy(INGEST_DAY).parquet(folder))


def append_predictions(predictions: DataFrame, table: str, extra: Sequence[str] = ()) -> None:
    """Append rows to the table; `extra` names further columns to store with them."""
    _write(predictions, data_folder(predictions.sparkSession, table), extra)


def replace_predictions(predictions: DataFrame, table: str, extra: Sequence[str] = ()) -> None:
    """Make these rows the table's only ones. They may come from the table itself."""
    spark = predictions.sparkSession
    log = read_optional(spark, f"{table}/_versions")
    version = 1 if log is None else log.agg(F.max("version")).first()[0] + 1
    folder = f"_version-{uuid.uuid4().hex[:12]}"
    _write(predictions, f"{table}/{folder}", extra)
    spark.createDataFrame([(version, folder)], "version int, folder string").coalesce(1).write.mode("append").parquet(f"{table}/_versions")


def compact_predictions(spark: SparkSession, table: str, max_files_a_day: int = 16) -> None:
    """Merge the small files that many appends leave, once a day has more than so many; the rows stay the same."""
    rows = stored_predictions(spark, table)
    if rows is not None:
        files = rows.select(INGEST_DAY, "_metadata.file_path").distinct().groupBy(INGEST_DAY).count()
        if not files.where(F.col("count") > max_files_a_day).isEmpty():
            replace_predictions(rows, table)


def withdrawn_urls(spark: SparkSession, table: str) -> DataFrame | None:
    """`url` and `removed_at` of the articles that must not come back to the table."""
    return read_optional(spark, f"{table}/_withdrawn")


def score_new_titles(spark: SparkSession, firsts: DataFrame, model: PipelineModel, table: str) -> None:
    """Score the rows (one per `title_key`) whose key the table lacks, and append them.

    Rows of withdrawn articles are left out. The stored keys are only scanned, not shuffled, as
    long as the new ones fit into memory, so a small batch stays cheap however large the table is.
    """
    withdrawn, stored = withdrawn_urls(spark, table), stored_predictions(spark, table)
    if withdrawn is not None:
        firsts = firsts.join(withdrawn.select("url").distinct(), "url", "left_anti")
    firsts = firsts.persist()
    try:
        new = firsts
        if stored is not None:
            known = stored.select("title_key").join(firsts.select("title_key"), "title_key", "left_semi").distinct()
            new = firsts.join(known, "title_key", "left_anti")
        append_predictions(score(new, model, "title"), table)
    finally:
        firsts.unpersist()
