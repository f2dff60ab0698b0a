"""The predictions table the scoring jobs append to and the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREDICTION_TABLE_SCHEMA = ("title_key string, title string, source string, url string, prob array<double>, "
                           "prediction int, published_at timestamp, ingested_at timestamp")
PREDICTION_TABLE_COLUMNS = ["title_key", "title", "source", "url", "prob", "prediction", "published_at", "ingested_at"]


def read_scored_titles(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The predictions at `path` with their title keys; no rows if nothing has been scored yet."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(PREDICTION_TABLE_SCHEMA).parquet(path).select(*PREDICTION_TABLE_COLUMNS)


def read_predictions(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The predictions accumulated so far at `path`, as the reports take them; with `streaming=True`, as they arrive."""
    return read_scored_titles(spark, path, streaming).drop("title_key")
