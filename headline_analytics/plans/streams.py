"""Streaming jobs replayed over the stored tables.

Each job streams a stored table (new Parquet files landing beside it would be picked up
as further micro-batches), drains it with an availableNow trigger into tables below a
run folder of the shared work folder, and returns the resulting table. The scoring jobs take the
folder of an earlier run and go on from there.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from headline_analytics.operators.prediction_table import all_predictions
from headline_analytics.plans.common import sentiment_model
from headline_analytics.plans.retraining import serving_model
from headline_analytics.sources.predictions import PREDICTION_TABLE_COLUMNS
from headline_analytics.streaming import jobs
from headline_analytics.streaming.service import follow, record_headlines, response_headlines
from headline_analytics.streaming.sinks import read_changelog, run_to_end
from headline_analytics.tables import new_run_dir, stream_table


def _score_into_table(spark: SparkSession, folder: str, name: str, headlines, base: str | None) -> DataFrame:
    base = base or new_run_dir(spark, f"score_{name}")
    model = serving_model(spark, f"{base}/models", lambda: sentiment_model(spark, folder))
    run_to_end(follow(stream_table(spark, folder, name), headlines, model, f"{base}/predictions", f"{base}/sources/{name}"))
    return all_predictions(spark, f"{base}/predictions").select(*PREDICTION_TABLE_COLUMNS)


def stream_score_topic(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Decode the topic's new records, drop blank and known titles, score and append to `<base>/predictions`.

    With the `base` of the headline service it feeds the table of the dashboards, goes on where
    the service stopped and uses the model in service.
    """
    return _score_into_table(spark, folder, "topic_records", record_headlines, base)


def stream_score_topic_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct topic record without any filter into a table of its own."""
    run = new_run_dir(spark, "topic_preview")
    model = sentiment_model(spark, folder)
    run_to_end(jobs.score_topic_unfiltered(stream_table(spark, folder, "topic_records"), model,
                                           f"{run}/scored", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/scored")


def dedup_title_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each title key of the topic emitted once, with the emitted row's partition, offset and title."""
    run = new_run_dir(spark, "dedup_title_stream")
    run_to_end(jobs.dedup_topic_titles(stream_table(spark, folder, "topic_records"),
                                       f"{run}/titles", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/titles")


def dedup_titles_within_watermark(spark: SparkSession, folder: str, delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Title keys of the topic, repeats within a day of broker time dropped."""
    run = new_run_dir(spark, "dedup_titles_within_watermark")
    run_to_end(jobs.dedup_topic_titles_within(stream_table(spark, folder, "topic_records"),
                                              f"{run}/titles", f"{run}/checkpoint", delay))
    return spark.read.parquet(f"{run}/titles").drop("batch_id")


def windowed_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Records per outlet key in ten-minute windows of broker time."""
    run = new_run_dir(spark, "windowed_message_volume")
    run_to_end(jobs.message_volume(stream_table(spark, folder, "topic_records"),
                                   f"{run}/counts", f"{run}/checkpoint"))
    return read_changelog(spark, f"{run}/counts", ["window_start", "msg_key"]) \
        .select("window_start", "window_end", "msg_key", "n_records")


def stream_running_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running sentiment counts over the de-duplicated, scored topic stream."""
    run = new_run_dir(spark, "running_sentiment")
    model = sentiment_model(spark, folder)
    run_to_end(jobs.running_sentiment(stream_table(spark, folder, "topic_records"), model,
                                      f"{run}/counts", f"{run}/checkpoint"))
    return read_changelog(spark, f"{run}/counts", ["sentiment"]).select("sentiment", "cnt")


def windowed_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per sentiment as the predictions log grows, late rows included."""
    run = new_run_dir(spark, "windowed_sentiment")
    run_to_end(jobs.sentiment_windows(stream_table(spark, folder, "prediction_log"),
                                      f"{run}/counts", f"{run}/checkpoint"))
    return read_changelog(spark, f"{run}/counts", ["window_start", "sentiment"]) \
        .select("window_start", "window_end", "sentiment", "cnt")


def stream_score_landed_responses(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """As `stream_score_topic`, over newly landed provider responses; bodies that are not JSON objects are set aside."""
    return _score_into_table(spark, folder, "provider_responses", response_headlines, base)


def stream_quarantine_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming twin of the topic quarantine: rejected records with their reason, appended as they arrive."""
    run = new_run_dir(spark, "stream_quarantine_topic")
    run_to_end(jobs.quarantine_topic(stream_table(spark, folder, "topic_records"),
                                     f"{run}/quarantine", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/quarantine")
