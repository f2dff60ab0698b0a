"""Jobs around the predictions table: the whole headline service, and takedowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.text import title_key
from headline_analytics.operators.clean import with_title_key
from headline_analytics.operators.predictions import with_parsed_times
from headline_analytics.operators.prediction_table import (
    all_predictions,
    append_predictions,
    compact_predictions,
    replace_predictions,
    stored_predictions,
    withdrawn_urls,
)
from headline_analytics.operators.snapshots import commit_snapshot
from headline_analytics.plans.common import articles, sentiment_model
from headline_analytics.plans.delivery import write_reports
from headline_analytics.plans.retraining import serving_model
from headline_analytics.sources.predictions import PREDICTION_TABLE_COLUMNS
from headline_analytics.streaming.service import follow, line_headlines, record_headlines, response_headlines
from headline_analytics.streaming.sinks import run_to_end
from headline_analytics.tables import new_run_dir, read_table, stream_table

SOURCES = {"provider_responses": response_headlines, "queued_articles": line_headlines, "topic_records": record_headlines}
REMOVED = "[Removed]"


def start_table(spark: SparkSession, folder: str, table: str) -> None:
    """Fill a table that does not exist yet with the stored predictions log."""
    if stored_predictions(spark, table) is None:
        append_predictions(with_title_key(with_parsed_times(read_table(spark, folder, "prediction_log"))), table)


def run_headline_service(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Score what has arrived from all sources since the last start into the table `<base>/predictions`.

    Returns the scored headlines that the stored log lacks. Days with many small files
    are compacted at the end, and and the recent sentiment counts are written below `<base>/reports`. Models come from the
    registry `<base>/models`.
    """
    base = base or new_run_dir(spark, "headline_service")
    table = f"{base}/predictions"
    start_table(spark, folder, table)
    model = serving_model(spark, f"{base}/models", lambda: sentiment_model(spark, folder))
    for name, headlines in SOURCES.items():
        run_to_end(follow(stream_table(spark, folder, name), headlines, model, table, f"{base}/sources/{name}"))
    compact_predictions(spark, table)
    rows = all_predictions(spark, table)
    write_reports(rows, f"{base}/reports")
    logged = read_table(spark, folder, "prediction_log").select(title_key("title").alias("title_key")).distinct()
    return rows.where("title_key <> ''").join(logged, "title_key", "left_anti").select(*PREDICTION_TABLE_COLUMNS)


def withdraw_articles(spark: SparkSession, articles_df: DataFrame, articles_table: str, table: str) -> DataFrame:
    """Take articles that a provider has removed out of the articles and the predictions table.

    An article is removed once any of its rows has the title '[Removed]'; rows without a url never
    are. Withdrawn urls are remembered with the predictions table, so scoring jobs leave them out
    from then on. `articles_df` becomes the next state of `articles_table`. Returns `url`,
    `removed_at`, `n_articles` and `n_predictions` of all urls withdrawn from these rows.
    """
    is_removed = title_key("title") == REMOVED
    found = (articles_df.where(F.coalesce("url", F.lit("")) != "").groupBy("url")
             .agg(F.min(F.when(is_removed, F.col("fetched_at"))).alias("removed_at"), F.count(F.lit(1)).alias("n_articles"),
                  F.max(is_removed).alias("removed")).where("removed").drop("removed"))
    predictions = stored_predictions(spark, table)
    counts = None if predictions is None else predictions.join(found.select("url"), "url", "left_semi").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_predictions"))
    report = found.withColumn("n_predictions", F.lit(0).cast("long")) if counts is None else (
        found.join(counts, "url", "left").fillna(0, ["n_predictions"]))
    path = f"{new_run_dir(spark, 'withdrawals')}/report"
    report.write.parquet(path)
    report = spark.read.parquet(path)
    earlier = withdrawn_urls(spark, table)
    new = report.select("url", "removed_at")
    if earlier is not None:
        new = new.join(earlier.select("url").distinct(), "url", "left_anti")
    new.write.mode("append").parquet(f"{table}/_withdrawn")  # first, so that a stopped run is completed by the next
    gone = withdrawn_urls(spark, table).select("url").distinct()
    commit_snapshot(spark, articles_table, articles_df.join(gone, "url", "left_anti").select(*articles_df.columns))
    if predictions is not None and not predictions.join(gone, "url", "left_semi").isEmpty():
        replace_predictions(predictions.join(gone, "url", "left_anti"), table)
    return report


def withdraw_removed_articles(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Withdraw the articles that providers returned as '[Removed]' from both tables below `base`."""
    base = base or new_run_dir(spark, "headline_service")
    start_table(spark, folder, f"{base}/predictions")
    return withdraw_articles(spark, articles(spark, folder), f"{base}/articles", f"{base}/predictions")
