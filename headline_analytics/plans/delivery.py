"""Jobs that follow headlines from their arrival to the dashboards."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.model import score
from headline_analytics.operators.clean import dedup_titles, first_per_key, keyed_titles, with_title_key
from headline_analytics.operators.counts import count_by_sentiment
from headline_analytics.operators.predictions import FEED_COLUMNS, distinct_predictions, with_parsed_times
from headline_analytics.operators.prediction_table import all_predictions, append_predictions, score_new_titles, stored_predictions
from headline_analytics.operators.snapshots import read_optional
from headline_analytics.operators.topk import latest_of_days
from headline_analytics.plans.common import articles, decoded_topic, sentiment_model
from headline_analytics.plans.queue import queued_messages
from headline_analytics.plans.retraining import serving_model
from headline_analytics.sources.predictions import PREDICTION_TABLE_COLUMNS
from headline_analytics.sources.providers import parse_responses, parsed_articles
from headline_analytics.tables import new_run_dir, read_table

HEADLINE = ["title", "source", "url", "published_at"]


def reconcile_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """Per non-empty title key, its rows in each stage, and one `headline` (title, source, url, published_at).

    Each stage is reduced to counts inside its map tasks; the keys are shuffled once, with no join.
    """
    parts = [keyed_titles(rows).select("title_key", F.struct(*HEADLINE).alias("headline"),
                                       *[F.lit(int(name == stage)).alias(name) for name in stages])
             for stage, rows in stages.items()]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy("title_key").agg(*[F.sum(name).alias(name) for name in stages],
                                           F.min("headline").alias("headline"))


def reconcile_headline_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """How often each headline was landed, queued, published and scored.

    Headlines that arrived but were never scored go to a table of their own, with the columns
    that the scoring jobs need.
    """
    run = new_run_dir(spark, "headline_delivery")
    log = with_parsed_times(distinct_predictions(read_table(spark, folder, "prediction_log")))
    reconcile_stages({
        "n_landed": articles(spark, folder),
        "n_queued": queued_messages(spark, folder),
        "n_published": decoded_topic(spark, folder, HEADLINE),
        "n_scored": log,
    }).write.parquet(f"{run}/headlines")
    headlines = spark.read.parquet(f"{run}/headlines")
    headlines.where(F.col("n_scored") == 0).select("title_key", "headline.*").write.parquet(f"{run}/unscored")
    return headlines.drop("headline")


FEED_TIES = ("url", "title", "source", "published_at")


def latest_feed(stored: DataFrame, n: int = 50) -> DataFrame:
    """The dashboard feed: the `n` newest rows of the predictions table; only its newest days are read."""
    return latest_of_days(stored, n, ties=FEED_TIES).withColumn("sentiment", sentiment_label("prediction")).select(*FEED_COLUMNS)


def write_counts(stored: DataFrame, folder: str) -> None:
    """Positive and Negative counts of the 200 newest rows."""
    count_by_sentiment(latest_of_days(stored, 200, ties=FEED_TIES)).write.parquet(folder)


def write_reports(stored: DataFrame, folder: str) -> None:
    """The feed and the recent counts, in a new subfolder named by the time of writing."""
    run = f"{folder}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    latest_feed(stored).write.parquet(f"{run}/feed")
    write_counts(stored, f"{run}/counts")


def refresh_dashboard(spark: SparkSession, messages: DataFrame, model: PipelineModel, table: str,
                      counts: str) -> DataFrame:
    """Score the messages whose title the predictions table lacks; return the 50 newest rows of the table.

    The Positive and Negative counts of its 200 newest rows are written to the new folder
    `counts`. Both reports read only the newest days of the table.
    """
    firsts = first_per_key(keyed_titles(messages), ["title_key"],
                           [("broker_time", "asc"), ("partition", "asc"), ("offset", "asc")])
    score_new_titles(spark, firsts, model, table)
    stored = all_predictions(spark, table)
    write_counts(stored, counts)
    return latest_feed(stored)


def refresh_live_dashboard(spark: SparkSession, folder: str, table: str | None = None,
                           registry: str | None = None) -> DataFrame:
    """The dashboard feed after scoring the topic's new headlines into `table`.

    A table that does not exist yet starts with the rows of the stored predictions log.
    """
    run = new_run_dir(spark, "live_dashboard")
    table = table or f"{run}/predictions"
    if stored_predictions(spark, table) is None:
        log = with_parsed_times(read_table(spark, folder, "prediction_log"))
        append_predictions(with_title_key(log), table)
    model = serving_model(spark, registry or f"{run}/models", lambda: sentiment_model(spark, folder))
    messages = decoded_topic(spark, folder, ["title", "source", "url", "published_at", "ingested_at", "broker_time"])
    return refresh_dashboard(spark, messages, model, table, f"{run}/counts")


RUN_SCHEMA = "run string, delivery string, n_received long"


def finished(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The rows of table `name` that completed deliveries wrote, or None before the first one."""
    runs, rows = read_optional(spark, f"{base}/runs"), read_optional(spark, f"{base}/{name}")
    return None if runs is None or rows is None else rows.join(runs.select("run"), "run", "left_semi")


def ingest_delivery(spark: SparkSession, responses: DataFrame, delivery: str, base: str, model: PipelineModel) -> None:
    """Normalise the responses not received before, and score the headlines not scored before.

    Tables below `base`: `responses` (ids received), `articles`, `quarantine` (bodies that are
    not JSON objects), `predictions` and `runs`. A delivery counts once its row in `runs` is
    written, which comes last: what a stopped run left behind is ignored, and the next run
    does its work again.
    """
    run = uuid.uuid4().hex[:12]
    fresh = responses.dropDuplicates(["response_id"])
    received = finished(spark, base, "responses")
    if received is not None:
        fresh = fresh.join(received, "response_id", "left_anti")
    parsed = parse_responses(fresh).persist()
    try:
        parsed.select("response_id").write.parquet(f"{base}/responses/run={run}")
        parsed.where(~F.col("parsed")).select("response_id", "body").write.parquet(f"{base}/quarantine/run={run}")
        parsed_articles(parsed).write.parquet(f"{base}/articles/run={run}")
    finally:
        parsed.unpersist()
    firsts = dedup_titles(spark.read.parquet(f"{base}/articles/run={run}"))
    scored = finished(spark, base, "predictions")
    if scored is not None:
        firsts = firsts.join(scored.select("title_key"), "title_key", "left_anti")
    (score(firsts, model, "title").withColumn("ingested_at", F.current_timestamp())
     .select(*PREDICTION_TABLE_COLUMNS).write.parquet(f"{base}/predictions/run={run}"))
    spark.createDataFrame([(run, delivery, responses.count())], RUN_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{base}/runs")


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per completed delivery: responses received and new, articles, quarantined bodies and predictions added."""
    report = spark.read.schema(RUN_SCHEMA).parquet(f"{base}/runs")
    for name, column in [("responses", "n_new_responses"), ("articles", "n_articles"),
                         ("quarantine", "n_quarantined"), ("predictions", "n_predictions")]:
        added = spark.read.parquet(f"{base}/{name}").groupBy("run").agg(F.count(F.lit(1)).alias(column))
        report = report.join(added, "run", "left").fillna(0, [column])
    return report.drop("run")
