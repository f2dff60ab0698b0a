"""Jobs that keep tables across runs: reruns add nothing, and split runs equal one run."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from headline_analytics.model import train_sentiment
from headline_analytics.operators.predictions import latest_per_title
from headline_analytics.operators.snapshots import read_optional
from headline_analytics.plans.prediction_log import upsert_latest_per_title
from headline_analytics.plans.providers import (backfill_predictions, ingest_responses, merge_seen_titles_table,
                                                produce_messages)
from headline_analytics.sources.corpus import labelled_corpus
from headline_analytics.sources.providers import normalize_articles
from tests.support import table_dir


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _responses(spark):
    return spark.read.parquet(f"{table_dir('sf0.01')}/provider_responses.parquet")


def _halves(df):
    """Two groups of responses, to merge in separate runs."""
    return df.where(F.pmod("response_id", F.lit(2)) == 0), df.where(F.pmod("response_id", F.lit(2)) == 1)


def test_merge_seen_titles_runs_compose(spark, scratch):
    responses = _responses(spark)
    cols = ["title_key", "first_fetched_at", "last_fetched_at", "first_url", "n_seen"]
    one = os.path.join(scratch, f"seen-one-{uuid.uuid4().hex[:6]}")
    whole = _rows(merge_seen_titles_table(spark, responses, one), cols)
    two = os.path.join(scratch, f"seen-two-{uuid.uuid4().hex[:6]}")
    a, b = _halves(responses)
    merge_seen_titles_table(spark, b, two)
    merge_seen_titles_table(spark, a, two)
    assert _rows(merge_seen_titles_table(spark, responses, two), cols) == whole


def test_normalize_rerun_appends_nothing(spark, scratch):
    run = os.path.join(scratch, f"norm-{uuid.uuid4().hex[:6]}")
    a, b = _halves(_responses(spark))
    ingest_responses(spark, a, f"{run}/articles", f"{run}/quarantine")
    ingest_responses(spark, a.unionByName(b), f"{run}/articles", f"{run}/quarantine")
    final = ingest_responses(spark, _responses(spark), f"{run}/articles", f"{run}/quarantine")
    cols = ["response_id", "pos", "title", "published_at"]
    assert _rows(final, cols) == _rows(normalize_articles(_responses(spark)), cols)


def test_producer_never_repeats_a_key(spark, scratch):
    outbox = os.path.join(scratch, f"outbox-{uuid.uuid4().hex[:6]}")
    a, b = _halves(_responses(spark))
    first = produce_messages(spark, normalize_articles(a), outbox)
    second = produce_messages(spark, normalize_articles(a.unionByName(b)), outbox)
    third = produce_messages(spark, normalize_articles(a.unionByName(b)), outbox)
    keys = [r.title_key for r in first.union(second).select("title_key").collect()]
    assert len(keys) == len(set(keys)) and third.count() == 0
    once = produce_messages(spark, normalize_articles(_responses(spark)), outbox + "-once")
    assert set(keys) == {r.title_key for r in once.collect()}
    lines = spark.read.text(f"{outbox}/messages")
    parsed = lines.select(F.from_json("value", "title string, ingestedAt string, publishedAt string").alias("m"))
    assert parsed.where("m.title IS NULL OR m.ingestedAt IS NULL").count() == 0
    assert parsed.count() == len(keys)


def test_backfill_rerun_appends_nothing(spark, scratch):
    folder = table_dir("sf0.001")
    model = train_sentiment(labelled_corpus(spark.read.parquet(f"{folder}/labelled_headlines.parquet")))
    path = os.path.join(scratch, f"predictions-{uuid.uuid4().hex[:6]}")
    articles = normalize_articles(spark.read.parquet(f"{folder}/provider_responses.parquet"))
    n = backfill_predictions(spark, articles, model, path).count()
    assert backfill_predictions(spark, articles, model, path).count() == n
    table = spark.read.parquet(path)
    assert table.select("title_key").distinct().count() == n
    lower = table.withColumn("lk", F.lower("title_key")).groupBy("lk").agg(F.countDistinct("prob").alias("k"))
    assert lower.where("k > 1").count() == 0


def test_latest_per_title_upserts_compose(spark, scratch):
    log = spark.read.parquet(f"{table_dir('odd')}/prediction_log.parquet")
    cols = ["title_key", "title", "url", "sentiment", "ingested_at"]
    whole = _rows(latest_per_title(log), cols)
    path = os.path.join(scratch, f"latest-{uuid.uuid4().hex[:6]}")
    first, rest = log.randomSplit([0.5, 0.5], seed=7)
    upsert_latest_per_title(spark, rest, path)
    assert _rows(upsert_latest_per_title(spark, first, path), cols) == whole



def test_producer_completes_a_stopped_run(spark, scratch):
    from headline_analytics.operators.clean import ARTICLE_FIELDS, dedup_titles

    outbox = os.path.join(scratch, f"outbox-stop-{uuid.uuid4().hex[:6]}")
    a, b = _halves(_responses(spark))
    # the state a run leaves when stopped after staging its rows: rows without messages
    staged = dedup_titles(normalize_articles(a)).select("title_key", *ARTICLE_FIELDS, F.current_timestamp().alias("ingested_at"))
    staged.write.parquet(f"{outbox}/rows/run=stopped")
    produce_messages(spark, normalize_articles(a.unionByName(b)), outbox)
    messages = spark.read.text(f"{outbox}/messages")
    assert messages.where(F.col("run") == "stopped").count() == staged.count()
    keys = [r.title_key for r in spark.read.parquet(f"{outbox}/rows").select("title_key").collect()]
    assert len(keys) == len(set(keys)) and messages.count() == len(keys)


def test_only_a_table_never_written_counts_as_missing(spark, scratch):
    base = os.path.join(scratch, f"optional-{uuid.uuid4().hex[:8]}")
    assert read_optional(spark, f"{base}/none") is None
    os.makedirs(f"{base}/empty")
    assert read_optional(spark, f"{base}/empty") is None
    os.makedirs(f"{base}/broken")
    with open(f"{base}/broken/part-0.parquet", "w") as file:
        file.write("made-up text that is not Parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_optional(spark, f"{base}/broken")
