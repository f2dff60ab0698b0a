"""The shared predictions table: the headline service, takedowns and compaction."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from headline_analytics.model import train_sentiment
from headline_analytics.operators.prediction_table import (
    append_predictions,
    compact_predictions,
    score_new_titles,
    stored_predictions,
)
from headline_analytics.operators.snapshots import read_snapshot
from headline_analytics.plans import delivery, service, streams
from headline_analytics.sources.predictions import PREDICTION_TABLE_SCHEMA
from headline_analytics.tables import read_table
from tests.support import table_dir

NOON = dt.datetime(2025, 1, 6, 12)


@pytest.fixture
def base(scratch):
    return f"{scratch}/service-{uuid.uuid4().hex[:8]}"


def _predictions(spark, rows):
    return spark.createDataFrame([(t.strip(), t, "s", url, [0.4, 0.6], 1, NOON, NOON) for t, url in rows], PREDICTION_TABLE_SCHEMA)


def test_service_scores_every_unscored_headline_once_and_resumes(spark, base):
    folder = table_dir("odd")
    scored = service.run_headline_service(spark, folder, base)
    keys = [r.title_key for r in scored.select("title_key").collect()]
    unscored = delivery.reconcile_headline_delivery(spark, folder).where("n_scored = 0")
    assert sorted(keys) == sorted(r.title_key for r in unscored.select("title_key").collect())
    stored = stored_predictions(spark, f"{base}/predictions").count()
    assert stored == len(keys) + read_table(spark, folder, "prediction_log").count()
    service.run_headline_service(spark, folder, base)
    streams.stream_score_topic(spark, folder, base)
    assert stored_predictions(spark, f"{base}/predictions").count() == stored
    assert spark.read.parquet(f"{base}/reports/*/feed").count() == 100


def test_small_files_are_merged_and_rows_stay(spark, base):
    for i in range(5):
        append_predictions(_predictions(spark, [(f"title {i}", "u")]), base)
    compact_predictions(spark, base, max_files_a_day=5)
    assert stored_predictions(spark, base).select("_metadata.file_path").distinct().count() == 5
    compact_predictions(spark, base, max_files_a_day=4)
    append_predictions(_predictions(spark, [("late", "u")]), base)
    rows = stored_predictions(spark, base)
    assert rows.select("_metadata.file_path").distinct().count() == 2
    assert sorted(r.title for r in rows.collect()) == ["late", *(f"title {i}" for i in range(5))]


def test_removed_articles_leave_both_tables_and_stay_away(spark, base):
    # Made-up articles and labels.
    rows = [("Mill closes", "u1", 3), ("[Removed]", "u1", 2), (" [Removed] ", "u1", 5), ("[removed]", "u2", 1), ("[Removed]", "", 1),
            ("[Removed]", None, 1), ("Fair opens", "u3", 1)]
    articles = spark.createDataFrame([(t, u, dt.datetime(2025, 1, d)) for t, u, d in rows], "title string, url string, fetched_at timestamp")
    append_predictions(_predictions(spark, [("Mill closes", "u1"), ("Mill closes", "u1"), ("Fair opens", "u3"), ("Other", None)]), f"{base}/p")
    report = service.withdraw_articles(spark, articles, f"{base}/a", f"{base}/p").collect()
    assert [tuple(r) for r in report] == [("u1", dt.datetime(2025, 1, 2), 3, 2)]
    assert sorted(r.title for r in stored_predictions(spark, f"{base}/p").collect()) == ["Fair opens", "Other"]
    assert read_snapshot(spark, f"{base}/a").count() == 4
    model = train_sentiment(spark.createDataFrame([("good", "Positive"), ("bad", "Negative")], "text string, label_str string"), max_iter=2)
    again = _predictions(spark, [("Mill opens again", "u1"), ("News", "u4"), ("No url", None)]).drop("prob", "prediction")
    score_new_titles(spark, again, model, f"{base}/p")
    assert sorted(r.title for r in stored_predictions(spark, f"{base}/p").collect()) == ["Fair opens", "News", "No url", "Other"]
