"""Headlines from arrival to dashboard, and the models in service."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headline_analytics.model import score, train_sentiment
from headline_analytics.plans import delivery, prediction_log, providers, queue, retraining, topic
from headline_analytics.sources.predictions import PREDICTION_TABLE_SCHEMA
from tests.support import table_dir

# made-up labelled headlines
LABELLED = [("Harvest thrives as exports surge", "Positive"), ("Clinic celebrates vaccine trial", "Positive"),
            ("Railway wins award", "Positive"), ("Factory collapse leaves workers stranded", "Negative"),
            ("Storm damage forces closures", "Negative"), ("Auditors uncover fraud", "Negative")]


@pytest.fixture(scope="module")
def model(spark):
    return train_sentiment(spark.createDataFrame(LABELLED, "text string, label_str string"), max_iter=5)


@pytest.fixture
def run(scratch):
    return os.path.join(scratch, f"delivery-{uuid.uuid4().hex[:8]}")


def test_reconciliation_equals_plain_counts(spark):
    folder = table_dir("odd")
    stages = [providers.normalize_provider_responses(spark, folder), queue.read_queued_articles(spark, folder),
              topic.decode_topic_messages(spark, folder), prediction_log.dedup_prediction_log(spark, folder)]
    counts = [Counter(r.title.strip() for r in s.select("title").collect() if r.title and r.title.strip()) for s in stages]
    want = {key: tuple(c[key] for c in counts) for key in set().union(*counts)}
    assert {r[0]: tuple(r[1:]) for r in delivery.reconcile_headline_delivery(spark, folder).collect()} == want


def test_new_scores_reach_the_dashboard_once(spark, model, run):
    old = dt.datetime(2025, 1, 6)
    # made-up predictions and messages
    spark.createDataFrame([("Mill closes", "Mill closes", "s", "u", [0.9, 0.1], 0, old, old, old.date())],
                          f"{PREDICTION_TABLE_SCHEMA}, ingest_day date").write.partitionBy("ingest_day").parquet(f"{run}/table")
    rows = [(0, i, title, "s", f"u{i}", old, old + dt.timedelta(days=1), old + dt.timedelta(minutes=i))
            for i, title in enumerate([" Mill closes", "Harvest thrives", "Harvest thrives ", " ", None])]
    messages = spark.createDataFrame(rows, "partition int, offset long, title string, source string, url string, "
                                           "published_at timestamp, ingested_at timestamp, broker_time timestamp")
    first = delivery.refresh_dashboard(spark, messages, model, f"{run}/table", f"{run}/counts1").collect()
    assert [(r.title, r.sentiment) for r in first] == [("Harvest thrives", "Positive"), ("Mill closes", "Negative")]
    assert delivery.refresh_dashboard(spark, messages, model, f"{run}/table", f"{run}/counts2").collect() == first
    assert {r.sentiment: r.cnt for r in spark.read.parquet(f"{run}/counts2").collect()} == {"Positive": 1, "Negative": 1}


def test_deliveries_resume_and_ignore_what_a_stopped_run_left(spark, model, run):
    responses = spark.read.parquet(f"{table_dir('sf0.01')}/provider_responses.parquet")
    half = responses.where(F.pmod("response_id", F.lit(2)) == 0)
    # the state of a run stopped before its end: ids and predictions without a row in `runs`
    responses.select("response_id").write.parquet(f"{run}/responses/run=stopped")
    for name, rows in [("first", half), ("both", responses), ("again", responses)]:
        delivery.ingest_delivery(spark, rows, name, run, model)
    report = {r.delivery: r for r in delivery.delivery_report(spark, run).collect()}
    total = [sum(r[c] for r in report.values()) for c in ("n_new_responses", "n_articles", "n_predictions")]
    articles = providers.articles(spark, table_dir("sf0.01"))
    keys = {r.title.strip() for r in articles.select("title").collect()} - {""}
    assert total == [responses.count(), articles.count(), len(keys)]
    again = report["again"]
    assert again.n_received == responses.count()
    assert (again.n_new_responses, again.n_articles, again.n_quarantined, again.n_predictions) == (0, 0, 0, 0)


def test_rescoring_keeps_every_distinct_row(spark, model, run):
    log = spark.read.parquet(f"{table_dir('odd')}/prediction_log.parquet")
    rows = prediction_log.rescore_log(spark, log, model, f"{run}/table").collect()
    assert len(rows) == log.distinct().count()
    assert all(len(r.prob) == 2 and r.prediction == int(r.prob[1] > 0.5) for r in rows)


def test_promotion_resumes_and_leaves_the_best_model_in_service(spark, run):
    # made-up labels over two months; ids divisible by five are held out
    rows = [(i, *LABELLED[i % 6], dt.datetime(2025, 1 + i // 30, 5)) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text_id long, text string, label_str string, labelled_at timestamp")
    january = retraining.promote_candidates(spark, labelled.where("text_id < 30"), run).collect()
    both = retraining.promote_candidates(spark, labelled, run).collect()
    assert both[0] == january[0] and [r.month.month for r in both] == [1, 2]
    assert [(r.n_train, r.candidate_auc, r.promoted) for r in both] == [(24, 1.0, True), (48, 1.0, False)]
    served = retraining.serving_model(spark, run, lambda: pytest.fail("a model is in service"))
    probe = spark.createDataFrame([("Harvest thrives",), ("Auditors uncover fraud",)], "title string")
    assert [r.prediction for r in score(probe, served).collect()] == [1, 0]


def test_tuning_chooses_one_penalty_and_keeps_texts_together(spark, run):
    labelled = spark.createDataFrame([(i, *LABELLED[i % 6]) for i in range(24)], "text_id long, text string, label_str string")
    folds = retraining.with_folds(labelled, 2).groupBy("text").agg(F.countDistinct("fold").alias("n"))
    assert folds.where("n > 1").count() == 0
    rows = retraining.tune_regularisation(spark, labelled, run, (0.01, 0.1), folds=2).collect()
    assert len(rows) == 4 and len({r.reg_param for r in rows if r.chosen}) == 1
    assert all(r.n_train + r.n_test == 24 for r in rows)
    assert retraining.model_in_service(spark, run) is not None
    nothing = retraining.tune_regularisation(spark, labelled.where("false"), f"{run}-empty").collect()
    assert len(nothing) == 9 and all(r.auc is None for r in nothing)
