"""The jobs that fit the sentiment model and score articles with it, over stored tables."""

from collections import defaultdict

import pytest

from headline_analytics.functions.text import title_key
from headline_analytics.plans import corpus, providers
from headline_analytics.plans.common import articles
from tests.support import table_dir


@pytest.fixture(scope="module")
def folder():
    return table_dir("odd")


@pytest.fixture(scope="module")
def usable(spark, folder):
    """text_id to (text, label) of the rows that a model may learn from, chosen in plain Python."""
    rows = spark.read.parquet(f"{folder}/labelled_headlines.parquet").collect()
    return {r.text_id: (r.text, int(r.label_str == "Positive")) for r in rows
            if r.text and r.text.strip() and r.label_str in ("Positive", "Negative")}


def _auc(scored):
    """Share of (positive, negative) pairs in the right order, ties counting one half."""
    high, low = ([p for p, label in scored if label == wanted] for wanted in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in high for n in low) / (len(high) * len(low))


def test_trained_model_scores_every_usable_row(spark, folder, usable):
    rows = {r.text_id: r for r in corpus.train_sentiment_model(spark, folder).collect()}
    assert {i: r.label for i, r in rows.items()} == {i: label for i, (_, label) in usable.items()}
    assert all(r.prediction == int(r.prob_positive > 0.5) for r in rows.values())
    by_text = defaultdict(set)
    for i, r in rows.items():
        by_text[usable[i][0]].add(r.prob_positive)
    assert all(len(scores) == 1 for scores in by_text.values())
    training_auc = _auc([(r.prob_positive, r.label) for r in rows.values()])
    assert training_auc >= 0.85
    fit = corpus.fit_logistic_classifier(spark, folder).first()
    assert fit.n_rows == len(usable) and fit.n_iterations <= 50
    assert fit.training_auc == pytest.approx(training_auc, abs=1e-6)


def test_holdout_is_every_fifth_id(spark, folder, usable):
    held = [label for i, (_, label) in usable.items() if i % 5 == 0]
    row = corpus.evaluate_holdout_auc(spark, folder).first()
    assert (row.n_train, row.n_test, row.n_test_positive) == (len(usable) - len(held), len(held), sum(held))
    assert 0.5 < row.auc <= 1


def test_every_article_is_scored_and_counted_by_search_term(spark, folder):
    keyed = {(r.response_id, r.pos): r for r in
             articles(spark, folder, keep=["query"]).select("response_id", "pos", "query", title_key("title").alias("key")).collect()}
    scored = providers.score_articles(spark, folder).collect()
    assert len(scored) == len(keyed) and {(r.response_id, r.pos) for r in scored} == set(keyed)
    found = defaultdict(dict)
    for r in scored:
        assert sum(r.prob) == pytest.approx(1) and r.prediction == int(r.prob[1] > 0.5)
        article = keyed[r.response_id, r.pos]
        if article.key:
            found[article.query][article.key] = r.prediction
    counted = {r.query: (r.n_headlines, r.n_positive, r.n_negative) for r in providers.sentiment_by_search_term(spark, folder).collect()}
    assert counted == {q: (len(p), sum(p.values()), len(p) - sum(p.values())) for q, p in found.items()}
