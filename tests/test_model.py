import itertools
import math
import os
import re

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from headline_analytics.model import load_model, positive_score, save_model, score, train_sentiment
from headline_analytics.operators.auc import area_under_roc, exact_auc
from headline_analytics.operators.features import term_counts, terms, tokenize, vector_entries
from headline_analytics.plans import corpus as corpus_jobs
from tests.murmur import bucket
from tests.support import table_dir

FX5 = [
    ("Harvest thrives as exports surge", "Positive"), ("Clinic celebrates successful vaccine trial", "Positive"),
    ("Railway wins award as ridership thrives", "Positive"), ("Students celebrate generous scholarship surge", "Positive"),
    ("Factory collapse leaves workers stranded", "Negative"), ("Storm damage forces painful closures", "Negative"),
    ("Auditors uncover fraud behind collapse", "Negative"), ("Drought damage ruins vineyards", "Negative"),
]


def _corpus(spark, rows):
    return spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(rows)], "text_id bigint, text string, label_str string")


def test_tokens_and_stop_words(spark):
    rows = [(1, "Better-than-feared Q3_sales, up 4.5%!"), (2, "Outlook is NOT good"), (3, "Café doesn't open"),
            (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "text_id bigint, text string")
    toks = {r.text_id: r.tokens for r in tokenize(df).collect()}
    assert toks == {1: ["better", "than", "feared", "q3_sales", "up", "4", "5"], 2: ["outlook", "is", "not", "good"],
                    3: ["caf", "doesn", "t", "open"], 4: [], 5: []}
    filtered = {r.text_id: r.filtered for r in terms(df).collect()}
    assert filtered == {1: ["better", "feared", "q3_sales", "4", "5"], 2: ["outlook", "good"],
                        3: ["caf", "doesn", "open"], 4: [], 5: []}


def test_buckets_match_murmur3_by_brute_force(spark):
    folder = table_dir("sf0.001")
    got = corpus_jobs.hashed_term_counts(spark, folder).collect()
    texts = {r.text_id: r.text for r in spark.read.parquet(f"{folder}/labelled_headlines.parquet").collect()}
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    expected = {}
    for tid, text in texts.items():
        for tok in re.findall(r"[a-z0-9_]+", (text or "").lower()):
            if tok not in stop:
                key = (tid, bucket(tok))
                expected[key] = expected.get(key, 0) + 1
    assert {(r.text_id, r.bucket): r["count"] for r in got} == expected


def test_idf_and_tfidf_consistent(spark):
    folder = table_dir("sf0.001")
    idf = {r.bucket: (r.doc_freq, r.idf) for r in corpus_jobs.idf_weights(spark, folder).collect()}
    n = corpus_jobs.corpus(spark, folder).count()
    for df_, w in idf.values():
        assert math.isclose(w, math.log((n + 1) / (df_ + 1)))
    counts = {(r.text_id, r.bucket): r["count"] for r in corpus_jobs.bucket_counts(corpus_jobs.corpus(spark, folder)).collect()}
    for r in corpus_jobs.tfidf_features(spark, folder).collect():
        assert math.isclose(r.weight, counts[(r.text_id, r.bucket)] * idf[r.bucket][1])


def test_fx5_model(spark, scratch):
    docs = _corpus(spark, FX5)
    model = train_sentiment(docs)
    scored = positive_score(docs, model, "text").collect()
    assert all((r.prob_positive > 0.5) == (r.label_str == "Positive") for r in scored)
    labelled = positive_score(docs, model, "text").select("prob_positive", (F.col("label_str") == "Positive").cast("int").alias("label"))
    assert exact_auc(labelled, "prob_positive", "label") == 1.0
    probe = spark.createDataFrame([("Tourism thrives",), ("Bridge collapse",), ("",)], "title string")
    preds = {r.title: r.prediction for r in score(probe, model).collect()}
    assert preds["Tourism thrives"] == 1 and preds["Bridge collapse"] == 0
    lr = model.stages[-1]
    empty = [r for r in score(probe, model).collect() if r.title == ""][0]
    assert math.isclose(empty.prob[1], 1 / (1 + math.exp(-lr.intercept)), rel_tol=1e-9)
    path = os.path.join(scratch, "fx5-model")
    save_model(model, path)
    again = {r.title: tuple(r.prob) for r in score(probe, load_model(path)).collect()}
    assert again == {r.title: tuple(r.prob) for r in score(probe, model).collect()}


def test_positive_majority_keeps_label_indices(spark):
    docs = _corpus(spark, FX5 + [("Festival thrives as crowds surge", "Positive")])
    model = train_sentiment(docs)
    probe = spark.createDataFrame([("Tourism thrives",), ("Bridge collapse",)], "title string")
    preds = {r.title: r.prediction for r in score(probe, model).collect()}
    assert preds == {"Tourism thrives": 1, "Bridge collapse": 0}


def test_score_matches_sigmoid_of_features(spark):
    docs = _corpus(spark, FX5)
    model = train_sentiment(docs)
    lr = model.stages[-1]
    w = lr.coefficients.toArray()
    featured = model.transform(docs.select("text", "label_str")).select("text", "features").collect()
    got = {r.text: r.prob_positive for r in positive_score(docs, model, "text").collect()}
    for r in featured:
        margin = float(np.dot(w, r.features.toArray())) + lr.intercept
        assert math.isclose(got[r.text], 1 / (1 + math.exp(-margin)), rel_tol=1e-9, abs_tol=1e-12)


def test_other_label_fails_the_fit(spark):
    with pytest.raises(Exception):
        train_sentiment(_corpus(spark, FX5 + [("Neutral day", "Neutral")]))


def test_exact_auc_brute_force(spark):
    # made-up scores with ties
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0), (0.9, 1), (0.2, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    r = area_under_roc(spark, df, "score", "label").first()
    assert (r.n_pos, r.n_neg) == (4, 4) and math.isclose(r.auc, brute)
    flipped = area_under_roc(spark, df.select((-F.col("score")).alias("score"), "label"), "score", "label").first()
    assert math.isclose(flipped.auc, 1 - brute)
    assert area_under_roc(spark, df.where("label = 1"), "score", "label").first().auc is None


def test_vector_entries_round_trip(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, [])], "id int, filtered array<string>")
    rows = vector_entries(term_counts(df), "rawFeatures", ["id"]).collect()
    assert sorted((r["id"], r["index"], r["value"]) for r in rows) == sorted([(1, bucket("a"), 2.0), (1, bucket("b"), 1.0)])


def test_stated_stop_words_are_sparks(spark):
    from headline_analytics.plans.sql_fragments import ENGLISH_STOP_WORDS

    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
