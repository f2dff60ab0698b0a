"""Vocabulary reports checked against plain Python over the same rows."""

import re
from collections import Counter, defaultdict

from pyspark.ml.feature import StopWordsRemover

from headline_analytics.plans import corpus, prediction_log
from tests.support import table_dir


def _terms(text, stop):
    return [t for t in re.findall(r"[a-z0-9_]+", (text or "").lower()) if t not in stop]


def test_term_document_frequency(spark):
    folder = table_dir("odd")
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    docs = corpus.corpus(spark, folder).collect()
    occ, dfreq, pos, neg = Counter(), Counter(), Counter(), Counter()
    for d in docs:
        ts = _terms(d.text, stop)
        occ.update(ts)
        for t in set(ts):
            dfreq[t] += 1
            (pos if d.label_str == "Positive" else neg)[t] += 1
    got = {r.term: (r.n_occurrences, r.doc_freq, r.docs_positive, r.docs_negative)
           for r in corpus.term_document_frequency(spark, folder).collect()}
    assert got == {t: (occ[t], dfreq[t], pos[t], neg[t]) for t in occ}


def test_top_terms_by_sentiment(spark):
    folder = table_dir("odd")
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    log = spark.read.parquet(f"{folder}/prediction_log.parquet").distinct().collect()
    counts = defaultdict(Counter)
    for r in log:
        counts["Positive" if r.prediction == 1 else "Negative"].update(_terms(r.title, stop))
    want = set()
    for s, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want |= {(s, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {(r.sentiment, r.rank, r.term, r.n) for r in prediction_log.top_terms_by_sentiment(spark, folder).collect()}
    assert got == want


def test_prediction_drift_by_day(spark):
    from headline_analytics.functions.times import parse_utc
    from headline_analytics.model import score
    from headline_analytics.plans.common import sentiment_model

    folder = table_dir("sf0.001")
    model = sentiment_model(spark, folder)
    log = spark.read.parquet(f"{folder}/prediction_log.parquet").distinct()
    timed = log.withColumn("t", parse_utc("ingested_at")).where("t IS NOT NULL").withColumnRenamed("prediction", "stored")
    want = {}
    for r in score(timed, model, "title").collect():
        n, sp, cp, ch = want.get(r.t.date(), (0, 0, 0, 0))
        s_pos, c_pos = r.stored == 1, r.prediction == 1
        want[r.t.date()] = (n + 1, sp + s_pos, cp + c_pos, ch + (s_pos != c_pos))
    got = {r.day: (r.n_rows, r.n_stored_positive, r.n_current_positive, r.n_changed)
           for r in prediction_log.prediction_drift_by_day(spark, folder).collect()}
    assert got == want
