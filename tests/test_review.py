"""Doubtful labels, explained scores, missed periods and reworded headlines, on made-up rows."""

import datetime as dt
import math
import uuid
from collections import defaultdict

import pytest

from headline_analytics.model import positive_score, train_sentiment
from headline_analytics.plans import review
from headline_analytics.sources.corpus import labelled_corpus

WORDS = {"Positive": ["harvest thrives", "clinic celebrates", "railway wins"], "Negative": ["factory collapses", "storm damages", "auditors suspect"]}


def _labelled(spark, n=60):
    rows = [(i, f"{WORDS[label][i // 7 % 3]} town{i % 7}", label) for i in range(n) for label in [["Positive", "Negative"][i % 2]]]
    return spark.createDataFrame(rows + [(900, "harvest thrives again", "Negative"), (901, "harvest thrives again", "Positive"), (902, " ", "Positive"),
                                         (903, "x", "positive")], "text_id long, text string, label_str string")


def test_wrong_labels_are_suspect_and_equal_texts_agree(spark):
    rows = {r.text_id: r for r in review.score_unseen(_labelled(spark)).collect()}
    assert set(rows) == {*range(60), 900, 901}
    assert rows[900].suspect and not rows[901].suspect and rows[900].n_disputing == rows[901].n_disputing == 1
    assert rows[900].prob_positive == rows[901].prob_positive and sum(r.suspect for r in rows.values()) == 1
    one_label = review.score_unseen(_labelled(spark).where("label_str = 'Positive'")).collect()
    assert one_label and all(r.prob_positive is None and not r.suspect for r in one_label)


def test_contributions_add_up_to_the_log_odds(spark):
    model = train_sentiment(labelled_corpus(_labelled(spark)), max_iter=5)
    titles = ["Harvest thrives, harvest wins", "harvest THRIVES, harvest wins", "storm unknownword", "the of", "", "storm"]
    headlines = spark.createDataFrame([(t,) for t in titles], "title_key string")
    odds = {r.title_key: math.log(r.prob_positive / (1 - r.prob_positive)) for r in positive_score(headlines, model, "title_key").collect()}
    parts = defaultdict(dict)
    for r in review.explain_scores(headlines, model).collect():
        parts[r.title_key][r.term] = r
        assert r.log_odds == pytest.approx(odds[r.title_key])
    assert set(parts) == {titles[0], titles[1], titles[2], "storm"}
    for rows in parts.values():
        assert sum(r.contribution for r in rows.values()) == pytest.approx(next(iter(rows.values())).log_odds - odds[""])
    assert parts[titles[0]]["harvest"].n == 2 and parts[titles[0]]["harvest"].contribution > 0 > parts["storm"]["storm"].contribution
    assert parts[titles[2]]["unknownword"].contribution == pytest.approx(0)


def test_gaps_are_what_no_span_covers(spark):
    at = lambda h: dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)
    spans = [("a", 0, 5), ("a", 1, 2), ("a", 5, 6), ("a", 8, 60), ("a", 30, 31), ("a", 70, 71), (None, 0, 1), (None, 2, 3)]
    rows = spark.createDataFrame([(f, at(s), at(e)) for f, s, e in spans], "feed string, start timestamp, end timestamp")
    got = {(r.feed, r.missed_from, r.missed_until) for r in review.gaps_between(rows, ["feed"]).collect()}
    assert got == {("a", at(6), at(8)), ("a", at(60), at(70)), (None, at(1), at(2))}


def test_history_is_the_same_in_any_order_of_arrival(spark, scratch):
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [("u", day(d), d, 0, t) for d, t in [(1, "A"), (2, " A "), (3, "B"), (4, "A"), (5, " ")]] + [("", day(1), 9, 0, "X")]
    table = lambda part: spark.createDataFrame(part, "url string, fetched_at timestamp, response_id long, pos int, title string")
    path = f"{scratch}/{uuid.uuid4().hex}"
    for part in (rows[2:4], rows[:1], rows, rows[1:3]):
        history = review.record_revisions(spark, table(part), path)
    assert sorted(map(tuple, history.collect())) == [
        ("u", 1, "A", day(1), day(3), 2), ("u", 2, "B", day(3), day(4), 1), ("u", 3, "A", day(4), None, 1)]
