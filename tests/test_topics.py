"""Topics of headlines, on made-up rows."""

import random

from headline_analytics.plans.topics import sentiment_by_topic, topic_sentiment, with_topics
from tests.support import table_dir

THEMES = {"sport": "match goal striker league coach", "money": "bank shares profit market bonds", "weather": "storm rain flood wind snow"}
SCHEMA = "day date, title string, sentiment string, theme string"


def _headlines(spark):
    rng = random.Random(4)
    rows = [(None, " ".join(rng.sample(words.split(), 4)), "Positive" if theme == "sport" else "Negative", theme)
            for theme, words in THEMES.items() for _ in range(40)]
    return spark.createDataFrame(rows + [(None, title, "Negative", None) for title in (None, "", "the of", "?!")], SCHEMA)


def test_headlines_with_the_same_words_share_a_topic(spark):
    rows = with_topics(_headlines(spark), k=3).collect()
    assert len(rows) == 124
    topics = {theme: {(r.topic_id, r.topic) for r in rows if r.theme == theme} for theme in [*THEMES, None]}
    assert topics.pop(None) == {(None, None)}
    assert len(set.union(*topics.values())) == 3
    for theme, found in topics.items():
        [(_, name)] = found
        assert len(name.split(", ")) == 3 and set(name.split(", ")) <= set(THEMES[theme].split())


def test_shares_count_every_headline(spark):
    counted = topic_sentiment(with_topics(_headlines(spark), k=3)).collect()
    assert sorted((r.n_headlines, r.n_positive, r.share_positive) for r in counted) == [(4, 0, 0), (40, 0, 0), (40, 0, 0), (40, 40, 1)]


def test_tables_without_words_have_no_topics(spark):
    assert with_topics(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(None, "storm", "Negative", None)] * 3, SCHEMA)
    assert {(r.topic_id, r.topic) for r in with_topics(same).collect()} == {(0, "storm")}


def test_logged_headlines_are_all_counted(spark):
    from headline_analytics.operators.predictions import latest_per_title
    log = spark.read.parquet(f"{table_dir('odd')}/prediction_log.parquet")
    assert sum(r.n_headlines for r in sentiment_by_topic(spark, table_dir("odd")).collect()) == latest_per_title(log).count()
