"""Property checks: title keys strip like Python, de-duplication is stable, counts add up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headline_analytics.functions.text import PY_WHITESPACE, title_key
from headline_analytics.operators.clean import dedup_titles
from headline_analytics.operators.counts import sentiment_counts

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
spaced_text = st.text(alphabet=st.sampled_from(list(PY_WHITESPACE) + ["\u200b", "\ufeff", "a", "B", "é", " "]),
                      max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), spaced_text, st.text(max_size=10)), min_size=1, max_size=40))
def test_title_key_is_python_strip(spark, titles):
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select("t", title_key("t").alias("k")).collect()
    assert [r.k for r in rows] == [None if t is None else t.strip() for t in titles]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Mill", " Mill", "mill\t", "\u3000Mill", "", None, "Rain"]),
                          st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=30),
       st.integers(1, 6))
def test_dedup_is_idempotent_and_partition_free(spark, rows, parts):
    base = dt.datetime(2025, 1, 6)
    data = [(base + dt.timedelta(hours=h), 10 + i, p, t, "", "", "", None) for i, (t, h, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "fetched_at timestamp, response_id bigint, pos int, title string, "
                                     "description string, source string, url string, published_at timestamp")
    once = sorted(tuple(r) for r in dedup_titles(df).collect())
    assert once == sorted(tuple(r) for r in dedup_titles(df.repartition(parts)).collect())
    assert once == sorted(tuple(r) for r in dedup_titles(dedup_titles(df).drop("title_key")).collect())
    firsts = {}
    for t, h, p, i in sorted(((t, h, p, i) for i, (t, h, p) in enumerate(rows)), key=lambda x: (x[1], 10 + x[3], x[2])):
        key = (t or "").strip()
        if key and key not in firsts:
            firsts[key] = t
    assert {r[0]: r[4] for r in once} == firsts


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 500)), st.sampled_from([0, 1, 2, None])), max_size=60),
       st.integers(1, 80))
def test_recent_counts_add_up(spark, rows, last):
    base = dt.datetime(2025, 1, 6)
    data = [(f"t{i}", f"u{i}", None if s is None else base + dt.timedelta(seconds=s), p) for i, (s, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "title string, url string, ingested_at timestamp, prediction int")
    counts = {r.sentiment: r.cnt for r in sentiment_counts(df, last).collect()}
    assert sum(counts.values()) == min(last, len(rows))
