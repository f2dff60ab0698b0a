import datetime as dt
import json

from headline_analytics.sources import newsdata_articles, normalize_articles, response_quality
from headline_analytics.sources.corpus import labelled_corpus, rejected_corpus_rows

FETCHED = dt.datetime(2024, 3, 1, 12, 0, 0)
NEWSAPI_BODY = json.dumps({"status": "ok", "articles": [
    {"title": "Harbour reopens early", "description": "Ships return", "source": {"id": None, "name": "Coast Wire"},
     "url": "https://example.com/a", "publishedAt": "2024-03-01T10:00:00Z"},
    {"title": None, "description": None, "source": None, "url": None, "publishedAt": ""}]})
NEWSDATA_BODY = json.dumps({"status": "success", "results": [
    {"title": " Harbour reopens early ", "description": None, "source_id": "portdaily",
     "link": "https://example.com/b", "pubDate": "2024-03-01 11:00:00"},
    {"title": "Mill closes after flood"}]})


def _responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, provider string, fetched_at timestamp, http_status int, body string")


def test_both_mappings(spark):
    df = _responses(spark, [(1, "newsapi", FETCHED, 200, NEWSAPI_BODY), (2, "newsdata", FETCHED, 200, NEWSDATA_BODY)])
    got = sorted(tuple(r) for r in normalize_articles(df).select(
        "provider", "pos", "title", "description", "source", "url", "published_at").collect())
    assert got == [
        ("newsapi", 0, "Harbour reopens early", "Ships return", "Coast Wire", "https://example.com/a",
         dt.datetime(2024, 3, 1, 10)),
        ("newsapi", 1, "", "", "", "", FETCHED),
        ("newsdata", 0, " Harbour reopens early ", "", "portdaily", "https://example.com/b", dt.datetime(2024, 3, 1, 11)),
        ("newsdata", 1, "Mill closes after flood", "", "", "", FETCHED),
    ]


def test_empty_and_null_arrays_give_no_rows(spark):
    df = _responses(spark, [(1, "newsapi", FETCHED, 200, "{}"), (2, "newsdata", FETCHED, 200, '{"results": null}'),
                            (3, "newsapi", FETCHED, 200, '{"articles": null}'),
                            (4, "newsapi", FETCHED, 500, "<html>error</html>")])
    assert normalize_articles(df).count() == 0
    quality = {r.response_id: (r.parsed, r.n_items) for r in response_quality(df).collect()}
    assert quality == {1: (True, 0), 2: (True, 0), 3: (True, 0), 4: (False, 0)}


def test_newsdata_page_cut_and_unknown_provider(spark):
    body = json.dumps({"results": [{"title": f"t{i}"} for i in range(60)]})
    df = _responses(spark, [(1, "newsdata", FETCHED, 200, body)])
    assert sorted(r.pos for r in newsdata_articles(df).collect()) == list(range(50))
    assert response_quality(df).first().n_items == 60
    other = _responses(spark, [(2, "NewsData", FETCHED, 200, NEWSAPI_BODY), (3, None, FETCHED, 200, NEWSAPI_BODY)])
    assert normalize_articles(other).count() == 4


def test_labelled_corpus_rejects(spark):
    # made-up labelled rows: good, blank, wrong labels
    rows = [(1, "Rain ends", "Positive"), (2, "  ", "Negative"), (3, "x", "positive"), (4, "y", "Positive "),
            (5, None, "Negative"), (6, "z", None), (7, "Storm hits", "Negative")]
    df = spark.createDataFrame(rows, "text_id bigint, text string, label_str string")
    assert sorted(r.text_id for r in labelled_corpus(df).collect()) == [1, 7]
    reasons = {r.text_id: r.reason for r in rejected_corpus_rows(df).collect()}
    assert reasons == {2: "blank_text", 3: "unknown_label", 4: "unknown_label", 5: "blank_text", 6: "unknown_label"}


def test_kafka_subscription_options(spark):
    import pytest

    from headline_analytics.sources.messages import kafka_options, read_kafka

    assert kafka_options("broker:9092", "news-headlines") == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "news-headlines", "startingOffsets": "latest"}
    assert kafka_options("b:9092", "t", "earliest", 10000)["maxOffsetsPerTrigger"] == "10000"
    try:
        read_kafka(spark, "broker:9092", "news-headlines")
    except Exception as exc:
        # without the connector on the classpath the source cannot be found
        assert "kafka" in str(exc).lower()
    else:
        pytest.skip("kafka connector present; subscribing needs a broker")
