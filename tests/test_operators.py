import datetime as dt

from headline_analytics.operators.clean import dedup_titles, first_per_key, search_articles, stamp_ingestion
from headline_analytics.operators.counts import merge_counts, sentiment_counts
from headline_analytics.operators.topk import latest_predictions

FX2 = [(1, 0, " Mill closes\t"), (2, 0, "Mill closes"), (3, 0, "mill closes"), (4, 0, "Mill  closes"),
       (5, 0, " \t\n"), (6, 0, None), (7, 1, "\u00a0Mill closes"), (8, 1, "Mill reopens")]


def _articles(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(base + dt.timedelta(seconds=o), 100 + b, o, t, "", "", "", None) for o, b, t in FX2]
    return spark.createDataFrame(rows, "fetched_at timestamp, response_id bigint, pos int, title string, "
                                       "description string, source string, url string, published_at timestamp")


def test_dedup_keeps_first_unstripped_title(spark):
    got = {r.title_key: r.title for r in dedup_titles(_articles(spark)).collect()}
    assert got == {"Mill closes": " Mill closes\t", "mill closes": "mill closes",
                   "Mill  closes": "Mill  closes", "Mill reopens": "Mill reopens"}


def test_dedup_is_idempotent_and_partition_independent(spark):
    a = _articles(spark)
    once = sorted(tuple(r) for r in dedup_titles(a).collect())
    spread = sorted(tuple(r) for r in dedup_titles(a.repartition(7)).collect())
    again = sorted(tuple(r) for r in dedup_titles(dedup_titles(a).drop("title_key")).collect())
    assert once == spread == again


def test_first_per_key_orders_with_nulls_last(spark):
    rows = [("k", None, 1), ("k", 5, 2), ("k", 9, 3), ("j", None, 4)]
    df = spark.createDataFrame(rows, "key string, v int, id int")
    got = {r.key: r.id for r in first_per_key(df, ["key"], [("v", "desc")]).collect()}
    assert got == {"k": 3, "j": 4}


def _fx6(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(f"t{i}", f"u{i}", base + dt.timedelta(seconds=i), 1 if i < 100 else 0) for i in range(250)]
    return spark.createDataFrame(rows, "title string, url string, ingested_at timestamp, prediction int")


def test_latest_feed_and_counts_limit_first(spark):
    df = _fx6(spark)
    latest = latest_predictions(df, 50).collect()
    assert [r.title for r in latest] == [f"t{i}" for i in range(249, 199, -1)]
    counts = {r.sentiment: r.cnt for r in sentiment_counts(df, 200).collect()}
    assert counts == {"Positive": 50, "Negative": 150}
    assert sentiment_counts(df.limit(0), 200).count() == 0
    merged = {r.sentiment: r.cnt for r in merge_counts(sentiment_counts(df, 200).unionByName(sentiment_counts(df, 200))).collect()}
    assert merged == {"Positive": 100, "Negative": 300}


def test_search_and_stamp(spark):
    rows = [("Tech News", "x", "en"), ("other", "about TECHNOLOGY", "en"), ("technology", "", "de"),
            ("technology", "", None), (None, None, "en")]
    df = spark.createDataFrame(rows, "title string, description string, lang string")
    assert search_articles(df, "technology", "en").count() == 1
    assert search_articles(df, "tech", "en").count() == 2
    assert search_articles(df, "technology", None).count() == 3
    at = dt.datetime(2024, 3, 1, 12)
    art = spark.createDataFrame([("t", "d", "s", "u", at)], "title string, description string, source string, "
                                                             "url string, published_at timestamp")
    assert stamp_ingestion(art, at).first().ingested_at == at


def test_latest_in_newest_days_equals_full_top_k(spark, scratch):
    import os
    import uuid

    from headline_analytics.functions.times import parse_utc, utc_day
    from headline_analytics.operators.topk import latest_first, latest_in_newest_days
    from tests.support import table_dir

    path = os.path.join(scratch, f"by-day-{uuid.uuid4().hex[:6]}")
    log = spark.read.parquet(f"{table_dir('sf0.01')}/prediction_log.parquet") \
        .withColumn("ingested_at", parse_utc("ingested_at"))
    log.withColumn("ingest_day", utc_day("ingested_at")).write.partitionBy("ingest_day").parquet(path)
    table = spark.read.parquet(path)
    n_dated = table.where("ingested_at IS NOT NULL").count()
    for n in (1, 50, 200, n_dated + 10):
        cols = ["ingested_at", "url", "title"]
        got = [tuple(r) for r in latest_in_newest_days(spark, path, n).select(*cols).collect()]
        want = [tuple(r) for r in latest_first(table, n, "ingested_at").select(*cols).collect()]
        assert got == want, n
