"""Jobs over landed provider responses (`provider_responses`)."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from headline_analytics.model import score
from headline_analytics.operators import clean
from headline_analytics.operators.prediction_table import score_new_titles
from headline_analytics.operators.snapshots import commit_snapshot, read_optional, read_sidecar, read_snapshot
from headline_analytics.operators.topk import newest_articles as newest
from headline_analytics.plans.common import articles, sentiment_model
from headline_analytics.plans.sql_fragments import articles_cte, first_per_title, strip as sql_strip
from headline_analytics.sources import providers as prov
from headline_analytics.sources.predictions import read_scored_titles
from headline_analytics.tables import new_run_dir, read_table

ARTICLE_OUT = ["response_id", "pos", "title", "description", "source", "url", "published_at"]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_responses")


def newsapi_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response read as a NewsAPI body: one row per element of `articles`."""
    return prov.newsapi_articles(_responses(spark, folder)).select(*ARTICLE_OUT)


def newsdata_articles(spark: SparkSession, folder: str, size: int = prov.NEWSDATA_PAGE_SIZE) -> DataFrame:
    """Every landed response read as a NewsData body: the first `size` elements of `results`."""
    return prov.newsdata_articles(_responses(spark, folder), size).select(*ARTICLE_OUT)


def ingest_responses(spark: SparkSession, responses: DataFrame, articles_path: str,
                     quarantine_path: str) -> DataFrame:
    """Normalise responses not seen before into an append-only articles table.

    Responses whose id already appears in the articles or quarantine table are skipped
    (a left anti join on response_id), so a rerun over the same landing area appends
    nothing. Bodies that are not JSON objects go to the quarantine with their raw text.
    Returns the articles table after the append.
    """
    done_parts = [t.select("response_id") for t in
                  (read_optional(spark, articles_path), read_optional(spark, quarantine_path)) if t is not None]
    fresh = responses
    if done_parts:
        done = done_parts[0]
        for part in done_parts[1:]:
            done = done.unionByName(part)
        fresh = responses.join(done.distinct(), "response_id", "left_anti")
    parsed = prov.parse_responses(fresh).persist()
    try:
        parsed.where(~F.col("parsed")).select("response_id", "body").write.mode("append").parquet(quarantine_path)
        prov.parsed_articles(parsed).write.mode("append").parquet(articles_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(articles_path)


def normalize_provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise all landed responses into a fresh articles table, quarantining non-JSON bodies."""
    run = new_run_dir(spark, "normalize_provider_responses")
    return ingest_responses(spark, _responses(spark, folder), f"{run}/articles", f"{run}/quarantine")


def response_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per response: mapping, whether the body parses, item count and item defects."""
    return prov.response_quality(_responses(spark, folder))


def search_articles(spark: SparkSession, folder: str, term: str = "technology",
                    lang: str | None = "en") -> DataFrame:
    """Articles matching `term` in title or description, from responses in language `lang`."""
    a = articles(spark, folder, keep=["lang"])
    return clean.search_articles(a, term, lang).select("response_id", "pos", "title", "description", "lang")


def stamp_ingestion(spark: SparkSession, folder: str, at: datetime | None = None) -> DataFrame:
    """The five article fields of every normalised article plus the ingestion time `at`."""
    return clean.stamp_ingestion(articles(spark, folder), at)


def dedup_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The first article (by fetch time, response, position) of each stripped title."""
    return (clean.dedup_titles(articles(spark, folder))
            .select("title_key", "response_id", "pos", "title", "source", "url", "published_at"))


def newest_articles(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The `n` newest distinct articles by publication time."""
    return newest(dedup_titles(spark, folder), n).select("title_key", "title", "source", "url", "published_at")


def provider_title_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many title keys came only through NewsAPI, only through NewsData, or through both."""
    keyed = clean.keyed_titles(articles(spark, folder))
    is_nd = (prov.mapping_of(F.col("provider")) == F.lit(prov.NEWSDATA)).cast("int")
    per_key = keyed.groupBy("title_key").agg(F.max(is_nd).alias("nd"), F.min(is_nd).alias("nd_min"))
    group = (F.when(F.col("nd_min") == 1, F.lit("newsdata_only"))
             .when(F.col("nd") == 0, F.lit("newsapi_only")).otherwise(F.lit("both")))
    return per_key.groupBy(group.alias("overlap")).agg(F.count(F.lit(1)).alias("n_keys"))


def seen_title_partials(articles_df: DataFrame) -> DataFrame:
    """Per title key: first and last sighting, url of the first row and the row count."""
    keyed = clean.keyed_titles(articles_df)
    first = F.min(F.struct("fetched_at", "response_id", "pos", "url"))
    return (keyed.groupBy("title_key")
            .agg(F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
                 first.alias("first_row"), F.count(F.lit(1)).alias("n_seen")))


def merge_seen_titles_table(spark: SparkSession, responses: DataFrame, table_path: str) -> DataFrame:
    """Upsert the title keys of newly landed responses into the seen-titles table.

    The merge is associative (least, greatest, first by fetch order, sum), so merging in
    any number of runs equals one run over everything. Responses already merged are
    skipped by id, so a rerun changes nothing. Returns the table after the merge.
    """
    merged_ids = read_sidecar(spark, table_path, "responses")
    fresh = responses if merged_ids is None else responses.join(merged_ids, "response_id", "left_anti")
    partial = seen_title_partials(prov.normalize_articles(fresh))
    current = read_snapshot(spark, table_path)
    if current is not None:
        first_row = F.struct(F.col("first_fetched_at").alias("fetched_at"),
                             F.col("first_response_id").alias("response_id"),
                             F.col("first_pos").alias("pos"), F.col("first_url").alias("url"))
        old = current.select("title_key", "first_fetched_at", "last_fetched_at",
                             first_row.alias("first_row"), "n_seen")
        partial = old.unionByName(partial)
    state = (partial.groupBy("title_key")
             .agg(F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"),
                  F.min("first_row").alias("first_row"), F.sum("n_seen").alias("n_seen"))
             .select("title_key", "first_fetched_at", "last_fetched_at",
                     F.col("first_row.response_id").alias("first_response_id"),
                     F.col("first_row.pos").alias("first_pos"),
                     F.col("first_row.url").alias("first_url"), F.col("n_seen").cast("long").alias("n_seen")))
    ids = fresh.select("response_id")
    if merged_ids is not None:
        ids = merged_ids.unionByName(ids)
    commit_snapshot(spark, table_path, state, {"responses": ids.distinct()})
    return read_snapshot(spark, table_path)


def merge_seen_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed responses into a fresh seen-titles table."""
    table = merge_seen_titles_table(spark, _responses(spark, folder), new_run_dir(spark, "seen_titles"))
    return table.select("title_key", "first_fetched_at", "last_fetched_at", "first_url", "n_seen")


_WIRE_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "false"}


def _write_messages(rows: DataFrame, path: str) -> None:
    message = F.struct("title", "description", "source", "url",
                       F.col("published_at").alias("publishedAt"), F.col("ingested_at").alias("ingestedAt"))
    rows.select(F.to_json(message, _WIRE_TIME).alias("value")).write.mode("overwrite").text(path)


def _publish_pending(spark: SparkSession, outbox: str) -> None:
    """Write the messages of any staged run whose messages are missing (a run stopped between steps)."""
    staged = read_optional(spark, f"{outbox}/rows")
    if staged is None:
        return
    try:
        sent = {r.run for r in spark.read.text(f"{outbox}/messages").select("run").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sent = set()
    for (run,) in staged.select("run").distinct().collect():
        if run not in sent:
            _write_messages(staged.where(F.col("run") == run), f"{outbox}/messages/run={run}")


def produce_messages(spark: SparkSession, articles_df: DataFrame, outbox: str,
                     at: datetime | None = None) -> DataFrame:
    """Publish each title key once ever as a six-field JSON message (an outbox).

    The first article per non-empty key (by fetch time, response, position) is kept with
    its unstripped title; keys already staged in `outbox/rows` by earlier runs are skipped.
    The stamped rows are staged first, under `run=<id>`, and are the record of published
    keys; the JSON lines are then derived from them, so each message carries the one
    ingestion time that was staged. A run stopped between the two steps is completed by the
    next run before it stages anything new, so no key is lost or published twice.
    Returns this run's rows.
    """
    _publish_pending(spark, outbox)
    firsts = clean.dedup_titles(articles_df)
    staged = read_optional(spark, f"{outbox}/rows")
    if staged is not None:
        firsts = firsts.join(staged.select("title_key"), "title_key", "left_anti")
    stamp = clean.utc_literal(at) if at is not None else F.current_timestamp()
    run = uuid.uuid4().hex[:12]
    rows_path = f"{outbox}/rows/run={run}"
    (firsts.select("title_key", *clean.ARTICLE_FIELDS, stamp.alias("ingested_at"))
     .write.mode("overwrite").parquet(rows_path))
    rows = spark.read.parquet(rows_path)
    _write_messages(rows, f"{outbox}/messages/run={run}")
    return rows


def produce_article_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Producer job over all landed responses into a fresh outbox."""
    return produce_messages(spark, articles(spark, folder), new_run_dir(spark, "outbox"))


def score_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Score every normalised article title, with no filtering."""
    model = sentiment_model(spark, folder)
    return score(articles(spark, folder), model, "title").select("response_id", "pos", "prob", "prediction")


def backfill_predictions(spark: SparkSession, articles_df: DataFrame, model, predictions_path: str,
                         at: datetime | None = None) -> DataFrame:
    """Score the first article of each title key not yet in the predictions table and append it.

    Keys already present are skipped with a left anti join, so rerunning over the same
    input appends nothing. Times are stored as UTC timestamps and the table is partitioned
    by the UTC day of ingestion. Returns the table.
    """
    stamp = clean.utc_literal(at) if at is not None else F.current_timestamp()
    score_new_titles(spark, clean.dedup_titles(articles_df).withColumn("ingested_at", stamp), model, predictions_path)
    return read_scored_titles(spark, predictions_path)


def backfill_score_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a fresh predictions table from all landed responses."""
    return backfill_predictions(spark, articles(spark, folder), sentiment_model(spark, folder),
                                new_run_dir(spark, "predictions"))


def sentiment_by_search_term(spark: SparkSession, folder: str) -> DataFrame:
    """Per search term: distinct headlines returned, and how many scored Positive and Negative.

    The score depends only on the lower-cased word tokens, which stripping leaves unchanged,
    so each distinct (query, key) pair is scored on the key itself; no join back is needed.
    """
    keyed = clean.keyed_titles(articles(spark, folder, keep=["query"]))
    pairs = keyed.select("query", "title_key").distinct()
    scored = score(pairs, sentiment_model(spark, folder), "title_key")
    return (scored.groupBy("query")
            .agg(F.count(F.lit(1)).alias("n_headlines"),
                 F.count(F.when(F.col("prediction") == 1, 1)).alias("n_positive"),
                 F.count(F.when(F.col("prediction") != 1, 1)).alias("n_negative")))


# Reference SQL (DuckDB) stating what the jobs above return.

NEWSAPI_ARTICLES_SQL = f"""
SELECT response_id, pos, title, description, source, url, published_at FROM {articles_cte('newsapi')}
"""

NEWSDATA_ARTICLES_SQL = f"""
SELECT response_id, pos, title, description, source, url, published_at FROM {articles_cte('newsdata')}
"""

NORMALIZE_PROVIDER_RESPONSES_SQL = f"""
SELECT response_id, pos, provider, title, description, source, url, published_at, fetched_at
FROM {articles_cte()}
"""

RESPONSE_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT response_id, provider, http_status,
         CASE WHEN coalesce(provider = 'newsdata', false) THEN 'newsdata' ELSE 'newsapi' END AS mapping,
         coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS parsed, body
  FROM provider_responses),
a AS (
  SELECT *, json_extract(CASE WHEN parsed THEN body END,
                         CASE WHEN mapping = 'newsdata' THEN '$.results' ELSE '$.articles' END) AS arr FROM r),
items AS (
  SELECT response_id, json_extract(arr, '$[' || i || ']') AS item, mapping
  FROM (SELECT *, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM a WHERE json_type(arr) = 'ARRAY'))
SELECT a.response_id, a.provider, a.http_status, a.mapping, a.parsed,
       coalesce(CASE WHEN json_type(a.arr) = 'ARRAY' THEN json_array_length(a.arr) END, 0)::INT AS n_items,
       coalesce((SELECT count(*) FROM items WHERE items.response_id = a.response_id
                 AND coalesce({sql_strip("items.item->>'$.title'")}, '') = ''), 0)::INT AS n_blank_titles,
       coalesce((SELECT count(*) FROM items WHERE items.response_id = a.response_id
                 AND coalesce(CASE WHEN items.mapping = 'newsdata' THEN items.item->>'$.pubDate'
                                   ELSE items.item->>'$.publishedAt' END, '') = ''), 0)::INT AS n_default_dates
FROM a
"""

SEARCH_ARTICLES_SQL = f"""
SELECT response_id, pos, title, description, lang FROM {articles_cte(extra=', lang')}
WHERE (contains(lower(title), 'technology') OR contains(lower(description), 'technology')) AND lang = 'en'
"""

DEDUP_TITLES_SQL = f"""
SELECT title_key, response_id, pos, title, source, url, published_at FROM {first_per_title(articles_cte())}
"""

NEWEST_ARTICLES_SQL = f"""
SELECT title_key, title, source, url, published_at FROM {first_per_title(articles_cte())}
ORDER BY published_at DESC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST LIMIT 50
"""

PROVIDER_TITLE_OVERLAP_SQL = f"""
SELECT overlap, count(*) AS n_keys FROM (
  SELECT title_key, CASE WHEN min(is_nd) = 1 THEN 'newsdata_only' WHEN max(is_nd) = 0 THEN 'newsapi_only'
                         ELSE 'both' END AS overlap
  FROM (SELECT {sql_strip('title')} AS title_key,
               CASE WHEN provider = 'newsdata' THEN 1 ELSE 0 END AS is_nd FROM {articles_cte()})
  WHERE title_key <> '' GROUP BY title_key)
GROUP BY overlap
"""

MERGE_SEEN_TITLES_SQL = f"""
SELECT title_key, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min(url, (fetched_at, response_id, pos)) AS first_url, count(*) AS n_seen
FROM (SELECT *, {sql_strip('title')} AS title_key FROM {articles_cte()}) WHERE title_key <> ''
GROUP BY title_key
"""
