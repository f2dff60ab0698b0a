"""Jobs over the article-message file lines (`queued_articles`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.model import score
from headline_analytics.operators.clean import first_per_key, keyed_titles
from headline_analytics.operators.counts import count_by_sentiment
from headline_analytics.operators.topk import latest_predictions
from headline_analytics.plans.common import sentiment_model
from headline_analytics.sources.message_files import message_lines
from headline_analytics.plans.sql_fragments import parse_utc as sql_utc
from headline_analytics.tables import new_run_dir, read_table

QUEUED_OUT = ["file_name", "line_no", "title", "description", "source", "url",
              "published_at", "ingested_at", "corrupt"]


def queued_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed message lines; empty lines give no row, re-sent files give their own rows."""
    return message_lines(read_table(spark, folder, "queued_articles"), keep=["file_name", "line_no"])


def read_queued_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of the message lines with the declared schema; corrupt lines kept in a quarantine."""
    lines = queued_messages(spark, folder)
    path = f"{new_run_dir(spark, 'quarantine')}/lines"
    lines.where("corrupt").select("file_name", "line_no", F.col("raw_line").alias("line")) \
        .write.mode("overwrite").parquet(path)
    return lines.select(*QUEUED_OUT)


def first_message_per_key(lines: DataFrame) -> DataFrame:
    """The first line (by file name, then line number) of each non-empty title key."""
    return first_per_key(keyed_titles(lines), ["title_key"], [("file_name", "asc"), ("line_no", "asc")])


def batch_score_queued_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin of the file stream: score the first message of every distinct title key."""
    firsts = first_message_per_key(queued_messages(spark, folder))
    return (score(firsts, sentiment_model(spark, folder), "title")
            .select("title_key", "file_name", "line_no", "title", "prob", "prediction"))


def headline_sentiment_snapshot(spark: SparkSession, folder: str, last: int = 200) -> DataFrame:
    """How many of the `last` most recently ingested distinct headlines are positive and negative.

    Each key keeps its earliest-ingested message (NULLs last, then file and line); the
    newest `last` of those are scored and counted. Only the top-k rows reach the model.
    """
    model = sentiment_model(spark, folder)
    lines = queued_messages(spark, folder).where(~F.col("corrupt"))
    firsts = first_per_key(keyed_titles(lines), ["title_key"],
                           [("ingested_at", "asc"), ("file_name", "asc"), ("line_no", "asc")])
    newest = latest_predictions(firsts, last)
    return count_by_sentiment(score(newest, model, "title"))


# Reference SQL (DuckDB) stating what the jobs above return.

READ_QUEUED_ARTICLES_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line,
         coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok
  FROM queued_articles WHERE line <> ''),
m AS (
  SELECT file_name, line_no, NOT ok AS corrupt, CASE WHEN ok THEN line END AS j FROM l)
SELECT file_name, line_no, j->>'$.title' AS title, j->>'$.description' AS description,
       j->>'$.source' AS source, j->>'$.url' AS url,
       {sql_utc("j->>'$.publishedAt'")} AS published_at, {sql_utc("j->>'$.ingestedAt'")} AS ingested_at,
       corrupt
FROM m
"""
