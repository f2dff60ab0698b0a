"""Jobs that look back: doubtful labels, reasons for a score, missed periods and reworded headlines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.functions.text import has_key, title_key
from headline_analytics.functions.times import utc_day
from headline_analytics.model import positive_score, scoring_stages, train_sentiment
from headline_analytics.operators.features import terms
from headline_analytics.operators.predictions import latest_per_title
from headline_analytics.operators.snapshots import commit_snapshot, read_sidecar, read_snapshot
from headline_analytics.plans import providers
from headline_analytics.plans.common import articles, sentiment_model
from headline_analytics.plans.retraining import with_folds
from headline_analytics.plans.sql_fragments import strip as sql_strip
from headline_analytics.sources.corpus import LABELS, labelled_corpus
from headline_analytics.tables import new_run_dir, read_table


def score_unseen(labelled: DataFrame, folds: int = 3) -> DataFrame:
    """Every usable labelled headline with `prob_positive` from a model that never saw its text.

    Adds `fold`, `n_disputing` (rows with the same text and the other label) and `suspect` (the score
    contradicts the label). Equal texts share a fold. Where the other folds lack a label, no
    model can be fitted and `prob_positive` is NULL.
    """
    docs = with_folds(labelled_corpus(labelled), folds).persist()
    try:
        held = {(r.fold, r.label_str) for r in docs.select("fold", "label_str").distinct().collect()}
        parts = []
        for fold in range(folds):
            test = docs.where(F.col("fold") == fold)
            if {label for f, label in held if f != fold} == set(LABELS):
                parts.append(positive_score(test, train_sentiment(docs.where(F.col("fold") != fold))).drop("prediction"))
            else:
                parts.append(test.withColumn("prob_positive", F.lit(None).cast("double")))
    finally:
        docs.unpersist()
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    positive = F.col("label_str") == LABELS[1]
    votes = docs.groupBy("text").agg(F.count_if(positive).alias("n_positive"), F.count_if(~positive).alias("n_negative"))
    return (scored.join(votes, "text")
            .withColumn("n_disputing", F.when(positive, F.col("n_negative")).otherwise(F.col("n_positive")))
            .withColumn("suspect", F.coalesce((F.col("prob_positive") > 0.5) != positive, F.lit(False))))


def find_mislabelled_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled headlines whose label a model of the other headlines contradicts; the suspects go to a table for annotators."""
    run = new_run_dir(spark, "label_review")
    score_unseen(read_table(spark, folder, "labelled_headlines")).write.parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    scored.where("suspect").select("text_id", "text", "label_str", "n_disputing", "prob_positive").write.parquet(f"{run}/suspects")
    return scored.select("text_id", "label_str", "fold", "n_disputing", "prob_positive", "suspect")


def explain_scores(headlines: DataFrame, model: PipelineModel) -> DataFrame:
    """What each term of a headline adds to the log odds of Positive, from one row for each `title_key`.

    The model is linear in its terms, so a term's weight is the score of a text with that term
    alone, less the score of an empty one. Each distinct term is scored once.
    """
    counts = (terms(headlines.select("title_key"), "title_key", "filtered").select("title_key", F.explode("filtered").alias("term"))
              .groupBy("title_key", "term").agg(F.count(F.lit(1)).alias("n")))
    on_terms = PipelineModel(scoring_stages(model).stages[2:])  # what follows tokens and stop words
    empty = float(on_terms.stages[-1].intercept)
    alone = on_terms.transform(counts.select("term").distinct().withColumn("filtered", F.array("term")))
    weights = alone.select("term", (vector_to_array("rawPrediction")[1] - empty).alias("weight"))
    parts = counts.join(weights, "term").withColumn("contribution", F.col("n") * F.col("weight"))
    return parts.select("title_key", "term", "n", "contribution",
                        (F.sum("contribution").over(Window.partitionBy("title_key")) + empty).alias("log_odds"))


def explain_headline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Why each logged headline counts as Positive or Negative, term by term."""
    return explain_scores(latest_per_title(read_table(spark, folder, "prediction_log")), sentiment_model(spark, folder))


def _earlier_end(*keys: str) -> Column:
    window = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return F.max("end").over(window)


def gaps_between(spans: DataFrame, feed: list[str]) -> DataFrame:
    """The times between `start` and `end` spans of a feed that no span covers: `missed_from` and `missed_until`.

    Spans are first joined within the day they start on, so that a feed with very many of them
    leaves few for the task that looks at the whole feed.
    """
    days = spans.withColumn("day", utc_day("start"))
    begins = F.coalesce(F.col("start") > _earlier_end(*feed, "day"), F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn(
        "stretch", F.sum("begins").over(Window.partitionBy(*feed, "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)))
    stretches = numbered.groupBy(*feed, "day", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return (stretches.withColumn("missed_from", _earlier_end(*feed)).where("start > missed_from")
            .select(*feed, "missed_from", F.col("start").alias("missed_until")))


def find_poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods whose headlines may be missing, since no poll of a search reached back to the one before."""
    rows = articles(spark, folder, keep=["query", "lang"]).where("published_at IS NOT NULL")
    spans = rows.groupBy("response_id", "query", "lang", F.col("fetched_at").alias("end")).agg(F.min("published_at").alias("start"))
    return gaps_between(spans.where("start <= end"), ["query", "lang"])


FIND_POLL_GAPS_SQL = f"""
WITH a AS ({providers.NORMALIZE_PROVIDER_RESPONSES_SQL}),
s AS (SELECT r.query, r.lang, min(a.published_at) AS start, r.fetched_at AS stop
      FROM a JOIN provider_responses r USING (response_id) WHERE a.published_at IS NOT NULL
      GROUP BY r.response_id, r.query, r.lang, r.fetched_at HAVING min(a.published_at) <= r.fetched_at),
g AS (SELECT *, max(stop) OVER (PARTITION BY query, lang ORDER BY start, stop
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM s)
SELECT query, lang, covered AS missed_from, start AS missed_until FROM g WHERE start > covered
"""


def headline_versions(sightings: DataFrame) -> DataFrame:
    """The wordings of each url in order, from rows of url, fetched_at, response_id, pos and title_key."""
    in_order = Window.partitionBy("url").orderBy("fetched_at", "response_id", "pos")
    before = F.lag("title_key").over(in_order)
    numbered = sightings.withColumn("changed", F.coalesce(F.col("title_key") != before, F.lit(True)).cast("int")).withColumn(
        "version", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.groupBy("url", "version", "title_key").agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("n_seen"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "title_key", "valid_from", following.alias("valid_to"), "n_seen")


def record_revisions(spark: SparkSession, articles_df: DataFrame, table: str) -> DataFrame:
    """Add the responses that `table` has not seen to its history of headlines, wherever in time they belong.

    The sightings behind the history are kept with it, and both change together.
    """
    new = articles_df.where(has_key("title") & (F.col("url") != "")).select(
        "url", "fetched_at", "response_id", "pos", title_key("title").alias("title_key"))
    seen = read_sidecar(spark, table, "sightings")
    if seen is not None:
        new = seen.unionByName(new.join(seen.select("response_id").distinct(), "response_id", "left_anti"))
    commit_snapshot(spark, table, headline_versions(new), {"sightings": new})
    return read_snapshot(spark, table)


def track_headline_revisions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """How outlets reworded each article's headline, and which wording held when."""
    return record_revisions(spark, articles(spark, folder), table or new_run_dir(spark, "headline_revisions"))


TRACK_HEADLINE_REVISIONS_SQL = f"""
WITH k AS (SELECT url, fetched_at, response_id, pos, {sql_strip('title')} AS title_key FROM ({providers.NORMALIZE_PROVIDER_RESPONSES_SQL}) WHERE url <> ''),
c AS (SELECT *, coalesce(title_key <> lag(title_key) OVER w, true)::INT AS changed FROM k WHERE title_key <> ''
      WINDOW w AS (PARTITION BY url ORDER BY fetched_at, response_id, pos)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY url ORDER BY fetched_at, response_id, pos)::INT AS version FROM c),
g AS (SELECT url, version, title_key, min(fetched_at) AS valid_from, count(*) AS n_seen FROM v GROUP BY ALL)
SELECT url, version, title_key, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, n_seen FROM g
"""
