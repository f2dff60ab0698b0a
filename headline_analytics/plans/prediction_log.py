"""Jobs over the accumulated predictions log (`prediction_log`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.functions.times import parse_utc, utc_day
from headline_analytics.model import score
from headline_analytics.operators import predictions as ops
from headline_analytics.operators.clean import with_title_key
from headline_analytics.operators.counts import merge_counts, sentiment_counts, sentiment_split
from headline_analytics.operators.features import terms
from headline_analytics.operators.snapshots import commit_snapshot, read_snapshot
from headline_analytics.operators.topk import latest_predictions
from headline_analytics.operators.prediction_table import (
    INGEST_DAY,
    append_predictions,
    data_folder,
    replace_predictions,
    stored_predictions,
)
from headline_analytics.plans.common import sentiment_model
from headline_analytics.plans.retraining import serving_model
from headline_analytics.plans.sql_fragments import DISTINCT_LOG
from headline_analytics.plans.sql_fragments import parse_utc as sql_utc
from headline_analytics.plans.sql_fragments import sentiment as sql_sentiment
from headline_analytics.plans.sql_fragments import strip as sql_strip
from headline_analytics.plans.sql_fragments import terms as sql_terms
from headline_analytics.sources.predictions import PREDICTION_TABLE_SCHEMA
from headline_analytics.tables import new_run_dir, read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def compact_log(log: DataFrame, path: str) -> None:
    """Rewrite the log without replayed copies at `path`."""
    ops.distinct_predictions(log).write.mode("overwrite").parquet(path)


def dedup_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct log rows with their copy counts; the compacted log is written alongside."""
    log = _log(spark, folder)
    compact_log(log, f"{new_run_dir(spark, 'predictions_compacted')}/log")
    return ops.count_copies(log)


def daily_sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC ingestion day of the distinct rows: positive, negative and positive share."""
    rows = (ops.distinct_predictions(_log(spark, folder))
            .withColumn("ingested", parse_utc("ingested_at")).where(F.col("ingested").isNotNull())
            .withColumn("day", utc_day(F.col("ingested"))))
    return sentiment_split(rows, ["day"])


def dashboard_latest_feed(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The `n` most recently ingested predictions with their sentiment, times parsed to UTC."""
    latest = latest_predictions(ops.with_parsed_times(_log(spark, folder)), n)
    return latest.select(sentiment_label("prediction").alias("sentiment"), *ops.FEED_COLUMNS[1:])


def dashboard_sentiment_counts(spark: SparkSession, folder: str, last: int = 200) -> DataFrame:
    """Counts per sentiment among the `last` most recently ingested predictions (limit first)."""
    return sentiment_counts(ops.with_parsed_times(_log(spark, folder)), last)


def label_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored prediction with its sentiment label and the feed columns as stored."""
    return ops.label_predictions(_log(spark, folder))


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored time string with its UTC instant (NULL when not an accepted form)."""
    raw = (_log(spark, folder).select(F.explode(F.array("published_at", "ingested_at")).alias("raw"))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", parse_utc("raw").alias("parsed"))


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stored positive-class probabilities in ten equal-width bins, empty bins included."""
    return ops.probability_histogram(spark, _log(spark, folder), 10)


def mean_positive_probability_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored positive-class probability per outlet over the distinct rows."""
    rows = ops.positive_probability(ops.distinct_predictions(_log(spark, folder)))
    return rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_positive"))


def sentiment_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative counts and positive share per outlet over the distinct rows."""
    return sentiment_split(ops.distinct_predictions(_log(spark, folder)), ["source"])


def sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Partial counts per stored run stamp, merged into one count per sentiment."""
    log = _log(spark, folder).withColumn("sentiment", sentiment_label("prediction"))
    partials = log.groupBy("ingested_at", "sentiment").agg(F.count(F.lit(1)).alias("cnt"))
    return merge_counts(partials)


def upsert_latest_per_title(spark: SparkSession, new_rows: DataFrame, table_path: str) -> DataFrame:
    """Merge newly logged predictions into the current-state table keyed by title_key.

    The table stores the reduced rows (title_key, title, url, prediction, ingested_at);
    folding new rows into it gives the same state as recomputing from the whole log.
    """
    fresh = ops.latest_rows(ops.keyed_log(new_rows))
    current = read_snapshot(spark, table_path)
    if current is not None:
        fresh = ops.latest_rows(current.unionByName(fresh))
    commit_snapshot(spark, table_path, fresh)
    return ops.latest_view(read_snapshot(spark, table_path))


def latest_prediction_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """The latest prediction of each stripped title, kept as an upserted current-state table."""
    return upsert_latest_per_title(spark, _log(spark, folder), new_run_dir(spark, "latest_per_title"))


def top_terms_by_sentiment(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The `k` most frequent title terms among Positive and among Negative distinct rows."""
    return ops.top_terms(ops.distinct_predictions(_log(spark, folder)), k)


def prediction_drift(log: DataFrame, model) -> DataFrame:
    """Per UTC ingestion day: logged rows, stored and current Positive counts, and changed labels.

    Each distinct logged title is rescored with `model`; a row changes when its stored
    sentiment (Positive for class 1, else Negative) differs from the current one. Scoring is
    a row-local projection, so the job is one scan, one projection and one aggregation.
    """
    rows = (ops.distinct_predictions(log)
            .withColumn("ingested", parse_utc("ingested_at")).where(F.col("ingested").isNotNull())
            .select(utc_day(F.col("ingested")).alias("day"), "title",
                    sentiment_label("prediction").alias("stored")))
    rescored = score(rows, model, "title").withColumn("current", sentiment_label("prediction"))
    return (rescored.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("stored") == "Positive", 1)).alias("n_stored_positive"),
                 F.count(F.when(F.col("current") == "Positive", 1)).alias("n_current_positive"),
                 F.count(F.when(F.col("stored") != F.col("current"), 1)).alias("n_changed")))


def prediction_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many logged sentiments per day the model fitted on the labelled headlines would change."""
    return prediction_drift(_log(spark, folder), sentiment_model(spark, folder))


def outlet_sentiment_trend(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per outlet and UTC ingestion day: positive share, and the pooled share of the trailing `days` days.

    Built on the distinct log rows with a parseable ingestion time. The trailing window runs
    over the per-(outlet, day) counts, one row per outlet and day, so even an outlet with a
    large share of the rows contributes only one row per day to its window partition.
    """
    rows = (ops.distinct_predictions(_log(spark, folder))
            .withColumn("ingested", parse_utc("ingested_at")).where(F.col("ingested").isNotNull())
            .withColumn("day", utc_day(F.col("ingested"))))
    daily = sentiment_split(rows, ["source", "day"])
    trailing = (Window.partitionBy("source").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), Window.currentRow))
    pos = F.sum("n_positive").over(trailing)
    total = F.sum(F.col("n_positive") + F.col("n_negative")).over(trailing)
    return daily.select("source", "day", "n_positive", "n_negative", "share_positive",
                        (pos / total).alias("share_positive_7d"))


def trending_terms(latest: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Per UTC day, the `k` terms whose headlines rose most against the mean of the `days` days before.

    A term counts once per headline. Both windows run over per-day counts: one holds a term's
    days, the other is cut to `k` rows per day before the shuffle.
    """
    rows = latest.where(F.col("ingested_at").isNotNull()).select(utc_day("ingested_at").alias("day"), "title", "sentiment")
    counts = (terms(rows, "title", "filtered")
              .select("day", "sentiment", F.explode_outer(F.array_distinct("filtered")).alias("term"))
              .where(F.col("term").isNotNull())
              .groupBy("day", "term")
              .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("sentiment") == "Positive", 1)).alias("n_positive")))
    before = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rise = F.col("n") * days - F.col("n_prior")
    rising = counts.withColumn("n_prior", F.coalesce(F.sum("n").over(before), F.lit(0))).where(rise > 0)
    by_rise = Window.partitionBy("day").orderBy(rise.desc(), F.asc("term"))
    return (rising.withColumn("rank", F.row_number().over(by_rise)).where(F.col("rank") <= k)
            .select("day", "rank", "term", "n", "n_positive", "n_prior"))


def trending_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten headline terms that rose most each day, and how positive their headlines were."""
    return trending_terms(ops.latest_per_title(_log(spark, folder)))


RESCORED_COLUMNS = ["title", "source", "url", "prob", "prediction", "old_prediction", "published_at", "ingested_at"]


def rescore_log(spark: SparkSession, log: DataFrame, model, table: str) -> DataFrame:
    """Score every distinct log row anew and make the results the log's rows in the predictions table `table`.

    Rows of headlines that the log lacks stay as they are. The new rows have parsed times and two probabilities in every row, whatever was stored;
    the stored class is kept as `old_prediction`.
    """
    rows = (ops.with_parsed_times(ops.distinct_predictions(log)).drop("prob")
            .withColumnRenamed("prediction", "old_prediction"))
    rescored = with_title_key(score(rows, model, "title"))
    stored = stored_predictions(spark, table)
    if stored is None:
        append_predictions(rescored, table, extra=["old_prediction"])
    else:
        logged = with_title_key(log).select(F.coalesce("title_key", F.lit("")).alias("key")).distinct()
        others = stored.join(logged, F.coalesce("title_key", F.lit("")) == F.col("key"), "left_anti")
        replace_predictions(rescored.unionByName(others.drop(INGEST_DAY), allowMissingColumns=True), table, extra=["old_prediction"])
    written = spark.read.schema(f"{PREDICTION_TABLE_SCHEMA}, old_prediction int").parquet(data_folder(spark, table))
    return written.select(*RESCORED_COLUMNS)


def rescore_prediction_log(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The whole log scored into `<base>/predictions` with the model in service; without one, a model is fitted and saved first.

    With the `base` of the headline service the results replace the log's rows in the table of the dashboards.
    """
    base = base or new_run_dir(spark, "rescored_log")
    model = serving_model(spark, f"{base}/models", lambda: sentiment_model(spark, folder))
    return rescore_log(spark, _log(spark, folder), model, f"{base}/predictions")


# Reference SQL (DuckDB) stating what the jobs above return.

DEDUP_PREDICTION_LOG_SQL = """
SELECT title, source, url, prob, prediction, published_at, ingested_at, count(*) AS n_copies
FROM prediction_log GROUP BY ALL
"""

DAILY_SENTIMENT_SHARE_SQL = f"""
WITH t AS (SELECT {sql_utc('ingested_at')} AS ts, prediction FROM {DISTINCT_LOG})
SELECT CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE prediction = 1) AS n_positive,
       count(*) FILTER (WHERE prediction IS DISTINCT FROM 1) AS n_negative,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS share_positive
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

DASHBOARD_LATEST_FEED_SQL = f"""
SELECT {sql_sentiment()} AS sentiment, title, source, url,
       {sql_utc('published_at')} AS published_at, {sql_utc('ingested_at')} AS ingested_at
FROM prediction_log
ORDER BY {sql_utc('ingested_at')} DESC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST
LIMIT 50
"""

DASHBOARD_SENTIMENT_COUNTS_SQL = f"""
SELECT sentiment, count(*) AS cnt FROM (
  SELECT {sql_sentiment()} AS sentiment FROM prediction_log
  ORDER BY {sql_utc('ingested_at')} DESC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST
  LIMIT 200)
GROUP BY 1
"""

LABEL_PREDICTIONS_SQL = f"""
SELECT {sql_sentiment()} AS sentiment, title, source, url, published_at, ingested_at FROM prediction_log
"""

PARSE_TIMES_SQL = f"""
SELECT raw, {sql_utc('raw')} AS parsed FROM (
  SELECT published_at AS raw FROM prediction_log UNION SELECT ingested_at FROM prediction_log)
WHERE raw IS NOT NULL
"""

PROBABILITY_HISTOGRAM_SQL = """
WITH p AS (SELECT prob[2] AS p FROM prediction_log WHERE len(prob) >= 2 AND prob[2] IS NOT NULL),
c AS (SELECT least(floor(p * 10), 9)::INT AS bin, count(*) AS cnt FROM p GROUP BY 1)
SELECT b.range::INT AS bin, b.range / 10 AS lower, (b.range + 1) / 10 AS upper, coalesce(c.cnt, 0) AS cnt
FROM range(10) b LEFT JOIN c ON c.bin = b.range
"""

MEAN_POSITIVE_PROBABILITY_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS n, avg(prob[2]) AS mean_positive
FROM {DISTINCT_LOG} WHERE len(prob) >= 2 AND prob[2] IS NOT NULL GROUP BY source
"""

SENTIMENT_BY_SOURCE_SQL = f"""
SELECT source, count(*) FILTER (WHERE prediction = 1) AS n_positive,
       count(*) FILTER (WHERE prediction IS DISTINCT FROM 1) AS n_negative,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS share_positive
FROM {DISTINCT_LOG} GROUP BY source
"""

SENTIMENT_TOTALS_SQL = f"""
SELECT {sql_sentiment()} AS sentiment, count(*) AS cnt FROM prediction_log GROUP BY 1
"""

LATEST_PREDICTION_PER_TITLE_SQL = f"""
WITH k AS (SELECT {sql_strip('title')} AS title_key, title, url, prediction,
                  {sql_utc('ingested_at')} AS ingested_at FROM prediction_log),
r AS (SELECT *, row_number() OVER (PARTITION BY title_key ORDER BY ingested_at DESC NULLS LAST,
                 url ASC NULLS LAST, title ASC NULLS LAST, prediction DESC NULLS LAST) AS rn
      FROM k WHERE title_key IS NOT NULL AND title_key <> '')
SELECT title_key, title, url, {sql_sentiment()} AS sentiment, ingested_at FROM r WHERE rn = 1
"""

TOP_TERMS_BY_SENTIMENT_SQL = f"""
WITH t AS (SELECT {sql_sentiment()} AS sentiment, unnest({sql_terms('title')}) AS term FROM {DISTINCT_LOG}),
c AS (SELECT sentiment, term, count(*) AS n FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) AS rank FROM c)
SELECT sentiment, rank::INT AS rank, term, n FROM r WHERE rank <= 20
"""

OUTLET_SENTIMENT_TREND_SQL = f"""
WITH t AS (SELECT source, CAST({sql_utc('ingested_at')} AS DATE) AS day, prediction FROM {DISTINCT_LOG}),
d AS (SELECT source, day, count(*) FILTER (WHERE prediction = 1) AS n_positive,
             count(*) FILTER (WHERE prediction IS DISTINCT FROM 1) AS n_negative
      FROM t WHERE day IS NOT NULL GROUP BY ALL)
SELECT source, day, n_positive, n_negative, n_positive / (n_positive + n_negative) AS share_positive,
       sum(n_positive) OVER w / sum(n_positive + n_negative) OVER w AS share_positive_7d
FROM d WINDOW w AS (PARTITION BY source ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TRENDING_TERMS_BY_DAY_SQL = f"""
WITH h AS (SELECT CAST(ingested_at AS DATE) AS day, sentiment, unnest(list_distinct({sql_terms('title')})) AS term
           FROM ({LATEST_PREDICTION_PER_TITLE_SQL}) WHERE ingested_at IS NOT NULL),
c AS (SELECT day, term, count(*) AS n, count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive FROM h GROUP BY ALL),
p AS (SELECT c.*, coalesce((SELECT sum(b.n) FROM c b WHERE b.term = c.term AND b.day BETWEEN c.day - 7 AND c.day - 1), 0)::BIGINT
             AS n_prior FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * n - n_prior DESC, term) AS rank FROM p WHERE 7 * n > n_prior)
SELECT day, rank::INT AS rank, term, n, n_positive, n_prior FROM r WHERE rank <= 10
"""
