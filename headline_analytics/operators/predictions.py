"""Reports over the predictions log.

The log is append-only: `title, source, url, prob, prediction, published_at, ingested_at`,
with times as stored strings. A replayed batch can append the same rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.functions.text import title_key
from headline_analytics.functions.times import parse_utc
from headline_analytics.operators.clean import first_per_key
from headline_analytics.operators.features import terms

PREDICTION_COLUMNS = ["title", "source", "url", "prob", "prediction", "published_at", "ingested_at"]
FEED_COLUMNS = ["sentiment", "title", "source", "url", "published_at", "ingested_at"]


def count_copies(log: DataFrame) -> DataFrame:
    """One row per distinct log row (NULL equals NULL, prob compared element-wise) with `n_copies`."""
    return log.groupBy(*PREDICTION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def distinct_predictions(log: DataFrame) -> DataFrame:
    """The log without replayed copies."""
    return log.select(*PREDICTION_COLUMNS).distinct()


def with_parsed_times(log: DataFrame) -> DataFrame:
    """Replace the stored time strings with UTC timestamps (unparseable gives NULL)."""
    return (log.withColumn("published_at", parse_utc("published_at"))
            .withColumn("ingested_at", parse_utc("ingested_at")))


def feed_columns(df: DataFrame) -> DataFrame:
    """The dashboard feed: sentiment, title, source, url and the two times."""
    return df.select(*FEED_COLUMNS)


def label_predictions(log: DataFrame) -> DataFrame:
    """Every row with its sentiment label and the feed columns, times as stored."""
    return log.select(sentiment_label("prediction").alias("sentiment"), *FEED_COLUMNS[1:])


def positive_probability(log: DataFrame) -> DataFrame:
    """Rows whose prob has a second entry, with `p` the positive-class probability."""
    return (log.where(F.size("prob") >= 2)
            .withColumn("p", F.col("prob").getItem(1))
            .where(F.col("p").isNotNull()))


def probability_histogram(spark, log: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of the positive-class probability in `bins` equal-width bins, empty bins included.

    p = 1 goes to the last bin. The bin frame has exactly `bins` rows, so joining it to the
    aggregated counts is a join of two tiny inputs.
    """
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    counts = positive_probability(log).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
                    F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")))


LATEST_ORDER = [("ingested_at", "desc"), ("url", "asc"), ("title", "asc"), ("prediction", "desc")]


def keyed_log(log: DataFrame) -> DataFrame:
    """Log rows with a non-empty stripped title as `title_key` and ingested_at parsed to UTC."""
    return (log.withColumn("ingested_at", parse_utc("ingested_at"))
            .withColumn("title_key", title_key("title"))
            .where(F.coalesce(F.col("title_key"), F.lit("")) != "")
            .select("title_key", "title", "url", "prediction", "ingested_at"))


def latest_rows(keyed: DataFrame) -> DataFrame:
    """Per title_key, the first row by ingested_at desc, url, title, prediction desc (NULLs last).

    Taking a minimum under a fixed order is associative, so the result of merging a
    previous result with new rows equals recomputing over everything.
    """
    return first_per_key(keyed, ["title_key"], LATEST_ORDER, payload=["title", "url", "prediction", "ingested_at"])


def latest_view(latest: DataFrame) -> DataFrame:
    return latest.select("title_key", "title", "url", sentiment_label("prediction").alias("sentiment"), "ingested_at")


def latest_per_title(log: DataFrame) -> DataFrame:
    """The most recently ingested prediction of each stripped title, with its sentiment."""
    return latest_view(latest_rows(keyed_log(log)))


def top_terms(log: DataFrame, k: int = 20) -> DataFrame:
    """The `k` most frequent title terms per sentiment (ties by term), ranked 1..k."""
    termed = terms(log.withColumn("sentiment", sentiment_label("prediction")), "title", "filtered")
    # explode_outer plus a NULL filter keeps Spark from inferring a non-empty-array filter
    # that would be pushed below the de-duplication and tokenize every title twice.
    counts = (termed.select("sentiment", F.explode_outer("filtered").alias("term"))
              .where(F.col("term").isNotNull())
              .groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("sentiment").orderBy(F.desc("n"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("sentiment", F.col("rank").cast("int").alias("rank"), "term", "n"))
