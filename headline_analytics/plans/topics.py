"""Topics among the logged headlines, and how positive each is by day."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.times import utc_day
from headline_analytics.operators.features import terms
from headline_analytics.operators.predictions import latest_per_title
from headline_analytics.tables import new_run_dir, read_table

VOCABULARY = 1 << 14


def with_topics(headlines: DataFrame, k: int = 12, named_by: int = 3, vocabulary: int = VOCABULARY) -> DataFrame:
    """Add `topic_id` and `topic`, its `named_by` leading terms, to rows with a `title`.

    k-means groups the headlines by their terms, rare terms weighing more; all columns are kept.
    Only the `vocabulary` most frequent terms count, which bounds the centres that every task
    holds. A headline without any of them has no topic: both columns are NULL.
    """
    termed = terms(headlines, "title", "_terms")
    if termed.where(F.size("_terms") > 0).isEmpty():
        return headlines.select("*", F.lit(None).cast("int").alias("topic_id"), F.lit(None).cast("string").alias("topic"))
    counter = CountVectorizer(inputCol="_terms", outputCol="_counts", vocabSize=vocabulary, binary=True).fit(termed)
    counted = counter.transform(termed)
    weighted = IDF(inputCol="_counts", outputCol="_weights").fit(counted).transform(counted)
    features = Normalizer(inputCol="_weights", outputCol="_features").transform(weighted)
    known = F.size(F.unwrap_udt("_counts").getField("indices")) > 0
    groups = KMeans(featuresCol="_features", predictionCol="_topic", k=k, seed=1).fit(features.where(known))

    names = []
    for centre in groups.clusterCenters():
        leading = [counter.vocabulary[i] for i in np.argsort(-centre, kind="stable")[:named_by] if centre[i] > 0]
        names.append(", ".join(leading or counter.vocabulary[:named_by]))  # no weight: its terms are in all headlines
    topic = F.when(known, F.col("_topic"))
    return groups.transform(features).select(
        *headlines.columns, topic.alias("topic_id"), F.get(F.array(*map(F.lit, names)), topic).alias("topic"))


def topic_sentiment(headlines: DataFrame) -> DataFrame:
    """Per day and topic: headlines, positive ones and their share."""
    positive = F.count(F.when(F.col("sentiment") == "Positive", 1))
    return (headlines.groupBy("day", "topic_id", "topic")
            .agg(F.count(F.lit(1)).alias("n_headlines"), positive.alias("n_positive"), (positive / F.count(F.lit(1))).alias("share_positive")))


def sentiment_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """How positive each topic of the logged headlines is per UTC ingestion day.

    Each stripped title counts once, with its latest prediction. Headlines without a known
    time have the day NULL. They are written out first, since finding topics reads them often.
    """
    latest = latest_per_title(read_table(spark, folder, "prediction_log")).select(utc_day("ingested_at").alias("day"), "title", "sentiment")
    path = f"{new_run_dir(spark, 'sentiment_by_topic')}/headlines"
    latest.write.parquet(path)
    return topic_sentiment(with_topics(spark.read.schema(latest.schema).parquet(path)))
