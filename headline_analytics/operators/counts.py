"""Sentiment counts over predictions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.operators.topk import latest_predictions


def with_sentiment(df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Add `sentiment`: Positive for class 1, Negative for anything else."""
    return df.withColumn("sentiment", sentiment_label(prediction_col))


def count_by_sentiment(df: DataFrame) -> DataFrame:
    """One row per sentiment present: (sentiment, cnt)."""
    return with_sentiment(df).groupBy("sentiment").agg(F.count(F.lit(1)).alias("cnt"))


def sentiment_counts(df: DataFrame, last: int = 200, time_col: str = "ingested_at") -> DataFrame:
    """Counts per sentiment among the `last` most recently ingested rows.

    The limit is applied first and the counting after it; an absent class has no row.
    """
    return count_by_sentiment(latest_predictions(df, last, time_col))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial (sentiment, cnt) rows into one count per sentiment."""
    return counts.groupBy("sentiment").agg(F.sum("cnt").cast("long").alias("cnt"))


def sentiment_split(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: n_positive, n_negative and share_positive."""
    pos = F.col("prediction") == 1
    return (df.groupBy(*keys)
            .agg(F.count(F.when(pos, 1)).alias("n_positive"),
                 F.count(F.when(~F.coalesce(pos, F.lit(False)), 1)).alias("n_negative"))
            .withColumn("share_positive",
                        F.col("n_positive") / (F.col("n_positive") + F.col("n_negative"))))
