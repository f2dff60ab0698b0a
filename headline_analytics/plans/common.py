"""Pieces shared by the jobs: table access and the session's sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.model import cached_model, train_sentiment
from headline_analytics.sources.corpus import labelled_corpus
from headline_analytics.sources.messages import decode_records, distinct_records
from headline_analytics.sources.providers import normalize_articles
from headline_analytics.tables import read_table


def sentiment_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model fitted on the usable rows of `labelled_headlines`.

    It is fitted once per session and state of the table: files added or changed since the
    last fit lead to a new one.
    """
    labelled = read_table(spark, folder, "labelled_headlines")
    files = labelled.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return cached_model(spark, f"{folder.rstrip('/')}/labelled_headlines {tuple(state)}",
                        lambda: train_sentiment(labelled_corpus(labelled)))


def articles(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Normalised articles of all landed provider responses."""
    return normalize_articles(read_table(spark, folder, "provider_responses"), keep=keep)


def decoded_topic(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded topic messages, one per distinct (topic, partition, offset).

    Only `columns` (all decoded columns by default) are carried through the
    de-duplication shuffle, together with the record id.
    """
    decoded = decode_records(read_table(spark, folder, "topic_records"))
    keep = [c for c in (columns or decoded.columns) if c not in ("topic", "partition", "offset")]
    return distinct_records(decoded.select("topic", "partition", "offset", *keep))
