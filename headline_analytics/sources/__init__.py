"""Readers that turn landed inputs into the article schema."""

from headline_analytics.sources.corpus import labelled_corpus, rejected_corpus_rows
from headline_analytics.sources.messages import (
    KAFKA_SCHEMA,
    decode_records,
    distinct_records,
    read_kafka,
)
from headline_analytics.sources.message_files import message_lines, read_message_files
from headline_analytics.sources.predictions import read_predictions
from headline_analytics.sources.providers import (
    newsapi_articles,
    newsdata_articles,
    normalize_articles,
    parse_responses,
    quarantined_responses,
    response_quality,
)

__all__ = [
    "KAFKA_SCHEMA",
    "decode_records",
    "distinct_records",
    "labelled_corpus",
    "message_lines",
    "newsapi_articles",
    "newsdata_articles",
    "normalize_articles",
    "parse_responses",
    "quarantined_responses",
    "read_kafka",
    "read_message_files",
    "read_predictions",
    "rejected_corpus_rows",
    "response_quality",
]
