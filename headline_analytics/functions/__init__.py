"""Column expressions shared by the sources, operators and jobs."""

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.functions.messages import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    decode_utf8,
    parse_message,
)
from headline_analytics.functions.text import PY_WHITESPACE, has_key, or_empty, title_key
from headline_analytics.functions.times import parse_utc

__all__ = [
    "MESSAGE_FIELDS",
    "MESSAGE_SCHEMA",
    "PY_WHITESPACE",
    "decode_utf8",
    "has_key",
    "or_empty",
    "parse_message",
    "parse_utc",
    "sentiment_label",
    "title_key",
]
