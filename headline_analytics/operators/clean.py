"""Filters, stamping, search and first-per-key de-duplication of articles."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headline_analytics.functions.text import has_key, title_key

ARTICLE_FIELDS = ["title", "description", "source", "url", "published_at"]
FETCH_ORDER = [("fetched_at", "asc"), ("response_id", "asc"), ("pos", "asc")]


def drop_blank_titles(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Drop rows whose title is NULL, empty or whitespace only (Python's notion of whitespace)."""
    return df.where(has_key(title_col))


def with_title_key(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Add `title_key`, the stripped, case-sensitive title identity."""
    return df.withColumn("title_key", title_key(title_col))


def keyed_titles(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Rows with a non-empty title key, the key added as `title_key`."""
    return with_title_key(drop_blank_titles(df, title_col), title_col)


def utc_literal(at: datetime) -> Column:
    """A fixed instant; a datetime without a zone is read as UTC, whatever zone the session is in."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=timezone.utc)).cast("timestamp")


def stamp_ingestion(df: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """Keep the five article fields and add `ingested_at`.

    `at` is the caller's UTC time (a datetime or a column); by default the batch's
    `current_timestamp()`, one value for the whole batch.
    """
    if at is None:
        stamp = F.current_timestamp()
    elif isinstance(at, Column):
        stamp = at
    else:
        stamp = utc_literal(at)
    return df.select(*ARTICLE_FIELDS, stamp.cast("timestamp").alias("ingested_at"))


def search_articles(df: DataFrame, term: str = "technology", lang: str | None = "en",
                    lang_col: str = "lang") -> DataFrame:
    """Articles whose title or description contains `term`, ignoring case, in language `lang`.

    Matching is a literal substring test after lower-casing both sides. A NULL article
    language never matches; `lang=None` skips the language test.
    """
    needle = F.lit(term.lower())
    hit = (F.coalesce(F.lower("title").contains(needle), F.lit(False))
           | F.coalesce(F.lower("description").contains(needle), F.lit(False)))
    if lang is not None:
        hit = hit & F.coalesce(F.col(lang_col) == F.lit(lang), F.lit(False))
    return df.where(hit)


def _sort_fields(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    """Struct fields whose ascending order is the requested order with NULLs last.

    Each item contributes a NULL flag (0 before 1) and the value; descending numbers and
    times are negated so that one ascending `min` over the struct picks the first row.
    """
    fields = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().cast("int").alias(f"_n{i}"))
        if direction == "asc":
            fields.append(c.alias(f"_v{i}"))
        elif direction == "desc":
            dtype = df.schema[name].dataType
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                fields.append((-F.unix_micros(c.cast("timestamp"))).alias(f"_v{i}"))
            elif isinstance(dtype, T.NumericType):
                fields.append((-c).alias(f"_v{i}"))
            else:
                raise ValueError(f"descending order needs a number or time column, not {name}")
        else:
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row of each key under `order` (NULLs last), with its `payload` columns.

    Implemented as `min` over a struct of (sort fields, payload) per key: an aggregation
    with map-side partial results, so a key holding a large share of the rows is reduced
    inside each map task before the shuffle instead of landing whole on one reducer. Rows
    tied on every sort field are broken by the payload, which keeps the choice deterministic.
    """
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*_sort_fields(df, order), F.struct(*payload).alias("row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.row.*")


def dedup_titles(df: DataFrame, order: Sequence[tuple[str, str]] = FETCH_ORDER,
                 title_col: str = "title") -> DataFrame:
    """Keep the first article of each stripped, case-sensitive title key; the kept title stays unstripped.

    Rows with an empty key are dropped. Applying it twice changes nothing, and the result
    does not depend on how the input is partitioned.
    """
    keyed = keyed_titles(df, title_col)
    return first_per_key(keyed, ["title_key"], order)
