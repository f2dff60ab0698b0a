"""Landed provider responses to normalised articles.

A landed response is a row `(response_id, provider, fetched_at, body, ...)` where `body` is
the HTTP response text of a NewsAPI or NewsData search. Each body is parsed once against a
schema that declares both response shapes, then the mapping of the row's provider picks the
item array; `posexplode` yields one article per item with its 0-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headline_analytics.functions.messages import with_json_object
from headline_analytics.functions.text import has_key, or_empty
from headline_analytics.functions.times import published_or

NEWSDATA = "newsdata"
NEWSAPI = "newsapi"
NEWSDATA_PAGE_SIZE = 50

_S = T.StringType()
NEWSAPI_ITEM = T.StructType([
    T.StructField("title", _S), T.StructField("description", _S),
    T.StructField("source", T.StructType([T.StructField("name", _S)])),
    T.StructField("url", _S), T.StructField("publishedAt", _S),
])
NEWSDATA_ITEM = T.StructType([
    T.StructField("title", _S), T.StructField("description", _S),
    T.StructField("source_id", _S), T.StructField("link", _S), T.StructField("pubDate", _S),
])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("articles", T.ArrayType(NEWSAPI_ITEM)),
    T.StructField("results", T.ArrayType(NEWSDATA_ITEM)),
])

ARTICLE_COLUMNS = ["title", "description", "source", "url", "published_at"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add `doc` (the parsed body) and `parsed` (the body is a JSON object).

    A field of another type than declared is NULL on its own; all others keep their values.
    """
    body = with_json_object(F.col("body"), RESPONSE_SCHEMA, lambda doc: F.struct(doc.alias("doc"), doc.isNotNull().alias("parsed")))
    return responses.select("*", F.inline(body))


def mapping_of(provider: Column) -> Column:
    """'newsdata' only for a provider of exactly 'newsdata'; everything else, NULL included, is NewsAPI."""
    return F.when(F.coalesce(provider == F.lit(NEWSDATA), F.lit(False)), F.lit(NEWSDATA)).otherwise(F.lit(NEWSAPI))


def _newsapi_items() -> Column:
    return F.transform(F.col("doc.articles"), lambda a: F.struct(
        a["title"].alias("title"), a["description"].alias("description"),
        a["source"]["name"].alias("source"), a["url"].alias("url"), a["publishedAt"].alias("date")))


def _newsdata_items(size: int | None) -> Column:
    arr = F.col("doc.results")
    if size is not None:
        arr = F.slice(arr, 1, size)
    return F.transform(arr, lambda a: F.struct(
        a["title"].alias("title"), a["description"].alias("description"),
        a["source_id"].alias("source"), a["link"].alias("url"), a["pubDate"].alias("date")))


def _explode_items(parsed: DataFrame, items: Column, keep: list[str]) -> DataFrame:
    """One row per array item: the `keep` columns, pos and the five article fields."""
    # Gating the array on `parsed` (instead of filtering rows first) keeps the body's
    # from_json in one projection: a separate filter would be pushed below it and parse
    # every body twice.
    exploded = parsed.select(*keep, F.col("fetched_at").alias("_fetched_at"),
                             F.posexplode(F.when(F.col("parsed"), items)).alias("pos", "item"))
    published = published_or(F.col("item.date"), F.col("_fetched_at"))
    return exploded.select(
        *keep[:1], F.col("pos").cast("int").alias("pos"), *keep[1:],
        or_empty(F.col("item.title")).alias("title"),
        or_empty(F.col("item.description")).alias("description"),
        or_empty(F.col("item.source")).alias("source"),
        or_empty(F.col("item.url")).alias("url"),
        published.alias("published_at"),
    )


def newsapi_articles(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every response read as a NewsAPI body: one row per element of `articles`, no limit.

    Missing or NULL title, description, source.name and url become ''. A missing, NULL or
    empty publishedAt becomes the response's `fetched_at`; other values are parsed to UTC.
    """
    return _explode_items(parse_responses(responses), _newsapi_items(), keep or ["response_id"])


def newsdata_articles(responses: DataFrame, size: int = NEWSDATA_PAGE_SIZE, keep: list[str] | None = None) -> DataFrame:
    """Every response read as a NewsData body: one row per element among the first `size` of `results`."""
    return _explode_items(parse_responses(responses), _newsdata_items(size), keep or ["response_id"])


def normalize_articles(responses: DataFrame, size: int = NEWSDATA_PAGE_SIZE, keep: list[str] | None = None) -> DataFrame:
    """One article row per item, with the mapping chosen by the row's provider.

    Rows whose provider is exactly 'newsdata' take the first `size` elements of `results`;
    all other rows take every element of `articles`. Bodies that are not JSON objects give
    no rows (see `quarantined_responses`). Columns: response_id, pos, provider, title,
    description, source, url, published_at, fetched_at, then any extra `keep` columns.
    """
    return parsed_articles(parse_responses(responses), size, keep)


def parsed_articles(parsed: DataFrame, size: int = NEWSDATA_PAGE_SIZE, keep: list[str] | None = None) -> DataFrame:
    """`normalize_articles` of responses that `parse_responses` has already parsed."""
    extra = [c for c in (keep or []) if c not in ("response_id", "provider", "fetched_at")]
    cols = ["response_id", "provider", "fetched_at", *extra]
    items = F.when(mapping_of(F.col("provider")) == F.lit(NEWSDATA), _newsdata_items(size)).otherwise(_newsapi_items())
    out = _explode_items(parsed, items, cols)
    return out.select("response_id", "pos", "provider", *ARTICLE_COLUMNS, "fetched_at", *extra)


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON object, with their id and raw body."""
    return parse_responses(responses).where(~F.col("parsed")).select("response_id", "body")


def response_quality(responses: DataFrame) -> DataFrame:
    """Per response: the mapping that applies, whether the body parses and item defects.

    `n_items` counts the mapping's array before any page-size cut; `n_blank_titles` the
    items whose title is missing, NULL or whitespace only; `n_default_dates` the items whose
    date is missing, NULL or empty (and so falls back to the fetch time).
    """
    p = parse_responses(responses)
    is_nd = mapping_of(F.col("provider")) == F.lit(NEWSDATA)
    items = F.when(~F.col("parsed"), F.array()).otherwise(
        F.coalesce(F.when(is_nd, _newsdata_items(None)).otherwise(_newsapi_items()), F.array()))
    p = p.withColumn("items", items)
    blank = F.size(F.filter("items", lambda i: ~has_key(i["title"])))
    default_dates = F.size(F.filter("items", lambda i: F.coalesce(i["date"], F.lit("")) == F.lit("")))
    return p.select(
        "response_id", "provider", "http_status",
        mapping_of(F.col("provider")).alias("mapping"),
        F.col("parsed"),
        F.size("items").cast("int").alias("n_items"),
        blank.cast("int").alias("n_blank_titles"),
        default_dates.cast("int").alias("n_default_dates"),
    )
