"""Stateful streaming steps shared by the jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.model import score
from headline_analytics.operators.clean import keyed_titles
from headline_analytics.sources.messages import RECORD_ID

SALTS = 16


def dedup_titles_forever(stream: DataFrame, title_col: str = "title") -> DataFrame:
    """Emit each non-empty title key once across all micro-batches and restarts.

    The seen keys live in the query's checkpointed state store and never expire; use the
    RocksDB provider so the state can outgrow memory. Which row of a key is emitted within
    one micro-batch is not defined.

    A title may make up a large share of the rows. Its copies are first spread over `SALTS`
    tasks by a hash of the whole row, and only the first of each goes on to the task that
    decides for the key.
    """
    salt = F.pmod(F.xxhash64(*stream.columns), F.lit(SALTS))
    return (keyed_titles(stream, title_col).withColumn("_salt", salt).dropDuplicates(["title_key", "_salt"])
            .drop("_salt").dropDuplicates(["title_key"]))


def first_sightings(rows: DataFrame, seen: DataFrame | None, time_col: str,
                    delay: timedelta) -> tuple[DataFrame, DataFrame]:
    """Rows whose title was not sighted within `delay` before them, and the sightings to remember.

    `seen` holds the last sighting of each `title_key` in earlier calls; without an entry there,
    a row passes, however old it is. Rows are first reduced to the first and last sighting per
    title and span of `delay`, of which only the first can pass, so a frequent title leaves one
    row per span. Titles not sighted for twice `delay` are forgotten.
    """
    seconds = int(delay.total_seconds())
    t = F.unix_micros(time_col)
    spans = (keyed_titles(rows).withColumn("_span", F.floor(t / (seconds * 1_000_000)))
             .groupBy("title_key", "_span")
             .agg(F.min(F.struct(t.alias("first"), F.struct(*rows.columns).alias("row"))).alias("_best"),
                  F.max(t).alias("last")))
    if seen is None:
        spans = spans.withColumn("seen", F.lit(None).cast("long"))
    else:
        spans = spans.join(seen.select("title_key", F.col("last").alias("seen")), "title_key", "left")

    def apart(other: Column) -> Column:
        return F.coalesce(F.abs(F.col("_best.first") - other) > seconds * 1_000_000, F.lit(True))

    before = F.lag("last").over(Window.partitionBy("title_key").orderBy("_span"))
    passed = (spans.withColumn("_before", before).where(apart(F.col("_before")) & apart(F.col("seen")))
              .select("title_key", "_best.row.*"))
    sightings = spans.select("title_key", "last")
    if seen is not None:
        sightings = sightings.unionByName(seen.select("title_key", "last"))
    newest = sightings.agg(F.max("last").alias("newest"))
    kept = (sightings.groupBy("title_key").agg(F.max("last").alias("last"))
            .join(F.broadcast(newest), F.col("last") >= F.col("newest") - 2 * seconds * 1_000_000, "left_semi"))
    return passed, kept


def dedup_records(records: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a topic record (same topic, partition and offset).

    Every record counts once, however late it arrives: the ids seen stay in the query's
    checkpointed state store.
    """
    return records.dropDuplicates(RECORD_ID)


def score_titles(stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each row's title with a fixed model; stateless."""
    return score(stream, model, "title")


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned window of `seconds` holding `ts`.

    Grouping on this computed column instead of the watermarked event time keeps every
    late row in its window: the counts are exact and their state is one row per window
    and key.
    """
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def window_counts(stream: DataFrame, time_col: str, seconds: int, keys: list[str], count_col: str) -> DataFrame:
    """Running counts per window and key, for an update-mode query."""
    start = window_start(F.col(time_col), seconds)
    return (stream.groupBy(start.alias("window_start"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
            .select("window_start", "window_end", *keys, count_col))


def sentiment_running_counts(scored: DataFrame) -> DataFrame:
    """Running count per sentiment of a scored stream."""
    return (scored.withColumn("sentiment", sentiment_label("prediction"))
            .groupBy("sentiment").agg(F.count(F.lit(1)).alias("cnt")))
