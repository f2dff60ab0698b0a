"""Continuous jobs: each takes a stream and returns the started StreamingQuery.

The sources are interchangeable: a Kafka subscription (`sources.read_kafka`), a file
stream of message files (`sources.read_message_files`) or a replay of stored records
(`tables.stream_table`) all feed the same functions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headline_analytics.functions.labels import sentiment_label
from headline_analytics.functions.messages import decode_utf8
from headline_analytics.functions.times import parse_utc, utc_day
from headline_analytics.operators.prediction_table import INGEST_DAY
from headline_analytics.operators.snapshots import read_optional
from headline_analytics.sources.messages import decode_records, rejection_reasons
from headline_analytics.sources.predictions import PREDICTION_TABLE_COLUMNS
from headline_analytics.sources.providers import normalize_articles, parse_responses
from headline_analytics.streaming import operators as ops
from headline_analytics.streaming.sinks import append_table, upsert_changelog, with_trigger


def score_topic(records: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Decode topic records, drop blank and already-seen titles, score and append predictions."""
    return run_pipeline(decode_records(records), model, table, checkpoint, trigger)


def score_topic_unfiltered(records: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Score every distinct record's title (NULL as '') and append it to a table."""
    decoded = decode_records(ops.dedup_records(records))
    scored = ops.score_titles(decoded, model)
    out = scored.select("partition", "offset", "title", "source", "url", "prob", "prediction",
                        F.col("published_raw").alias("published_at"), F.col("ingested_raw").alias("ingested_at"))
    return append_table(out, table, checkpoint, trigger)


def dedup_topic_titles(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each title key of the topic once, forever; append (title_key, partition, offset, title)."""
    out = ops.dedup_titles_forever(decode_records(records)).select("title_key", "partition", "offset", "title")
    return append_table(out, table, checkpoint, trigger)


def dedup_topic_titles_within(records: DataFrame, table: str, checkpoint: str, delay: timedelta = timedelta(days=1),
                              trigger: dict | None = None) -> StreamingQuery:
    """Drop title keys repeated within `delay` of broker time; later repeats pass.

    Each micro-batch writes its rows and the titles it remembers under its batch id, and reads
    those of the batch before, so a batch repeated after a failure gives the same rows.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = read_optional(batch.sparkSession, f"{table}-seen/batch_id={batch_id - 1}")
        passed, kept = ops.first_sightings(batch, seen, "broker_time", delay)
        kept.write.mode("overwrite").parquet(f"{table}-seen/batch_id={batch_id}")
        passed.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    rows = decode_records(records).select("partition", "offset", "title", "broker_time")
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def message_volume(records: DataFrame, table: str, checkpoint: str, window_seconds: int = 600,
                   trigger: dict | None = None) -> StreamingQuery:
    """Records per outlet key in UTC-aligned windows of broker time, upserted per micro-batch."""
    distinct = ops.dedup_records(records)
    keyed = distinct.select("timestamp", decode_utf8("key").alias("msg_key"))
    counts = ops.window_counts(keyed, "timestamp", window_seconds, ["msg_key"], "n_records")
    return upsert_changelog(counts, table, checkpoint, trigger)


def running_sentiment(records: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running Positive/Negative counts over the de-duplicated, scored topic stream."""
    scored = ops.score_titles(ops.dedup_titles_forever(decode_records(records)), model)
    return upsert_changelog(ops.sentiment_running_counts(scored), table, checkpoint, trigger)


def sentiment_windows(predictions: DataFrame, table: str, checkpoint: str, window_seconds: int = 3600,
                      trigger: dict | None = None) -> StreamingQuery:
    """Hourly event-time counts per sentiment of a growing predictions log, late rows included."""
    rows = (predictions.withColumn("event_time", parse_utc("ingested_at"))
            .where(F.col("event_time").isNotNull())
            .withColumn("sentiment", sentiment_label("prediction")))
    counts = ops.window_counts(rows, "event_time", window_seconds, ["sentiment"], "cnt")
    return upsert_changelog(counts, table, checkpoint, trigger)


def run_pipeline(articles: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Continuous ingest for any stream of article rows with a `title`.

    Drops blank titles, emits each title key once ever, scores it and appends the
    predictions, all in one checkpointed query.
    """
    new_titles = ops.dedup_titles_forever(articles)
    scored = (ops.score_titles(new_titles, model).select(*PREDICTION_TABLE_COLUMNS)
              .withColumn(INGEST_DAY, utc_day("ingested_at")))
    return append_table(scored, table, checkpoint, trigger, partition_by=[INGEST_DAY])


def score_message_files(lines: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Parsed message-file lines: drop blank and already-seen titles, score and append."""
    return run_pipeline(lines, model, table, checkpoint, trigger)


def score_landed_responses(responses: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                           quarantine: str, quarantine_checkpoint: str,
                           trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Queue mode: normalise landed responses, drop blank and seen titles, score and append.

    Bodies that are not JSON objects go to a quarantine table through a second, stateless
    query over the same source with its own checkpoint.
    """
    bad = parse_responses(responses).where(~F.col("parsed")).select("response_id", "body")
    q_bad = append_table(bad, quarantine, quarantine_checkpoint, trigger)
    articles = normalize_articles(responses)
    new_titles = ops.dedup_titles_forever(articles)
    scored = (ops.score_titles(new_titles, model)
              .withColumn("ingested_at", F.current_timestamp())
              .select(*PREDICTION_TABLE_COLUMNS)
              .withColumn(INGEST_DAY, utc_day("ingested_at")))
    return append_table(scored, table, checkpoint, trigger, partition_by=[INGEST_DAY]), q_bad


def quarantine_topic(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected topic records (tombstone, malformed, blank title) with their reason as they arrive."""
    return append_table(rejection_reasons(ops.dedup_records(records)), table, checkpoint, trigger)
