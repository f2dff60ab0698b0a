"""Topic records (Kafka-shaped rows) to typed article messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headline_analytics.functions.messages import decode_utf8, with_message_fields
from headline_analytics.functions.text import has_key
from headline_analytics.functions.times import parse_utc

# The columns a Kafka source delivers (headers are not requested).
KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Source options for subscribing to `topic`, from the latest offsets by default."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to `topic`, from the latest offsets by default.

    Needs the spark-sql-kafka connector on the classpath. Progress is tracked in the
    checkpoint of whichever query consumes the stream; `max_offsets_per_trigger` bounds the
    size of each micro-batch.
    """
    options = kafka_options(servers, topic, starting_offsets, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): identical re-delivered records count once.

    Copies of a record are identical rows, so `distinct()` over the selected columns is
    exact as long as the record id columns are among them; project first to shuffle only
    what the query needs. Grouping on the columns themselves plans as a hash aggregate
    with no aggregate buffers, and the shuffle is keyed by the record id, which is unique
    per record, so a hot message key or partition does not skew it.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return records.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Decode record bytes into article-message columns.

    `msg_key` is the key read as UTF-8; the value is read as UTF-8 (invalid sequences
    replaced) and parsed as a JSON object with the six message fields. `corrupt` flags a
    non-NULL value that is not a JSON object. The two times are parsed to UTC timestamps
    and the wire strings are kept as `published_raw` / `ingested_raw`.
    """
    decoded = with_message_fields(
        records, decode_utf8("value"),
        ["topic", "partition", "offset", decode_utf8("key").alias("msg_key"), F.col("timestamp").alias("broker_time")])
    return decoded.select(
        "topic", "partition", "offset", "msg_key", "title", "description", "source", "url",
        parse_utc(F.col("publishedAt")).alias("published_at"),
        parse_utc(F.col("ingestedAt")).alias("ingested_at"),
        F.col("publishedAt").alias("published_raw"),
        F.col("ingestedAt").alias("ingested_raw"),
        "corrupt", "broker_time")


def rejection_reasons(records: DataFrame) -> DataFrame:
    """Records that cannot yield a scored headline, with the first reason that applies.

    Works on batches and streams alike; de-duplicate the records first.
    """
    m = with_message_fields(records, decode_utf8("value"), ["partition", "offset", "value"])
    reason = (F.when(F.col("value").isNull(), F.lit("tombstone"))
              .when(F.col("corrupt"), F.lit("malformed"))
              .when(~has_key("title"), F.lit("blank_title")))
    return m.select("partition", "offset", reason.alias("reason"), decode_utf8("value").alias("raw")).where(F.col("reason").isNotNull())
