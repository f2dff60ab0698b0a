"""Jobs over the headline topic (`topic_records`, rows as a Kafka source delivers them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.messages import decode_utf8
from headline_analytics.functions.text import has_key, title_key
from headline_analytics.functions.times import utc_day
from headline_analytics.operators.clean import keyed_titles
from headline_analytics.plans.common import decoded_topic
from headline_analytics.sources.messages import RECORD_ID, distinct_records, rejection_reasons
from headline_analytics.tables import new_run_dir, read_table

DECODED_OUT = ["partition", "offset", "msg_key", "title", "description", "source", "url",
               "published_at", "ingested_at", "corrupt", "broker_time"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed article-message columns of each distinct record, malformed values flagged."""
    return decoded_topic(spark, folder, DECODED_OUT).select(*DECODED_OUT)


def drop_blank_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose title is not NULL, empty or whitespace only."""
    return decoded_topic(spark, folder, ["title"]).where(has_key("title")).select("partition", "offset", "title")


def rejected_messages(records: DataFrame) -> DataFrame:
    """Distinct records that cannot yield a scored headline, with the first reason that applies."""
    return rejection_reasons(distinct_records(records.select(*RECORD_ID, "value")))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected records to a quarantine table and return it."""
    path = f"{new_run_dir(spark, 'quarantine')}/messages"
    rejected_messages(_records(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-NULL decoded title with its identity key."""
    titles = decoded_topic(spark, folder, ["title"]).where(F.col("title").isNotNull()).select("title").distinct()
    return titles.select("title", title_key("title").alias("title_key"))


def approx_distinct_titles(spark: SparkSession, folder: str, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct title keys per decoded source.

    These sketches count small groups exactly and stay within a few percent for large ones.
    They are merged map-side, so a hot source costs one small sketch per task.
    """
    keyed = keyed_titles(decoded_topic(spark, folder, ["title", "source", "corrupt"]).where(~F.col("corrupt")))
    return keyed.groupBy("source").agg(F.hll_sketch_estimate(F.hll_sketch_agg("title_key", log2_registers)).alias("approx_distinct"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ingestion minus publication time, in seconds.

    `percentile_approx` with accuracy 10000 bounds the rank error by N/10000.
    """
    d = (decoded_topic(spark, folder, ["published_at", "ingested_at"])
         .where(F.col("published_at").isNotNull() & F.col("ingested_at").isNotNull()))
    lag = (F.unix_micros("ingested_at") - F.unix_micros("published_at")) / F.lit(1e6)
    pct = d.agg(F.percentile_approx(lag, QUANTILES, accuracy).alias("lags"))
    return (pct.select(F.posexplode(F.array(*[F.lit(q) for q in QUANTILES])).alias("i", "q"), "lags")
            .select(F.col("q").cast("double").alias("q"),
                    F.get(F.col("lags"), F.col("i")).cast("double").alias("lag_seconds")))


def repeated_title_report(spark: SparkSession, folder: str) -> DataFrame:
    """Title keys found in two or more records, with outlets and first and last ingestion."""
    keyed = keyed_titles(decoded_topic(spark, folder, ["title", "source", "ingested_at"]))
    return (keyed.groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("source").alias("n_sources"),
                 F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"))
            .where(F.col("n_records") >= 2))


def late_arrivals_by_source(spark: SparkSession, folder: str, late_after_hours: int = 24) -> DataFrame:
    """Per decoded source: timed messages and those ingested more than a day after publication."""
    d = decoded_topic(spark, folder, ["source", "published_at", "ingested_at", "corrupt"]).where(~F.col("corrupt"))
    timed = d.where(F.col("published_at").isNotNull() & F.col("ingested_at").isNotNull())
    late = (F.unix_micros("ingested_at") - F.unix_micros("published_at")) > F.lit(late_after_hours * 3600 * 1_000_000)
    return (timed.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_timed"), F.count(F.when(late, 1)).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_timed")))


def messages_per_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Records per outlet key, their share of all records and the partitions they occupy.

    The share divides by a total taken over the per-key rows (one per outlet), never over
    the records themselves.
    """
    recs = distinct_records(_records(spark, folder).select("topic", "partition", "offset", "key"))
    # The partition set of one outlet is bounded by the topic's partition count, so
    # collecting it avoids the extra shuffle of a distinct-count rewrite.
    per_key = (recs.groupBy(decode_utf8("key").alias("msg_key"))
               .agg(F.count(F.lit(1)).alias("n_records"),
                    F.size(F.collect_set("partition")).cast("long").alias("n_partitions")))
    total = per_key.agg(F.sum("n_records").alias("total"))  # one row
    return (per_key.crossJoin(F.broadcast(total))
            .select("msg_key", "n_records", (F.col("n_records") / F.col("total")).alias("share"), "n_partitions"))


def new_headlines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: keys first seen that day (by broker time) and all keyed records of the day.

    One pass counts records per (key, day); both answers come from that much smaller
    result, whose shuffle Spark reuses for the two final aggregations.
    """
    keyed = keyed_titles(decoded_topic(spark, folder, ["title", "broker_time"]))
    per_key_day = (keyed.groupBy("title_key", utc_day(F.col("broker_time")).alias("day"))
                   .agg(F.count(F.lit(1)).alias("n")))
    firsts = (per_key_day.groupBy("title_key").agg(F.min("day").alias("day"))
              .groupBy("day").agg(F.count(F.lit(1)).alias("n_new_keys")))
    per_day = per_key_day.groupBy("day").agg(F.sum("n").alias("n_records"))
    return firsts.join(per_day, "day", "left").select("day", "n_new_keys", "n_records")


def topic_offset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets landed, extra copies, offset range, tombstones, hot-key share.

    One chain of aggregations over a single scan: per record id (counting its copies), per
    (partition, key), then per partition, where the hottest key is the largest per-key count.
    """
    raw = _records(spark, folder).select("topic", "partition", "offset", "key", F.col("value").isNull().alias("tomb"))
    recs = raw.groupBy("topic", "partition", "offset", "key", "tomb").agg(F.count(F.lit(1)).alias("copies"))
    per_key = (recs.groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("rows"),
                    F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                    F.count(F.when(F.col("tomb"), 1)).alias("tombs")))
    per_part = (per_key.groupBy("topic", "partition")
                .agg(F.sum("n").alias("n_offsets"), F.sum("rows").alias("n_rows"),
                     F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"),
                     F.sum("tombs").alias("n_tombstones"),
                     F.max(F.when(F.col("key").isNotNull(), F.col("n"))).alias("hot_n")))
    return per_part.select("topic", "partition", "n_offsets",
                           (F.col("n_rows") - F.col("n_offsets")).alias("n_extra_copies"),
                           "min_offset", "max_offset", "n_tombstones",
                           (F.coalesce(F.col("hot_n"), F.lit(0)) / F.col("n_offsets")).alias("hot_key_share"))


# Reference SQL (DuckDB) stating what the jobs above return.

MESSAGES_PER_OUTLET_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
k AS (SELECT key, "partition" FROM r)
SELECT decode(key) AS msg_key, count(*) AS n_records, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT "partition") AS n_partitions
FROM k GROUP BY key
"""

TOPIC_OFFSET_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, value IS NULL AS tomb FROM topic_records),
rows AS (SELECT topic, "partition", count(*) AS n_rows FROM topic_records GROUP BY ALL),
hot AS (SELECT topic, "partition", max(n) AS hot_n FROM
          (SELECT topic, "partition", key, count(*) AS n FROM d WHERE key IS NOT NULL GROUP BY ALL) GROUP BY ALL),
p AS (SELECT topic, "partition", count(*) AS n_offsets, min("offset") AS min_offset, max("offset") AS max_offset,
             count(*) FILTER (WHERE tomb) AS n_tombstones FROM d GROUP BY ALL)
SELECT p.topic, p."partition", p.n_offsets, rows.n_rows - p.n_offsets AS n_extra_copies, p.min_offset,
       p.max_offset, p.n_tombstones, coalesce(hot.hot_n, 0) / p.n_offsets AS hot_key_share
FROM p JOIN rows USING (topic, "partition") LEFT JOIN hot USING (topic, "partition")
"""
