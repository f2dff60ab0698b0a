"""The headline service: every source is followed into the one predictions table.

Each source is a stream with a checkpoint of its own. Every micro-batch looks up its titles in the
table and scores those it lacks, so a batch repeated after a failure adds nothing, and a title is
scored once whichever source brings it first.
"""

from __future__ import annotations

from threading import Lock
from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headline_analytics.operators.clean import first_per_key, keyed_titles
from headline_analytics.operators.prediction_table import score_new_titles
from headline_analytics.sources.message_files import message_lines
from headline_analytics.sources.messages import decode_records, rejection_reasons
from headline_analytics.sources.providers import parse_responses, parsed_articles
from headline_analytics.streaming.sinks import with_trigger

HEADLINE = ["title", "source", "url", "published_at", "ingested_at"]
_one_writer = Lock()  # the sources of one service run in the same process


def response_headlines(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headlines of landed provider responses, stamped now, and the bodies that are not JSON objects."""
    parsed = parse_responses(responses)
    return (parsed_articles(parsed).withColumn("ingested_at", F.current_timestamp()),
            parsed.where(~F.col("parsed")).select(F.col("body").alias("raw")))


def line_headlines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headlines of message-file lines, and the lines that are not JSON objects."""
    messages = message_lines(lines)
    return messages, messages.where("corrupt").select(F.col("raw_line").alias("raw"))


def record_headlines(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headlines of topic records, and the values that are not JSON objects."""
    return decode_records(records), rejection_reasons(records).where("reason = 'malformed'").select("raw")


def follow(stream: DataFrame, headlines: Callable[[DataFrame], tuple[DataFrame, DataFrame]], model: PipelineModel, table: str,
           state: str, trigger: dict | None = None) -> StreamingQuery:
    """Score the new headlines of a source into `table` as they arrive.

    `headlines` turns a batch of the source into article rows and rejected texts. Progress and
    rejected texts are kept below `state`, a folder of this source alone.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = headlines(batch)
        rejected.write.mode("overwrite").parquet(f"{state}/rejected/batch_id={batch_id}")
        firsts = first_per_key(keyed_titles(rows.select(*HEADLINE)), ["title_key"], [("ingested_at", "asc"), ("published_at", "asc")])
        with _one_writer:
            score_new_titles(batch.sparkSession, firsts, model, table)

    return with_trigger(stream.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{state}/checkpoint"), trigger).start()
