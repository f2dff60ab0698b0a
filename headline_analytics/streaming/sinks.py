"""Sinks for the streaming jobs.

Appends go to Parquet tables whose file-sink log makes each micro-batch exactly-once.
Running aggregates go to a changelog table: every micro-batch writes the rows it changed
under its batch id, and readers take the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. {"processingTime": "10 seconds"}.

    The default drains everything available and stops, which suits scheduled runs and
    backfills; a long-running deployment passes a processing-time trigger.
    """
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def append_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append the stream to a Parquet table at `path`; empty micro-batches add no files."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start()


def write_predictions(df: DataFrame, path: str, checkpoint: str | None = None,
                      trigger: dict | None = None) -> StreamingQuery | None:
    """Append scored rows to the predictions table: a checkpointed stream, or one batch append."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming append needs a checkpoint folder")
        return append_table(df, path, checkpoint, trigger)
    df.write.mode("append").parquet(path)
    return None


def upsert_changelog(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the rows an update-mode aggregation changed, one folder per micro-batch.

    Rewriting the batch's own folder on a retry makes the write idempotent, so a restart
    that replays the last micro-batch does not double count.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current value of every key of a changelog table: its row from the newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an availableNow trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
