"""Article-message files: JSON lines with the six-field message schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.messages import with_message_fields
from headline_analytics.functions.times import parse_utc


def message_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse message lines; empty lines give no row.

    Columns: the `keep` columns, title, description, source, url, published_at and
    ingested_at parsed to UTC, the raw time strings, `corrupt` and the raw `line` text.
    """
    keep = keep or []
    lines = lines.where(F.col(line_col) != F.lit(""))
    decoded = with_message_fields(lines, F.col(line_col), [*keep, F.col(line_col).alias("raw_line")])
    return decoded.select(*keep, "title", "description", "source", "url",
                          parse_utc(F.col("publishedAt")).alias("published_at"),
                          parse_utc(F.col("ingestedAt")).alias("ingested_at"),
                          F.col("publishedAt").alias("published_raw"),
                          F.col("ingestedAt").alias("ingested_raw"),
                          "corrupt", "raw_line")


def read_message_files(spark: SparkSession, path: str, streaming: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read JSON-lines message files below `path` as text and parse them with the declared schema.

    The schema is never inferred: each line is one value string parsed by `message_lines`,
    so batch and stream reads share one code path. `file_name` is the file the line came from.
    With `streaming=True` new files are picked up as they arrive.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.format("text")
    raw = reader.option("recursiveFileLookup", "true").load(path)
    named = raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return message_lines(named, keep=["file_name"])
