"""Locating the input tables and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay table `name` of `folder` as a file stream with its stored schema.

    A table stored as a folder of Parquet files is streamed as that folder, so files added
    to it later arrive as further micro-batches. A table stored as one file is streamed
    from `folder` through a file-name filter (a stream needs a folder to watch), and new
    files named `<name>-*.parquet` arrive the same way.
    """
    stored = read_table(spark, folder, name)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = stored.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{{{name},{name}-*}}.parquet").parquet(folder)
    return reader.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Tables, models and stream checkpoints written by the jobs live below it, so they
    survive the loss of any executor or of the driver's host.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` below the shared work folder."""
    return f"{work_dir(spark)}/headline_analytics/{job}-{uuid.uuid4().hex[:12]}"
