"""Spreading records over weighted shards so that few of them move when the shards change.

Rendezvous hashing (Thaler and Ravishankar, 1998): every shard draws a number from the record's
key, and the record goes to the shard with the least draw. A shard's draws do not depend on the
other shards, so a new shard takes records only into itself, and the records of a removed one
spread over those that remain. Draws are exponential with the shard's weight as their rate, which
gives each shard records in proportion to its weight.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.stages import stored

PART_BITS = 33  # monotonically_increasing_id counts the rows of a task in its lower 33 bits


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0: one for each of `weights`, which are above zero.

    Equal keys share a shard, and so do all NULL keys.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12) + 0.5) / 2.0**52
        return F.struct((-F.log(uniform) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write all records below the new folder `path`, one folder a shard.

    A shard's records are in the order of a hash of their keys, so that any stretch of it is an
    even sample; copies of one key follow each other. They are dealt to tasks by ranges of that
    order, which may divide a shard and even the copies of one key, so no task depends on the size
    of either. Records are kept whole in the column `record`, whatever their columns are called.
    """
    placed = records.select(F.struct("*").alias("record"), shard_of(F.col(key), weights).alias("shard"),
                            F.xxhash64(key).alias("h"), F.monotonically_increasing_id().alias("n"))
    order = ["shard", "h", "n"]
    ordered = (placed.repartitionByRange(*order).sortWithinPartitions(*order)
               .select("record", "shard", F.monotonically_increasing_id().alias("place")))
    ordered.write.partitionBy("shard").parquet(f"{path}/records")
    ordered.limit(0).write.parquet(f"{path}/columns")  # tells readers the columns even of empty shards
    written = _records(records.sparkSession, path)
    parts = written.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stored(parts.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")),
           f"{path}/index")


def _records(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns).parquet(f"{path}/records").withColumn("part", F.shiftright("place", PART_BITS))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """`record`, `shard` and `slot` (its place in the shard, without gaps from 0) of all records.

    The index has one row for each task that wrote to a shard, some 24 bytes, so it is small
    enough for every executor.
    """
    index = spark.read.parquet(f"{path}/index")
    return (_records(spark, path).join(F.broadcast(index), ["shard", "part"])
            .select("record", "shard", (F.col("place") + F.col("shift")).alias("slot")))
