"""Finding the rows that a join can meet before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each


def _marked(key: Column) -> Column:
    h = F.xxhash64(key, F.lit("membership"))
    return F.struct(F.pmod(F.shiftright(h, 6), F.lit(WORDS)).alias("word"), h.bitwiseAND(F.lit(63)).cast("int").alias("bit"))


def parted(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may be in the column `key` of `ids`, and those where it surely is not.

    A Bloom filter with one hash decides: bits in at most `WORDS` words, some 16 MB that every
    executor gets. With more ids than bits it rules out few rows, and none wrongly.
    """
    bits = (ids.select(_marked(F.col(key)).alias("at")).groupBy(F.col("at.word").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at.bit)")).alias("bits")))
    held = rows.select(F.struct("*").alias("row"), _marked(F.col(key)).alias("at"))
    held = held.join(F.broadcast(bits), F.col("at.word") == F.col("word"), "left")
    possible = F.coalesce(F.getbit("bits", F.col("at.bit")), F.lit(0)) == 1
    return held.where(possible).select("row.*"), held.where(~possible).select("row.*")
