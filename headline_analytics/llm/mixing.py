"""Interleaving sources at target weights with less than one block of deviation.

Each source is cut into blocks of equal length. A fair schedule gives block i of a source with
share w the release time floor((i - 1) / w) and the deadline ceil(i / w), and always runs the
released block with the earliest deadline. Times are whole-number arithmetic on the exact
weights, so nothing adds up however many blocks there are. The schedule is one sequence and is
made on the driver: a few numbers for each block, never its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fair_order(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """The order in which all blocks run: the index of a source and the number of its block, from 0.

    Up to any place each source is less than one block off its share, until a source has run all
    its `blocks`; the others then go on in proportion to each other. Weights are above zero.
    """
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    shares = [int(w * scale) for w in exact]
    total = sum(shares)
    runs = [0] * len(shares)
    coming = [(0, i) for i, n in enumerate(blocks) if n]  # release times
    waiting: list[tuple[int, int]] = []  # deadlines of released blocks
    slot = 0
    while coming or waiting:
        if not waiting:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            i = heappop(coming)[1]
            heappush(waiting, (-(-(runs[i] + 1) * total // shares[i]), i))
        i = heappop(waiting)[1]
        yield i, runs[i]
        runs[i] += 1
        slot += 1
        if runs[i] < blocks[i]:
            heappush(coming, (runs[i] * total // shares[i], i))


def scheduled_blocks(sources: DataFrame) -> DataFrame:
    """name, number and slot of every block, from name, weight and blocks (their count) of each source."""
    rows = sources.select("name", F.col("weight").cast("double"), F.col("blocks").cast("long")).orderBy("name").collect()
    blocks = [r.blocks for r in rows]
    order = np.fromiter(fair_order([r.weight for r in rows], blocks), [("source", np.int32), ("number", np.int64)], sum(blocks))
    names = pa.array([r.name for r in rows], pa.string())
    return sources.sparkSession.createDataFrame(pa.table({
        "name": names.take(pa.array(order["source"])), "number": pa.array(order["number"]), "slot": pa.array(np.arange(len(order)))}))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = 65_536,
                names: tuple[str, str] = ("mix_block", "mix_slot")) -> DataFrame:
    """Add `mix_block` (the block of its source a document starts in) and `mix_slot` (its place in the mix).

    Reading documents by `mix_slot` meets every source at its target weight, counted in
    characters: up to any slot each source is less than one block off its share, until a source
    runs out; the others then go on in proportion to each other. No document is dropped or
    repeated. A document longer than a block takes up the slots it covers.

    `weights` (source, weight above zero) names the targets; sources it leaves out get no weight
    and NULL slots. By default the weight of a source is the square root of its characters, which
    lifts small sources. NULL is a source like any other; within a source the order is a hash
    of doc_id, so that any prefix is an even sample; rows that share source and doc_id count as
    one document. A NULL or empty text counts as one character. `names` gives the new
    columns other names; earlier columns of these names are replaced. Places are worked out from
    lengths alone, and the texts are shuffled once.
    """
    rows = docs.drop(*names).select(F.struct("*").alias("row"), F.col("source").alias("of"), F.col("doc_id").alias("id"))
    # Places within a source add up in two steps, so that no task sees a whole source.
    sizes = (docs.select("source", "doc_id", (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("chars"))
             .groupBy("source", "doc_id").agg(F.sum("chars").alias("chars")).withColumn("h", F.xxhash64("doc_id"))
             .withColumn("bucket", F.shiftrightunsigned("h", 52).cast("int")))  # 4,096 ranges of the hash
    totals = sizes.groupBy("source", "bucket").agg(F.sum("chars").alias("chars"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = totals.select(F.col("source").alias("name"), F.col("bucket").alias("b"),
                            F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("before"))
    sources = totals.groupBy(F.col("source").alias("name")).agg(F.sum("chars").alias("chars"))
    if weights is None:
        sources = sources.withColumn("weight", F.sqrt("chars"))
    else:
        sources = sources.join(weights.select("source", "weight"), F.col("name").eqNullSafe(F.col("source")))
    slots = scheduled_blocks(sources.withColumn("blocks", F.ceil(F.col("chars") / block_chars)))
    within = Window.partitionBy("source", "bucket").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (sizes.withColumn("inside", F.coalesce(F.sum("chars").over(within), F.lit(0)))
              .join(buckets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("b")))
              .select("source", "doc_id", F.floor((F.col("before") + F.col("inside")) / block_chars).alias("block")))
    placed = (blocks.join(slots, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number")), "left")
              .select("source", "doc_id", "block", "slot"))
    return (rows.join(placed, F.col("of").eqNullSafe(F.col("source")) & F.col("id").eqNullSafe(F.col("doc_id")))
            .select("row.*", F.col("block").alias(names[0]), F.col("slot").alias(names[1])))
