"""Connected components of a graph stored as links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.stages import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the least node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """The component of every linked node: id and component, the least id reachable.

    `links` has two columns of node ids; links of a node with itself are ignored. Alternating
    large and small stars (Kiveris and others, 2014) flatten each component to a star in a
    number of steps that grows with the logarithm of its size. Each step is written to `work`.
    """
    a, b = links.columns
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), f"{work}/links-0")
    step, before = 0, None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before or state.n == 0:
            break
        step, before = step + 1, state
        links = stored(_small_star(_large_star(links)), f"{work}/links-{step}")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
