"""Approximate nearest neighbours: greedy search on a neighbour graph.

Vectors are dealt to parts of similar length and bounded size, each with its own graph. Every part is searched for
every query, starting from spread-out vectors and following the neighbours of the nearest
seen so far; the best of all parts are merged. Inner products of the vectors found are then
taken in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.neighbour_graph import first_graph, grouped_rows, refine_graph
from headline_analytics.llm.stages import stored
from headline_analytics.llm.vectors import packed_vectors, usable

PART_SIZE = 8192
QUERY_BLOCK = 4096
NEIGHBOURS = 32
ROUNDS = 3
BEAM = 128
STEP = 4
ENTRIES = 256
LENGTHS_APART = 16.0


def two_way(lists: list[np.ndarray], most: int) -> np.ndarray:
    """Neighbour lists with the reverse links added, as a matrix padded with the row's own index."""
    n = len(lists)
    a, b = np.repeat(np.arange(n), [len(x) for x in lists]), np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int64)
    rank = np.concatenate([np.arange(len(x)) for x in lists] + [np.empty(0, np.int64)])
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((np.concatenate([rank, rank]), source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    kept = place < most
    out = np.repeat(np.arange(n)[:, None], most, axis=1)
    out[source[kept], place[kept]] = target[kept]
    return out


def greedy_search(units: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The `beam` nearest vectors that a search along the graph finds for each query, best first.

    Rows are padded with -1 where fewer were found.
    """
    n, rows = len(units), np.arange(len(queries))[:, None]
    entries = np.unique(np.linspace(0, n - 1, ENTRIES).astype(int))
    seen = np.zeros((len(queries), n), bool)
    seen[:, entries] = True
    best = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    followed = np.ones((len(queries), beam), bool)
    new = np.repeat(entries[None], len(queries), axis=0)
    while True:
        nearness = np.where(new >= 0, np.einsum("qnd,qd->qn", units[new], queries), -np.inf)
        best, near = np.concatenate([best, new], axis=1), np.concatenate([near, nearness], axis=1)
        followed = np.concatenate([followed, new < 0], axis=1)
        top = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        best, near, followed = best[rows, top], near[rows, top], followed[rows, top]
        waiting = np.argsort(followed, axis=1, kind="stable")[:, :STEP]
        going = ~followed[rows, waiting]
        if not going.any():
            return np.where(np.isfinite(near), best, -1)
        followed[rows, waiting] = True
        new = np.where(going[:, :, None], graph[best[rows, waiting]], -1).reshape(len(queries), -1)
        new.sort(axis=1)
        known = seen[rows, new] | (new < 0)
        known[:, 1:] |= new[:, 1:] == new[:, :-1]
        new = np.where(known, -1, new)
        at, column = np.nonzero(~known)
        seen[at, new[at, column]] = True


def nearest_by_product(vectors: DataFrame, is_query: str, k: int, work: str) -> DataFrame:
    """The k vectors with the largest inner product with each query, nearest first.

    `vectors` has id (unique) and vector; `is_query` is a condition on them. Returns query_id,
    rank (from 1), id and score, the inner product in double precision; equal scores go by the
    smaller id. A query is never its own neighbour. NULL and zero vectors and those with NULL or
    non-finite components take no part; vectors of different length are never compared. The
    search is approximate. Intermediate tables go to `work`, a new folder on shared storage.
    """
    rows = vectors.where(usable(F.col("vector"))).select(F.col("id").cast("long"), "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    totals = rows.agg(F.max(length).alias("longest"), F.count_if(F.expr(is_query)).alias("queries")).first()
    blocks = max(1, -(-totals.queries // QUERY_BLOCK))
    # Beside far longer vectors all others look alike, so vectors are grouped by their order of length.
    band = F.floor(F.log(LENGTHS_APART, F.lit(totals.longest or 1.0) / length)).cast("int")
    rows = rows.withColumn("size", F.size("vector")).withColumn("band", band)
    bands = F.broadcast(rows.groupBy("size", "band").agg(  # at most one row for each length and order of length
        F.max(length).alias("longest"), F.ceil(F.count(F.lit(1)) / PART_SIZE).cast("int").alias("parts")))
    part = F.concat_ws("/", "size", "band", F.pmod(F.xxhash64("id"), "parts"))
    packed = stored(packed_vectors(rows.join(bands, ["size", "band"]).withColumn("part", part), "longest"), f"{work}/vectors")
    graph = first_graph(packed, NEIGHBOURS, work)
    for i in range(1, ROUNDS + 1):
        graph = refine_graph(packed, graph, NEIGHBOURS, f"{work}/round-{i}")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, 2):
            nodes, asked = [g for g in group if not g[2]], [g for g in group if g[2]]
            if not nodes or not asked:
                continue
            ids = np.array([g[3] for g in nodes])
            order = np.argsort(ids)
            units = np.stack([np.frombuffer(g[4], np.float32) for g in nodes])
            exact = np.stack([np.frombuffer(g[5], np.float64) for g in nodes])
            lists = [order[np.searchsorted(ids, np.frombuffer(g[6] or b"", np.int64), sorter=order)] for g in nodes]
            links = two_way(lists, 2 * NEIGHBOURS)
            for at in range(0, len(asked), 128):
                some = asked[at:at + 128]
                own = np.array([g[3] for g in some])
                queries = np.stack([np.frombuffer(g[5], np.float64) for g in some])
                directions = queries / np.abs(queries).max(axis=1, keepdims=True)
                directions = np.pad(directions / np.linalg.norm(directions, axis=1, keepdims=True), ((0, 0), (0, 1)))
                best = greedy_search(units, links, directions.astype(np.float32))
                scores = np.einsum("qnd,qd->qn", exact[best], queries)
                kept = (best >= 0) & (ids[best] != own[:, None])
                order_of = np.lexsort((ids[best], np.where(kept, -scores, np.inf)))[:, :k]
                q = np.repeat(own[:, None], order_of.shape[1], axis=1)
                keep = np.take_along_axis(kept, order_of, 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(q[keep]), pa.array(np.take_along_axis(ids[best], order_of, 1)[keep]),
                    pa.array(np.take_along_axis(scores, order_of, 1)[keep])], ["query_id", "id", "score"])

    nodes = packed.join(graph, "id", "left").select(
        "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("asked"), "id", "unit", "exact", "near")
    searched = F.broadcast(bands.select("size", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.concat_ws("/", "size", "band", p))).alias("other")))
    queries = packed.where(F.expr(is_query)).join(searched, F.split_part("part", F.lit("/"), F.lit(1)).cast("int") == F.col("size")).select(
        F.col("other").alias("part"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), F.lit(True).alias("asked"), "id", "unit", "exact",
        F.lit(None).cast("binary").alias("near"))
    key = ["part", "block"]
    hits = nodes.unionByName(queries).repartition(*key).sortWithinPartitions(*key).mapInArrow(found, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
