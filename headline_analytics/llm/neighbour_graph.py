"""A graph of nearest neighbours among vectors, refined by joins (NN-descent, Dong and others 2011).

Neighbours of neighbours are likely neighbours. Each round joins the two-way neighbour lists
with the vectors, compares the members of each list with each other, and keeps for every
vector the nearest found so far. Lists start from brute force inside small blocks of vectors
that lie on the same sides of random planes.

Vectors may belong to families. Members of a family are then no neighbours of each other, so
that lists lead out of it however many members are near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.stages import stored

START_BLOCK = 512
CENTRE_BLOCK = 1024
MEMBERS_AT_ONCE = 256
PAIRS_AT_ONCE = 2_000_000
LIST_SCHEMA = "id long, near binary, nearness binary"


def grouped_rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows with equal first `keys` columns, from batches sorted by these."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[0][:keys] != row[:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _lists(ids: np.ndarray, near: list[np.ndarray], nearness: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([n.astype(np.int64).tobytes() for n in near], pa.binary()),
        pa.array([s.astype(np.float32).tobytes() for s in nearness], pa.binary())], ["id", "near", "nearness"])


def _nearest(source: np.ndarray, target: np.ndarray, nearness: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest distinct targets of every source."""
    order = np.lexsort((-nearness, target, source))
    source, target, nearness = source[order], target[order], nearness[order]
    fresh = np.ones(len(source), bool)
    fresh[1:] = (source[1:] != source[:-1]) | (target[1:] != target[:-1])
    source, target, nearness = source[fresh], target[fresh], nearness[fresh]
    order = np.lexsort((target, -nearness, source))
    source, target, nearness = source[order], target[order], nearness[order]
    kept = np.arange(len(source)) - np.searchsorted(source, source) < k
    return source[kept], target[kept], nearness[kept]


def _as_lists(ids: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    source, target, nearness = found
    own, starts = np.unique(source, return_index=True)
    return _lists(ids[own], np.split(ids[target], starts[1:]) if len(own) else [],
                  np.split(nearness, starts[1:]) if len(own) else [])


def _family(vectors: DataFrame) -> Column:
    return F.col("family" if "family" in vectors.columns else "id").alias("family")


def _first_lists(vectors: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Neighbours by brute force inside small blocks, twice with different planes; each seed has its own."""
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for unit in batch["unit"].to_pylist():
                x = np.frombuffer(unit, np.float32)
                planes = np.random.default_rng([len(x), seed]).standard_normal((40, len(x)), np.float32)
                bits = planes @ x > 0
                codes.append([int(bits[:20] @ (1 << np.arange(20))), int(bits[20:] @ (1 << np.arange(20)))])
            yield batch.select(["id", "part"]).append_column("codes", pa.array(codes, pa.list_(pa.int32())))

    coded = (vectors.select("id", "part", "unit").mapInArrow(sides, "id long, part string, codes array<int>")
             .select("id", "part", F.posexplode("codes").alias("turn", "code")))
    sizes = vectors.groupBy("part").agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / START_BLOCK))).alias("planes"))
    coded = coded.join(sizes, "part").withColumn("cell", F.pmod("code", F.pow(F.lit(2), "planes").cast("int"))).drop("code", "planes")
    cell = ["part", "turn", "cell"]
    crowds = coded.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / (2 * START_BLOCK)).alias("pieces"))
    placed = coded.join(crowds, cell).withColumn("piece", F.pmod(F.xxhash64("id", "turn"), "pieces"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, 4):
            ids, family = np.array([g[4] for g in group]), np.array([g[6] for g in group])
            x = np.stack([np.frombuffer(g[5], np.float32) for g in group])
            near = x @ x.T
            near[family[:, None] == family] = -np.inf
            best = np.argsort(-near, axis=1, kind="stable")[:, :k]
            near = np.take_along_axis(near, best, axis=1)
            others = np.isfinite(near).sum(axis=1)
            yield _lists(ids, [ids[b[:n]] for b, n in zip(best, others)], [s[:n] for s, n in zip(near, others)])

    key = [*cell, "piece"]
    return (placed.join(vectors.select("id", "unit", _family(vectors)), "id").select(*key, "id", "unit", "family")
            .repartition(*key).sortWithinPartitions(*key).mapInArrow(compared, LIST_SCHEMA))


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """One list of the k nearest per vector, from any number of lists."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, near, nearness = [], [], []
        for group in grouped_rows(batches, 1):
            targets = np.frombuffer(b"".join(g[1] for g in group), np.int64)
            values = np.frombuffer(b"".join(g[2] for g in group), np.float32)
            order = np.lexsort((targets, -values))
            _, first = np.unique(targets[order], return_index=True)
            best = order[np.sort(first)[:k]]
            ids.append(group[0][0]), near.append(targets[best]), nearness.append(values[best])
            if len(ids) == 4096:
                yield _lists(np.array(ids), near, nearness)
                ids, near, nearness = [], [], []
        if ids:
            yield _lists(np.array(ids), near, nearness)
    return lists.repartition("id").sortWithinPartitions("id").mapInArrow(merged, LIST_SCHEMA)


def _refined(vectors: DataFrame, graph: DataFrame, k: int, paths: DataFrame | None) -> DataFrame:
    """One round: nearer neighbours found among the neighbours of each vector, both ways."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [np.frombuffer(n, np.int64) for n in batch["near"].to_pylist()]
            a, b = np.repeat(batch["id"].to_numpy(), [len(n) for n in near]), np.concatenate([*near, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))], ["centre", "id"])

    # Centres are handled in blocks, so that a vector is sent once to a block, not once to a list.
    parts = vectors.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CENTRE_BLOCK).alias("blocks"))
    furthest = graph.select("id", F.substring("nearness", -4, 4).alias("bar"), (F.length("nearness") / 4).cast("int").alias("have"))
    members = vectors.select("id", "part", "unit", _family(vectors)).join(furthest, "id").join(parts, "part")
    followed = graph if paths is None else graph.unionByName(paths)
    both = followed.select("id", "near").mapInArrow(links, "centre long, id long").distinct()
    sent = (both.join(members.select("id", "blocks"), "id").withColumn("block", F.pmod(F.xxhash64("centre"), "blocks"))
            .groupBy("id", "block").agg(F.collect_list("centre").alias("centres")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, 2):
            ids = np.array([g[2] for g in group])
            x = np.stack([np.frombuffer(g[3], np.float32) for g in group])
            bar = np.array([np.frombuffer(g[4], np.float32)[0] if g[5] >= k else -np.inf for g in group])
            family = np.array([g[6] for g in group])
            member = np.repeat(np.arange(len(group)), [len(g[7]) for g in group])
            centre = np.concatenate([np.asarray(g[7]) for g in group])
            order = np.argsort(centre, kind="stable")
            member, centre = member[order], centre[order]
            found, size = [], 0
            for at in np.split(member, np.flatnonzero(centre[1:] != centre[:-1]) + 1):
                for start in range(0, len(at), MEMBERS_AT_ONCE):  # a hub's list is compared piece by piece
                    m = at[start:start + MEMBERS_AT_ONCE]
                    near = x[m] @ x[m].T
                    near[family[m][:, None] == family[m]] = -np.inf
                    a, b = np.nonzero(near > bar[m][:, None])
                    found.append((m[a], m[b], near[a, b]))
                    size += len(a)
                if size > PAIRS_AT_ONCE:
                    found = [_nearest(*map(np.concatenate, zip(*found)), k)]
                    size = len(found[0][0])
            if size:
                yield _as_lists(ids, _nearest(*map(np.concatenate, zip(*found)), k))

    key = ["part", "block"]
    better = (sent.join(members.drop("blocks"), "id").select(*key, "id", "unit", "bar", "have", "family", "centres")
              .repartition(*key).sortWithinPartitions(*key).mapInArrow(compared, LIST_SCHEMA))
    return _merged(graph.unionByName(better), k)


def first_graph(vectors: DataFrame, k: int, work: str) -> DataFrame:
    """Start lists for `vectors` (id, part, unit); only vectors of one part are ever compared.

    With a column `family`, only vectors of different families are neighbours.
    """
    return stored(_merged(_first_lists(vectors, k), k), f"{work}/round-0")


def widen_graph(vectors: DataFrame, graph: DataFrame, k: int, path: str, seed: int) -> DataFrame:
    """The graph with room for k neighbours a vector and those found between new planes, written to `path`."""
    return stored(_merged(graph.unionByName(_first_lists(vectors, k, seed)), k), path)


def refine_graph(vectors: DataFrame, graph: DataFrame, k: int, path: str, paths: DataFrame | None = None) -> DataFrame:
    """The graph after one more round, written to `path`; `paths` are further lists to follow."""
    return stored(_refined(vectors, graph, k, paths), path)
