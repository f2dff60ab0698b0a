"""Near-duplicate vectors by links in a neighbour graph.

Links are followed to families, and inside a family all similarities are computed in double
precision, block by block. Lists full of links are saturated: they may miss some, and with them
links between families. So saturated vectors are searched again for neighbours outside their
family, and families are joined until no such link is left. Equal vectors are searched as one.

The graph is refined round by round until families hold the target share of links by two audits:
a sample of vectors is compared with all others, and a twin just above the threshold is planted
beside each of a sample and must be found, so that rare links are judged too. While an audit
fails, lists grow and new start lists are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.components import connected_components
from headline_analytics.llm.neighbour_graph import first_graph, grouped_rows, refine_graph, widen_graph
from headline_analytics.llm.stages import stored
from headline_analytics.llm.vectors import packed_vectors

NEIGHBOURS, MOST_NEIGHBOURS = 16, 128
LEAST_ROUNDS, MOST_ROUNDS = 2, 16
OUTSIDE_ROUNDS = 3
BLOCK = 512
AUDITED = 512
SLACK = 1e-4  # of 32-bit similarities


def _links(graph: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of the graph's lists at or above the threshold."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [np.frombuffer(n, np.int64)[np.frombuffer(s, np.float32) >= threshold]
                    for n, s in zip(batch["near"].to_pylist(), batch["nearness"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["id"].to_numpy(), [len(n) for n in near])),
                                              pa.array(np.concatenate([*near, np.empty(0, np.int64)]))], ["a", "b"])
    return graph.select("id", "near", "nearness").mapInArrow(links, "a long, b long")


def _families(vectors: DataFrame, graph: DataFrame, k: int, threshold: float, work: str) -> DataFrame:
    """id and component of all linked vectors, so that links lead to members of the same component."""
    links = _links(graph, threshold)
    families = connected_components(links, f"{work}/families-0")
    saturated = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(F.col("a").alias("id"))
    saturated = stored(saturated.join(vectors.select("id", "part", "unit"), "id"), f"{work}/saturated")
    step = 0
    while True:
        step += 1
        at = f"{work}/outside-{step}"
        dense = saturated.join(families.withColumnRenamed("component", "family"), "id")
        several = dense.groupBy("part").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
        dense = stored(dense.join(several.select("part"), "part", "left_semi"), f"{at}/vectors")
        if dense.isEmpty():
            return families
        outside = first_graph(dense, NEIGHBOURS, at)
        for i in range(1, OUTSIDE_ROUNDS + 1):
            outside = refine_graph(dense, outside, NEIGHBOURS, f"{at}/round-{i}", paths=graph)
        found = _links(outside, threshold)
        if found.isEmpty():
            return families
        families = connected_components(found.union(families), f"{work}/families-{step}")


def _planted_twins(vectors: DataFrame, threshold: float, sample: int = AUDITED) -> DataFrame:
    """For up to `sample` vectors, `of`, a vector just above the threshold from each, with an unused id."""
    picked = vectors.select("id", "part", "unit").orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    low, high = vectors.agg(F.min("id"), F.max("id")).first()
    first = 0 if low is None else low - len(picked) if low >= len(picked) - 2**63 else high + 1
    cosine, rng, rows = threshold + (1 - threshold) / 20, np.random.default_rng(1), []
    for i, row in enumerate(picked):
        x = np.frombuffer(row.unit, np.float32).astype(float)
        aside = rng.standard_normal(len(x))
        aside -= (aside @ x) * x
        if len(x) > 1:
            x = cosine * x + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)
        rows.append((first + i, row.part, x.astype(np.float32).tobytes(), row.id))
    return vectors.sparkSession.createDataFrame(rows, "id long, part string, unit binary, of long")


def _found_twins(twins: DataFrame, families: DataFrame) -> float:
    """The share of planted vectors in one family with their original; 1 if none were planted."""
    ends = twins.select(F.col("id").alias("twin"), F.explode(F.array("id", "of")).alias("id"))
    pairs = families.join(F.broadcast(ends), "id").groupBy("twin").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("component").alias("families"))
    planted = twins.count()
    return pairs.where("n = 2 AND families = 1").count() / planted if planted else 1.0


def audited_recall(vectors: DataFrame, families: DataFrame, threshold: float, sample: int = AUDITED) -> float:
    """The share of all links of up to `sample` vectors that lie inside a family.

    The sample is compared with all vectors.
    """
    placed = (vectors.select("id", "part", "unit").join(families, "id", "left")
              .select("id", "part", "unit", F.coalesce("component", "id").alias("family")))
    picked = vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)
    picked = placed.join(F.broadcast(picked), "id").collect()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[str, list] = {}
        for row in picked:
            by_part.setdefault(row.part, []).append(row)
        due = have = 0
        for batch in batches:
            parts, families = np.array(batch["part"].to_pylist(), object), batch["family"].to_numpy()
            for part, rows in by_part.items():
                at = np.flatnonzero(parts == part)
                if len(at):
                    x = np.stack([np.frombuffer(batch["unit"][int(i)].as_py(), np.float32) for i in at])
                    near = np.stack([np.frombuffer(r.unit, np.float32) for r in rows]) @ x.T >= threshold
                    near &= np.array([r.id for r in rows])[:, None] != batch["id"].to_numpy()[at]
                    due += int(near.sum())
                    have += int((near & (np.array([r.family for r in rows])[:, None] == families[at])).sum())
        yield pa.RecordBatch.from_pydict({"due": pa.array([due], pa.int64()), "have": pa.array([have], pa.int64())})

    sums = placed.mapInArrow(counted, "due long, have long").agg(F.sum("due").alias("due"), F.sum("have").alias("have")).first()
    return sums.have / sums.due if sums.due else 1.0


def _counted_links(grouped: DataFrame, threshold: float) -> DataFrame:
    """Per vector and pair of blocks of a group: its links there, copies included, and the least id they lead to."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped_rows(batches, 3):
            ids, blocks = np.array([g[4] for g in group]), np.array([g[3] for g in group])
            copies = np.array([g[6] for g in group])
            x = np.stack([np.frombuffer(g[5], np.float64) for g in group])
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            found = x @ x.T >= threshold
            np.fill_diagonal(found, False)
            if group[0][1] != group[0][2]:
                found &= blocks[:, None] != blocks  # links inside a block are counted with the block itself
            root = ids
            while True:
                least = np.minimum(root, np.where(found, root, np.iinfo(np.int64).max).min(axis=1))
                if (least == root).all():
                    break
                root = least
            degree = found @ copies
            some = degree > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(degree[some]), pa.array(root[some])], ["id", "links", "root"])

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    key = ["family", "low", "high"]
    return (grouped.select("*", other.alias("other"))
            .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "exact", "copies")
            .repartition(*key).sortWithinPartitions(*key).mapInArrow(compared, "id long, links long, root long"))


def near_vectors(vectors: DataFrame, work: str, threshold: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least `threshold`.

    `vectors` has id (unique), label and vector. Returns, for every row, id, n_links (the other
    vectors linked directly) and component_id (the least id reachable by links, its own
    included). Vectors that are NULL or zero or hold NULL or non-finite components link with
    nothing, nor do those without a label. No link below the threshold is reported; the search
    is approximate, goes on until `recall` is met in both audits, and fails with an error if the
    rounds are used up before. Intermediate tables go to `work`, a new folder on shared storage.
    """
    part = F.concat_ws("/", F.col("label").cast("string"), F.size("vector"))
    labelled = vectors.where("label IS NOT NULL").select(F.col("id").cast("long"), part.alias("part"), "vector")
    packed = stored(packed_vectors(labelled).withColumn("digest", F.sha2("exact", 256)), f"{work}/vectors")
    equal = stored(packed.groupBy("part", "digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), f"{work}/equal")
    firsts = equal.select(F.col("first").alias("id"), "copies")
    distinct = stored(packed.join(firsts, "id").select("id", "part", "unit"), f"{work}/distinct")
    twins = stored(_planted_twins(distinct, threshold), f"{work}/twins")
    searched = distinct.unionByName(twins.drop("of"))

    k, found = NEIGHBOURS, 0.0
    graph = first_graph(searched, k, work)
    for i in range(1, MOST_ROUNDS + 1):
        graph = refine_graph(searched, graph, k, f"{work}/round-{i}")
        if i >= LEAST_ROUNDS:
            families = _families(searched, graph, k, threshold - SLACK, f"{work}/round-{i}-links")
            found = min(_found_twins(twins, families), audited_recall(searched, families, threshold))
            if found >= recall:
                break
            k = min(2 * k, MOST_NEIGHBOURS)
            graph = widen_graph(searched, graph, k, f"{work}/round-{i}-wider", seed=i)
    else:
        raise RuntimeError(f"found {found:.3f} of the audited links after {MOST_ROUNDS} rounds, less than {recall}")

    families = families.join(firsts, "id")  # without the planted vectors
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    grouped = (families.join(sizes, "component").join(packed.select("id", "exact"), "id")
               .select("id", F.col("component").alias("family"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "blocks",
                       "exact", "copies"))
    links = stored(_counted_links(grouped, threshold), f"{work}/links")
    components = connected_components(links.select("id", "root"), f"{work}/components")
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id").withColumnRenamed("id", "first")
    known = (packed.select("id", "part", "digest").join(equal.join(linked, "first", "left"), ["part", "digest"])
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")))
    return (vectors.select(F.col("id").cast("long")).join(known, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
