"""Near-duplicate documents by a chosen-path join on their word n-grams.

Two documents are linked if the Jaccard similarity of their sets of five-word runs is at least
0.8. Candidates come from chosen paths (Christiani and Pagh): a set is embedded as the minima
of many hashes, its tokens; a path starts at a run's root and at each step follows the few
tokens that a hash of path and token picks, so that similar sets share paths and others part.
Sets at the end of one path form a bucket. Each run finds a similar pair with a known
chance, and runs are repeated until less than one pair in ten million is missed.

Documents with equal sets count as one. All members of a bucket are compared by a sketch of
their sets, and those that agree are joined to groups. Each group is compared by brute force on
the full sets. Both comparisons go in blocks, so that no task holds a large bucket or group, and
links are counted without ever being listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.components import connected_components
from headline_analytics.llm.hashing import BASES, RunHasher, mixed, split_words, word_hashes
from headline_analytics.llm.membership import parted
from headline_analytics.llm.stages import stored

WORDS = 5
TOKENS = 64
DEPTH = 3
BLOCK = 256  # full sets
SKETCH_BLOCK = 2048
ROWS_OUT = 10_000
SIGNED_SCHEMA = "doc_id long, set_a long, set_b long, sketch binary, buckets array<long>"
MULTIPLIERS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
PLACES = mixed(np.arange(1000, 1000 + TOKENS, dtype=np.uint64))


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word runs of a text; of all its words if it has fewer."""
    hashes = word_hashes(split_words(text))
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    starts = np.arange(len(hashes) - length + 1)
    return np.unique(RunHasher(hashes, BASES[0]).runs(starts, starts + length))


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with the given probability."""
    agreeing = np.arange(TOKENS + 1)  # tokens that the pair has in common: a binomial number
    chance = np.array([math.comb(TOKENS, int(n)) * similarity**n * (1 - similarity)**(TOKENS - n) for n in agreeing])
    missed = np.zeros(TOKENS + 1)
    for _ in range(depth):  # each common token is followed with chance 1 / (similarity * TOKENS)
        missed = (1 - (1 - missed) / (similarity * TOKENS))**agreeing
    if chance[0] > 1 - recall:  # nothing in common, so that no run helps
        raise ValueError(f"{TOKENS} tokens cannot find pairs of similarity {similarity} with probability {recall}")
    runs = 1
    while chance @ missed**runs > 1 - recall:
        runs += 1
    return runs


def chosen_paths(tokens: np.ndarray, similarity: float, runs: int, depth: int = DEPTH) -> np.ndarray:
    """The ends of all paths that a set of tokens follows."""
    limit = np.uint64(int(2**64 / (similarity * len(tokens))))
    nodes = mixed(np.arange(1, runs + 1, dtype=np.uint64))
    for _ in range(depth):
        at, token = np.nonzero(mixed(nodes[:, None] ^ tokens) < limit)
        nodes = mixed(nodes[at] * np.uint64(3) + tokens[token])
    return np.unique(nodes)


def _signed(docs: DataFrame, similarity: float, runs: int) -> DataFrame:
    """Per document with words: a hash of its set, its tokens and the buckets it falls in."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                grams = ngram_set(text.as_py())
                if doc_id is None or not len(grams):
                    continue
                least = np.full(TOKENS, np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 4096):
                    least = np.minimum(least, (MULTIPLIERS[:, None] * grams[at:at + 4096]).min(axis=1))
                tokens = mixed(least ^ PLACES)
                keys = [int(np.add.reduce(mixed(grams ^ np.uint64(b)))) for b in BASES]
                out.append((doc_id, *np.array(keys, np.uint64).view(np.int64), (tokens >> np.uint64(56)).astype(np.uint8).tobytes(),
                            chosen_paths(tokens, similarity, runs).view(np.int64)))
            c = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(c[0], pa.int64()), "set_a": pa.array(c[1], pa.int64()), "set_b": pa.array(c[2], pa.int64()),
                "sketch": pa.array(c[3], pa.binary()), "buckets": pa.array(c[4], pa.list_(pa.int64()))})
    return docs.mapInArrow(rows, SIGNED_SCHEMA)


def _paired_blocks(rows: DataFrame) -> DataFrame:
    """The rows of each family once for every pair of blocks that their block is in."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.select("family", "block", "doc_id", "content", other.alias("other"))
            .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "doc_id", "content"))


def _compared(rows: DataFrame, compare: Callable[[list[tuple]], list[tuple]], names: list[str]) -> DataFrame:
    """What `compare` finds among the rows of each pair of blocks, as columns of whole numbers."""
    key = ["family", "low", "high"]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in (*key, "block", "doc_id", "content"))):
                if held and held[0][:3] != row[:3]:
                    out += compare(held)
                    held = []
                    if len(out) >= ROWS_OUT:
                        yield batch_of(out)
                        out = []
                held.append(row)
        yield batch_of(out + (compare(held) if held else []))

    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(found, ", ".join(f"{n} long" for n in names))


def tied(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows that agree in at least the given share of tokens, enough to tie together all that do."""
    pairs, left = [], np.arange(len(sketches))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            agrees = (sketches[left] == sketches[at]).mean(axis=1) >= least
            pairs += [(int(at), int(n)) for n in left[agrees]]
            reached += left[agrees].tolist()
            left = left[~agrees]
    return pairs


def _alike(signed: DataFrame, firsts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that tie together all documents of a bucket whose sketches agree."""
    def compare(group: list[tuple]) -> list[tuple]:
        sketches = np.frombuffer(b"".join(g[5] for g in group), np.uint8).reshape(-1, TOKENS)
        return [(group[a][4], group[b][4]) for a, b in tied(sketches, least)]

    bucket = Window.partitionBy("bucket")
    members = firsts.select(F.explode("buckets").alias("bucket"), "doc_id").select(
        "doc_id", F.count(F.lit(1)).over(bucket).alias("size"), F.bit_xor(F.xxhash64("doc_id")).over(bucket).alias("family"))
    # Similar documents meet in many buckets; those with the same members count as one.
    members = members.where("size > 1").distinct().withColumn("blocks", F.ceil(F.col("size") / SKETCH_BLOCK).cast("int"))
    rows = (members.join(signed.select("doc_id", F.col("sketch").alias("content")), "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")))
    return _compared(_paired_blocks(rows), compare, ["a", "b"])


def _sets(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The full sets of grouped documents, once for every pair of blocks their block is in."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([ngram_set(t.as_py()).tobytes() for t in batch["text"]], pa.binary())
            yield batch.drop_columns(["text"]).append_column("content", sets)
    schema = "doc_id long, family long, block int, blocks int, content binary"
    grouped, _ = parted(docs, "doc_id", places)  # so that the texts of all other documents stay where they are
    sets = grouped.join(places, "doc_id").select("doc_id", "family", "block", "blocks", "text").mapInArrow(rows, schema)
    return _paired_blocks(sets)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets have at least the given Jaccard similarity, as a matrix without its diagonal."""
    sizes = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), count[column] > 1
    row, column = row[shared], np.cumsum(count > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
        held[row[a:b], column[a:b] - at] = 1
        common += held @ held.T
    found = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(found, False)
    return found


def _links(sets: DataFrame, threshold: float) -> DataFrame:
    """Per document and pair of blocks: how many links it has there, and the least document they lead to."""
    def compare(group: list[tuple]) -> list[tuple]:
        ids, blocks = np.array([g[4] for g in group]), np.array([g[3] for g in group])
        found = similar([np.frombuffer(g[5], np.uint64) for g in group], threshold)
        if group[0][1] != group[0][2]:
            found &= blocks[:, None] != blocks  # pairs inside a block are counted once, with the block itself
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(found, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        degree = found.sum(axis=1)
        return [(int(i), int(n), int(r)) for i, n, r in zip(ids, degree, root) if n]

    return _compared(sets, compare, ["doc_id", "links", "root"])


def near_duplicates(docs: DataFrame, work: str, similarity: float = 0.8, recall: float = 1 - 1e-7) -> DataFrame:
    """The class of every document: doc_id, class_id, n_links and n_copies.

    Reads doc_id (the unique key) and text. `class_id` is the least doc_id that links lead to,
    the document itself included; `n_links` counts the other texts linked directly, where texts
    with equal sets of word runs count once; `n_copies` counts the documents with the same set.
    A document with fewer than five words is the set of all its words in a row. NULL and empty
    texts link with nothing. Every link reported is exact; a pair at the threshold is found
    with at least the probability `recall`, more similar ones are found more surely.
    Intermediate tables go to `work`, a new folder on shared storage.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signed(docs, similarity, runs_needed(similarity, recall)), f"{work}/signed")
    texts = stored(signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("n_copies")),
                   f"{work}/texts")
    firsts = signed.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")

    families = connected_components(_alike(signed, firsts, similarity - 0.3), f"{work}/families")

    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    places = stored(families.join(sizes, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("family"),
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "blocks"), f"{work}/places")
    links = stored(_links(_sets(docs, places), similarity), f"{work}/links")
    classes = connected_components(links.select("doc_id", "root"), f"{work}/classes")
    linked = (links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
              .join(classes.withColumnRenamed("id", "doc_id"), "doc_id").withColumnRenamed("doc_id", "text_id"))
    known = (signed.select("doc_id", "set_a", "set_b").join(texts, ["set_a", "set_b"]).join(linked, "text_id", "left")
             .select(F.col("doc_id").alias("known_id"), F.coalesce("component", "text_id").alias("class_id"), "n_links", "n_copies"))
    return (docs.select("doc_id").join(known, F.col("doc_id") == F.col("known_id"), "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))
