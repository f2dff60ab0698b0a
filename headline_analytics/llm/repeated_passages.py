"""Removing long passages that an earlier document already holds.

The windows of `WINDOW` consecutive words are the edges of a de Bruijn graph. Most lie on paths
that never branch, so the graph is compacted before anything is compared: the anchor of a
window is the least hash among its short word runs, and neighbouring windows with one anchor
form a path, kept as one row of a few hashes. Equal windows have equal anchors.

1. Anchors that occur in one document only cannot repeat; their paths are left out.
2. Paths with equal content repeat as a whole. Spark joins find the first document of each.
3. Where paths with one anchor differ, the graph branches. Only there, and only in the first
   document of each path, single windows are compared.
4. The places found are put back on the documents, and the words they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.hashing import BASES, RunHasher, sliding_min, split_words, word_hashes
from headline_analytics.llm.stages import stored

WINDOW = 50
ANCHOR = 12
PATH_SCHEMA = "doc_id long, start int, windows int, anchor long, content_a long, content_b long"
WINDOW_SCHEMA = "doc_id long, start int, content_a long, content_b long"


def _batch(schema: list[tuple[str, pa.DataType]], columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    arrays = [np.concatenate(c) if c else np.empty(0, np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64) if a.dtype == np.uint64 else a, t)
                                       for a, (_, t) in zip(arrays, schema)], [n for n, _ in schema])


def _paths(docs: DataFrame) -> DataFrame:
    """Runs of windows with one anchor: where they start, how many, and a 128-bit hash of their words."""
    schema = [("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
              ("anchor", pa.int64()), ("content_a", pa.int64()), ("content_b", pa.int64())]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in schema]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = split_words(text.as_py())
                if len(words) < WINDOW:
                    continue
                hashes = word_hashes(words)
                a, b = (RunHasher(hashes, base) for base in BASES)
                at = np.arange(len(words) - ANCHOR + 1)
                anchors = sliding_min(a.runs(at, at + ANCHOR), WINDOW - ANCHOR + 1)
                starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
                stops = np.append(starts[1:], len(anchors))
                ends = stops + WINDOW - 1
                for column, values in zip(columns, (np.full(len(starts), doc_id), starts, stops - starts, anchors[starts],
                                                    a.runs(starts, ends), b.runs(starts, ends))):
                    column.append(values)
            yield _batch(schema, columns)

    return docs.mapInArrow(found, PATH_SCHEMA)


def _windows(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """Every single window of the given paths with a hash of its words."""
    schema = [("doc_id", pa.int64()), ("start", pa.int32()), ("content_a", pa.int64()), ("content_b", pa.int64())]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in schema]
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["paths"].to_pylist()):
                hashes = word_hashes(split_words(text.as_py()))
                at = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in own])
                at = at[at + WINDOW <= len(hashes)]
                values = [RunHasher(hashes, base).runs(at, at + WINDOW) for base in BASES]
                for column, value in zip(columns, (np.full(len(at), doc_id), at, *values)):
                    column.append(value)
            yield _batch(schema, columns)

    by_document = paths.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("paths"))
    return docs.join(by_document, "doc_id").select("doc_id", "text", "paths").mapInArrow(found, WINDOW_SCHEMA)


def _without(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Documents without the words that `repeats` (doc_id, start, stop) cover."""
    schema = "doc_id long, n_words long, n_removed long, kept_text string"

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["repeats"]):
                words = split_words(text.as_py())
                n_words, at, parts = len(words), 0, []
                for r in sorted((r["start"], r["stop"]) for r in own.as_py() or ()):
                    if r[0] > at:
                        parts += words[at:r[0]]
                    at = max(at, r[1])
                parts = parts + words[at:] if at else words
                rows.append((doc_id, n_words, n_words - len(parts), b" ".join(parts).decode("utf-8", "surrogatepass")))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "n_words", "n_removed"), (pa.array(c, pa.int64()) for c in columns)))
                                             | {"kept_text": pa.array(columns[3], pa.string())})

    by_document = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    return docs.join(by_document, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(kept, schema)


def remove_repeated_passages(docs: DataFrame, work: str) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller doc_id.

    Reads doc_id (the unique key) and text; returns doc_id, n_words, n_removed and kept_text, the
    remaining words joined by one space. Words lie between ASCII white space and are compared as
    they are. Windows are judged on the input, so a passage stays in its first document only.
    NULL, empty and short texts lose nothing, nor do passages repeated inside one document.
    Intermediate tables go to `work`, a new folder on shared storage.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    paths = _paths(docs)
    repeated = (paths.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("anchor"))
    paths = stored(paths.join(stored(repeated, f"{work}/anchors"), "anchor", "left_semi"), f"{work}/paths")

    content = ["anchor", "content_a", "content_b"]
    firsts = stored(paths.groupBy(*content).agg(F.min("doc_id").alias("first")), f"{work}/contents")
    stop = F.col("start") + F.col("windows") + WINDOW - 1
    placed = paths.join(firsts, content)
    whole = placed.where("doc_id > first").select("doc_id", "start", stop.alias("stop"))

    branching = firsts.groupBy("anchor").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    unsure = placed.where("doc_id = first").join(branching, "anchor", "left_semi").select("doc_id", "start", "windows")
    windows = stored(_windows(docs, unsure), f"{work}/windows")
    window = ["content_a", "content_b"]
    earliest = (windows.groupBy(*window).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").drop("last"))
    single = (windows.join(stored(earliest, f"{work}/shared_windows"), window).where("doc_id > first")
              .select("doc_id", "start", (F.col("start") + WINDOW).alias("stop")))
    return _without(docs, whole.unionByName(single))
