"""Token ids of a collection as compressed byte planes with a chunk index.

Layout below one folder, both written by Spark so that they are committed whole and may lie
on any store:

- `chunks`: one row per chunk. A chunk holds the ids of whole documents and ends with the
  first document that fills it. Its ids are cut into blocks of fixed size; each block is
  transposed into four byte planes, each compressed on its own with zstandard. The high
  planes of small ids are nearly constant and take almost no room.
- `index`: one row per chunk without the planes: shard, chunk, the position of its first id
  in the whole collection, its size and its range of documents.

Documents lie in ascending order of their id; ids of documents repeat as often as their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headline_analytics.llm.encoding import encoder

CHUNK_IDS = 1 << 19
BLOCK_IDS = 1 << 16
CHUNK_SCHEMA = ("shard int, chunk int, shard_start long, n_ids long, doc_ids array<long>, "
                "doc_lengths array<int>, planes array<binary>")
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Four compressed byte planes for every block of `block_ids` little-endian 32-bit ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    quads = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [compress(np.ascontiguousarray(quads[at:at + block_ids, plane]))
            for at in range(0, len(quads), block_ids) for plane in range(4)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that `to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), 4):
        block = [np.frombuffer(expand(p), np.uint8) for p in planes[at:at + 4]]
        blocks.append(np.stack(block, axis=1).tobytes())
    return b"".join(blocks)


def write_token_planes(docs: DataFrame, tokenizer_json: str, end_id: int, path: str,
                       chunk_ids: int = CHUNK_IDS, block_ids: int = BLOCK_IDS) -> None:
    """Encode `text` of every document, append `end_id`, and write the ids below `path`.

    A NULL text counts as empty, so its document holds the end id alone. Rows with a NULL
    doc_id come first. An empty table writes empty tables. Other columns are ignored.
    """
    end = np.uint32(end_id).tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = encoder(tokenizer_json), TaskContext.get().partitionId()
        chunk = start = size = 0
        doc_ids, texts = [], []

        def row() -> pa.RecordBatch:
            lengths = [len(t) // 4 for t in texts]
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                "shard_start": pa.array([start], pa.int64()), "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_lengths": pa.array([lengths], pa.list_(pa.int32())),
                "planes": pa.array([to_planes(b"".join(texts), block_ids)], pa.list_(pa.binary()))})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = coder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= chunk_ids:
                    yield row()
                    chunk, start, size, doc_ids, texts = chunk + 1, start + size, 0, [], []
        if texts:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(chunks, CHUNK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(f"{path}/chunks"))

    written = docs.sparkSession.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    shards = written.groupBy("shard").agg(F.sum("n_ids").alias("ids_in_shard"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    shards = shards.select("shard", F.coalesce(F.sum("ids_in_shard").over(before), F.lit(0)).alias("before"))
    (written.join(shards, "shard")
     .select("shard", "chunk", (F.col("before") + F.col("shard_start")).alias("start"), "n_ids",
             F.size("doc_ids").alias("n_docs"), F.array_min("doc_ids").alias("first_doc_id"),
             F.array_max("doc_ids").alias("last_doc_id"))
     .write.parquet(f"{path}/index"))


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and its ids.

    `ids` holds little-endian unsigned 32-bit integers, the end id last.
    """
    index = spark.read.parquet(f"{path}/index").where("chunk = 0").select("shard", "start")
    shard_starts = {r.shard: r.start for r in index.collect()}  # one number per written file

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in ("shard", "shard_start", "doc_ids", "doc_lengths", "planes")}
                ids, ends = from_planes(row["planes"]), np.cumsum(row["doc_lengths"], dtype=np.int64)
                starts = ends - np.asarray(row["doc_lengths"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["shard_start"] + shard_starts[row["shard"]], pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())})

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    return chunks.select("shard", "shard_start", "doc_ids", "doc_lengths", "planes").mapInArrow(documents, DOCUMENT_SCHEMA)
