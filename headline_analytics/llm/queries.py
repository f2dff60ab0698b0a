"""The operators applied to stored tables: each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.dialogues import rotate_perspectives
from headline_analytics.llm.mixing import mix_sources
from headline_analytics.llm.near_duplicates import near_duplicates
from headline_analytics.llm.near_vectors import near_vectors
from headline_analytics.llm.packing import pack_documents
from headline_analytics.llm.personal_data import find_personal_data
from headline_analytics.llm.repeated_passages import remove_repeated_passages
from headline_analytics.llm.sharding import read_shards, shard_of, write_shards
from headline_analytics.llm.token_planes import read_token_planes, write_token_planes
from headline_analytics.llm.toxicity import learn_model, score_toxicity, training_sample
from headline_analytics.llm.vector_search import nearest_by_product
from headline_analytics.tables import new_run_dir, read_table

BASE_KINDS = ["email", "ip", "card", "phone"]


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The JSON of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as byte planes, read them back and digest them."""
    path = new_run_dir(spark, "token-planes")
    write_token_planes(read_table(spark, folder, "documents"), tokenizer_file(), 2, path)
    return read_token_planes(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2,048 tokens; ids as their checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of their places and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("pii_spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii_spans")).alias("spans"))


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the view of each participant."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that weighs sources by the root of their size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_block", "mix_slot")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from labels outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_model(training_sample(docs, labels.where(~held_out)))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document holds; kept text as its digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), new_run_dir(spark, "passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many other texts it is linked with."""
    return near_duplicates(read_table(spark, folder, "documents"), new_run_dir(spark, "near-duplicates"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_by_product(rows, "id % 20 = 0", 20, new_run_dir(spark, "vector-search"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings within a label; the first of each is kept."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = near_vectors(rows, new_run_dir(spark, "near-vectors"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Write all documents into shards by their id; where each would go if there were one more shard."""
    path = new_run_dir(spark, "shards")
    write_shards(read_table(spark, folder, "documents"), "doc_id", [1.0] * shards, path)
    doc_id, text = F.col("record.doc_id"), F.coalesce("record.text", F.lit(""))
    return read_shards(spark, path).select(
        doc_id.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(doc_id, [1.0] * (shards + 1)).alias("grown_shard"))
