"""From raw documents to training sequences.

Five stages, each written as Parquet and read again by the next: toxic documents go, of each
group of near duplicates one document stays, personal data is masked, sources are interleaved
at their target weights, and the documents are packed into sequences of 2,048 tokens in the
order of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.membership import parted
from headline_analytics.llm.mixing import mix_sources
from headline_analytics.llm.near_duplicates import near_duplicates
from headline_analytics.llm.packing import pack_documents
from headline_analytics.llm.personal_data import mask_personal_data
from headline_analytics.llm.queries import tokenizer_file
from headline_analytics.llm.stages import stored
from headline_analytics.llm.toxicity import learn_model, score_toxicity, training_sample
from headline_analytics.tables import new_run_dir, read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below `TOXIC_FROM` with a model learned from the labelled documents."""
    sources = read_table(spark, folder, "documents")
    model = learn_model(training_sample(sources, read_table(spark, folder, "labels")))
    scored = score_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each near-duplicate class, and all others as they are."""
    work = new_run_dir(spark, "near-duplicates")
    copies = stored(near_duplicates(docs, work).where("class_id <> doc_id").select("doc_id"), f"{work}/copies")
    possible, others = parted(docs, "doc_id", copies)  # so that only texts that may go are shuffled
    return others.union(possible.join(copies, "doc_id", "left_anti").select(*docs.columns))


def mask_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by the name of its kind."""
    return mask_personal_data(docs).select(*docs.columns)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores added until no column is called so."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def place_in_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents and, as their last column, their place in the mix."""
    names = free_name(docs, "mix_block"), free_name(docs, "mix_slot")
    return mix_sources(docs, names=names).drop(names[0])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids; sequences follow the mix by their sequence_id.

    Files are not read in the order in which they were written, so the documents are sorted here.
    """
    slot = docs.columns[-1]
    ordered = docs.select("doc_id", "text", slot).repartitionByRange(slot).sortWithinPartitions(slot, F.xxhash64("doc_id"))
    return pack_documents(ordered, tokenizer_file(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_documents),
    ("mixing", place_in_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the packed sequences."""
    work = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{work}/{name}")
    return docs
