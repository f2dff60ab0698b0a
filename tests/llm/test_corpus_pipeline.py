"""The stages of the corpus pipeline, one after the other."""

import random
import uuid

from corpus_pipeline import STAGES, run
from headline_analytics.llm.mixing import mix_sources
from headline_analytics.llm.stages import stored


def test_sequences_follow_the_mix_over_files_of_unequal_size(spark, scratch):
    rng = random.Random(4)
    # Made-up texts; one source has far longer ones.
    rows = [(i, " ".join("w%d" % rng.randrange(900) for _ in range(3000 if i % 4 else 200)), "long" if i % 4 else "short") for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    slots = {r.doc_id: r.mix_slot for r in mix_sources(docs).collect()}
    stages = dict(STAGES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(stages["mixing"](spark, docs, ""), f"{scratch}/{uuid.uuid4().hex}")
        assert len(mixed.inputFiles()) > 1
        pieces = stages["packing"](spark, mixed, "").select("sequence_id", "offset", "doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = [slots[p.doc_id] for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert len(set(slots.values())) > 20 and order == sorted(order)


def test_all_stages_leave_other_columns_alone(spark, scratch):
    rng = random.Random(6)
    names = ["density", "toxicity", "merged", "pii_spans", "mix_block", "mix_slot", "row", "text_id"]
    texts = [" ".join("w%d" % rng.randrange(900) for _ in range(60)) for _ in range(40)]
    # Made-up texts: a near copy, an insult, an address, an empty and a missing one.
    texts += [texts[0] + " more", texts[1] + " you idiot moron idiot", "write to someone@mail.example now", "", None]
    rows = [(i, t, "en", "s%d" % (i % 3), len(t or ""), *["kept"] * len(names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    folder = f"{scratch}/{uuid.uuid4().hex}"
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        kept = stored(stage(spark, kept, folder), f"{folder}/{name}")
        assert kept.columns[:len(docs.columns)] == docs.columns
        assert kept.where(" OR ".join(f"{n} <> 'kept'" for n in names)).isEmpty()
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(45)) - set(left) == {40, 41} and left[42] == "write to [EMAIL] now" and left[44] is None
    assert {r.doc_id for r in run(spark, folder).collect()} == set(left)
