"""Rendezvous sharding: every record once, slots without gaps, and few moves when shards change."""

import uuid

import pytest
from pyspark.sql import functions as F

from headline_analytics.llm.sharding import read_shards, shard_of, write_shards


@pytest.fixture
def path(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def test_every_record_has_one_slot_whatever_its_columns(spark, path):
    # Copies of one key, NULL keys and columns named like the writer's own.
    rows = [(i if i % 3 else 7, f"text {i}", i, None) for i in range(3000)] + [(None, None, 1, "x"), (None, "", 2, "y")]
    records = spark.createDataFrame(rows, "key long, text string, shard int, slot string").repartition(5)
    write_shards(records, "key", [1.0] * 4, path)
    got = read_shards(spark, path).collect()
    assert sorted(map(repr, (tuple(r.record) for r in got))) == sorted(map(repr, rows))
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert len({r.shard for r in got if r.record.key == 7}) == 1


def test_a_new_shard_takes_records_only_into_itself(spark):
    shards = spark.range(20_000).select(shard_of(F.col("id"), [1.0] * 8).alias("before"), shard_of(F.col("id"), [1.0] * 9).alias("after"))
    rows = shards.collect()
    moved = [r for r in rows if r.before != r.after]
    assert {r.after for r in moved} == {8} and abs(len(moved) - 20_000 / 9) < 250


def test_shards_get_their_weight(spark):
    counts = dict(map(tuple, spark.range(40_000).groupBy(shard_of(F.col("id"), [1.0, 3.0, 4.0])).count().collect()))
    assert all(abs(counts[i] / 40_000 - w / 8) < 0.015 for i, w in enumerate([1, 3, 4]))
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [1.0, 0.0])


def test_an_empty_table_gives_empty_shards(spark, path):
    write_shards(spark.createDataFrame([], "key long, text string"), "key", [1.0, 1.0], path)
    assert read_shards(spark, path).count() == 0
