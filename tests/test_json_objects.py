"""What counts as a JSON object, and streams over several micro-batches."""

import pytest
from pyspark.sql import functions as F

from headline_analytics.functions.messages import is_json_object
from headline_analytics.plans import topic
from headline_analytics.sources.providers import normalize_articles, parse_responses
from headline_analytics.streaming import jobs
from headline_analytics.streaming.sinks import read_changelog, run_to_end
from tests.support import table_dir

# Texts made up for the test.
OBJECTS = ['{"title": "x"}', ' {"a": [1, {"b": null}]}\n', "{}", '{"title": "x", "title": "y"}']
OTHERS = ["{'title': 'x'}", '{"title": "x"} trailing', '{"title":"A"}{"title":"B"}', '{"a":1},{"b":2}',
          '{"a":1}]', '{"a":1}],[{"b":1}', '{"title": NaN}', '{"a":', "[]", "[{}]", "null", "1", "", None]


def test_only_one_strict_object_counts(spark):
    rows = spark.createDataFrame([(t,) for t in OBJECTS + OTHERS], "t string")
    assert {r.t for r in rows.where(is_json_object(F.col("t"))).collect()} == set(OBJECTS)


def test_a_mistyped_field_leaves_its_neighbours(spark):
    body = '{"articles": [{"title": "a", "source": "BBC"}, {"title": "b", "source": {"name": "n"}}]}'
    row = parse_responses(spark.createDataFrame([(1, body)], "response_id long, body string")).first()
    assert row.parsed and [a.title for a in row.doc.articles] == ["a", "b"]
    assert row.doc.articles[0].source is None and row.doc.articles[1].source.name == "n"


def test_a_repeated_key_keeps_the_response(spark):
    body = '{"status": "ok", "status": "ok", "articles": [{"title": "a", "title": "b"}, {"title": "c"}]}'
    responses = spark.createDataFrame([(1, "newsapi", None, body)], "response_id long, provider string, fetched_at timestamp, body string")
    assert [r.title for r in normalize_articles(responses).orderBy("pos").collect()] == ["b", "c"]


@pytest.fixture(scope="module")
def topic_in_four_files(spark, scratch):
    path = f"{scratch}/topic-in-four"
    spark.read.parquet(f"{table_dir('sf0.01')}/topic_records.parquet").repartition(4).write.parquet(path)
    return path


def test_streams_keep_every_record_over_several_micro_batches(spark, scratch, topic_in_four_files):
    records = spark.read.parquet(topic_in_four_files)
    stream = lambda: (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(topic_in_four_files))
    run_to_end(jobs.message_volume(stream(), f"{scratch}/volume", f"{scratch}/volume-checkpoint"))
    counted = read_changelog(spark, f"{scratch}/volume", ["window_start", "msg_key"]).agg(F.sum("n_records")).first()[0]
    assert counted == records.select("topic", "partition", "offset").distinct().count()

    run_to_end(jobs.quarantine_topic(stream(), f"{scratch}/rejects", f"{scratch}/rejects-checkpoint"))
    assert spark.read.parquet(f"{scratch}/rejects").count() == topic.quarantine_bad_messages(spark, table_dir("sf0.01")).count()
