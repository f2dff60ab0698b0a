"""Streams: restarts add no repeats, and each stream's result equals its batch twin."""

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from headline_analytics.functions.text import title_key
from headline_analytics.plans import streams, topic
from headline_analytics.sources.message_files import read_message_files
from headline_analytics.sources.messages import KAFKA_SCHEMA
from headline_analytics.streaming import jobs
from headline_analytics.streaming.sinks import read_changelog, run_to_end
from tests.support import table_dir


def _records(spark, rows, start_offset):
    """Kafka-shaped rows carrying made-up article messages."""
    base = dt.datetime(2025, 1, 6)
    data = [(b"Outlet", None if t is None else json.dumps({"title": t}).encode(), "news-headlines", 0,
             start_offset + i, base + dt.timedelta(minutes=start_offset + i), 0) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, KAFKA_SCHEMA)


def test_title_dedup_survives_restart(spark, scratch):
    run = os.path.join(scratch, f"dedup-{uuid.uuid4().hex[:8]}")
    src = f"{run}/src"
    batch0 = [" Mill closes\t", "Mill closes", "mill closes", "Mill  closes", " \t\n", None]
    batch1 = ["\u00a0Mill closes", "Mill reopens"]
    schema = KAFKA_SCHEMA
    _records(spark, batch0, 0).write.parquet(f"{src}/b0")
    run_to_end(jobs.dedup_topic_titles(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src),
                                       f"{run}/out", f"{run}/ck"))
    _records(spark, batch1, 100).write.parquet(f"{src}/b1")
    run_to_end(jobs.dedup_topic_titles(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src),
                                       f"{run}/out", f"{run}/ck"))
    keys = [r.title_key for r in spark.read.parquet(f"{run}/out").collect()]
    assert sorted(keys) == sorted(["Mill closes", "mill closes", "Mill  closes", "Mill reopens"])


def test_topic_title_stream_equals_batch(spark):
    folder = table_dir("sf0.001")
    streamed = {r.title_key for r in streams.dedup_title_stream(spark, folder).collect()}
    batch = {r.title_key for r in topic.decode_topic_messages(spark, folder)
             .select(title_key("title").alias("title_key")).where("title_key <> ''").collect()}
    assert streamed == batch


def test_window_counts_equal_batch(spark):
    folder = table_dir("sf0.001")
    got = {(r.window_start, r.msg_key): r.n_records for r in streams.windowed_message_volume(spark, folder).collect()}
    recs = spark.read.parquet(f"{folder}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    want = {}
    for r in recs.collect():
        start = dt.datetime.fromtimestamp((int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp()) // 600) * 600,
                                          dt.timezone.utc).replace(tzinfo=None)
        k = (start, None if r.key is None else bytes(r.key).decode("utf-8", "replace"))
        want[k] = want.get(k, 0) + 1
    assert got == want


def test_sentiment_windows_restart_without_double_counting(spark, scratch):
    run = os.path.join(scratch, f"windows-{uuid.uuid4().hex[:8]}")
    src = f"{run}/src"
    schema = "title string, source string, url string, prob array<double>, prediction int, " \
             "published_at string, ingested_at string"
    # made-up prediction log rows; the late one arrives in the second batch
    first = [("a", "s", "u", [0.1, 0.9], 1, "", "2025-01-06T10:15:00"), ("b", "s", "u", None, None, "", "2025-01-06 10:45:00")]
    second = [("c", "s", "u", [0.8, 0.2], 0, "", "2025-01-06T10:59:59Z"), ("d", "s", "u", [0.2, 0.8], 1, "", "")]
    spark.createDataFrame(first, schema).write.parquet(f"{src}/b0")

    def reader():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)

    run_to_end(jobs.sentiment_windows(reader(), f"{run}/counts", f"{run}/ck"))
    spark.createDataFrame(second, schema).write.parquet(f"{src}/b1")
    run_to_end(jobs.sentiment_windows(reader(), f"{run}/counts", f"{run}/ck"))
    run_to_end(jobs.sentiment_windows(reader(), f"{run}/counts", f"{run}/ck"))
    got = {(r.window_start, r.sentiment): r.cnt for r in read_changelog(spark, f"{run}/counts", ["window_start", "sentiment"]).collect()}
    assert got == {(dt.datetime(2025, 1, 6, 10), "Positive"): 1, (dt.datetime(2025, 1, 6, 10), "Negative"): 2}


def test_message_file_stream_reads_declared_schema(spark, scratch):
    run = os.path.join(scratch, f"files-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{run}/in")
    with open(f"{run}/in/articles-p0-000.jsonl", "w") as f:
        f.write('{"title": "Rain ends", "ingestedAt": "2025-01-06T00:00:00.000000"}\n\n{bad\n{"title": 5}\n')
    rows = read_message_files(spark, f"{run}/in").collect()
    assert sorted(((r.title, r.corrupt) for r in rows), key=repr) == \
        sorted([("Rain ends", False), (None, True), ("5", False)], key=repr)
    assert all(r.file_name == "articles-p0-000.jsonl" for r in rows)


def test_running_counts_sum_to_distinct_keys(spark):
    folder = table_dir("sf0.001")
    counts = {r.sentiment: r.cnt for r in streams.stream_running_sentiment_counts(spark, folder).collect()}
    keys = topic.decode_topic_messages(spark, folder).select(title_key("title").alias("k")).where("k <> ''").distinct()
    assert set(counts) <= {"Positive", "Negative"} and sum(counts.values()) == keys.count()


def test_sentiment_windows_equal_batch(spark):
    folder = table_dir("sf0.001")
    got = {(r.window_start, r.sentiment): r.cnt for r in streams.windowed_sentiment_counts(spark, folder).collect()}
    from headline_analytics.functions.times import parse_utc
    from headline_analytics.functions.labels import sentiment_label
    log = spark.read.parquet(f"{folder}/prediction_log.parquet")
    rows = log.select(parse_utc("ingested_at").alias("t"), sentiment_label("prediction").alias("s")).where("t IS NOT NULL")
    want = {}
    for r in rows.collect():
        k = (r.t.replace(minute=0, second=0, microsecond=0), r.s)
        want[k] = want.get(k, 0) + 1
    assert got == want


def test_landed_responses_stream_restart(spark, scratch):
    from headline_analytics.plans import providers
    from headline_analytics.plans.common import sentiment_model

    folder = table_dir("sf0.001")
    responses = spark.read.parquet(f"{folder}/provider_responses.parquet")
    run = os.path.join(scratch, f"landed-{uuid.uuid4().hex[:8]}")
    first, second = responses.where(F.pmod("response_id", F.lit(2)) == 0), responses.where(F.pmod("response_id", F.lit(2)) == 1)
    model = sentiment_model(spark, folder)

    def run_once():
        src = spark.readStream.schema(responses.schema).option("recursiveFileLookup", "true").parquet(f"{run}/src")
        q1, q2 = jobs.score_landed_responses(src, model, f"{run}/out", f"{run}/ck", f"{run}/bad", f"{run}/bad_ck")
        run_to_end(q1)
        run_to_end(q2)

    first.write.parquet(f"{run}/src/b0")
    run_once()
    second.write.parquet(f"{run}/src/b1")
    run_once()
    keys = [r.title_key for r in spark.read.parquet(f"{run}/out").select("title_key").collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r.title_key for r in providers.dedup_titles(spark, folder).collect()}


def test_predictions_table_batch_and_stream_appends(spark, scratch):
    from headline_analytics.model import PREDICTION_COLUMNS
    from headline_analytics.sources.predictions import read_predictions
    from headline_analytics.streaming.sinks import write_predictions

    run = os.path.join(scratch, f"preds-{uuid.uuid4().hex[:8]}")
    schema = "title string, source string, url string, prob array<double>, prediction int, " \
             "published_at timestamp, ingested_at timestamp"
    # made-up scored rows
    rows = [("Rain ends", "Wire", "u1", [0.2, 0.8], 1, None, dt.datetime(2025, 1, 6))]
    write_predictions(spark.createDataFrame(rows, schema), f"{run}/table")
    spark.createDataFrame(rows, schema).write.parquet(f"{run}/src")
    stream = spark.readStream.schema(schema).parquet(f"{run}/src")
    run_to_end(write_predictions(stream, f"{run}/streamed", f"{run}/ck"))
    assert read_predictions(spark, f"{run}/table").columns == PREDICTION_COLUMNS
    assert read_predictions(spark, f"{run}/streamed").count() == 1
    assert read_predictions(spark, f"{run}/streamed", streaming=True).isStreaming


def test_within_watermark_drops_near_repeats_and_passes_late_ones(spark, scratch):
    run = os.path.join(scratch, f"wm-{uuid.uuid4().hex[:8]}")
    base = dt.datetime(2025, 1, 6)

    def land(name, rows):
        # made-up records: (title, hours after base, offset)
        data = [(b"Outlet", json.dumps({"title": t}).encode(), "news-headlines", 0, off,
                 base + dt.timedelta(hours=h), 0) for t, h, off in rows]
        spark.createDataFrame(data, KAFKA_SCHEMA).write.parquet(f"{run}/src/{name}")

    def run_once():
        src = spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/src")
        run_to_end(jobs.dedup_topic_titles_within(src, f"{run}/out", f"{run}/ck", dt.timedelta(days=1)))

    land("b0", [("Mill closes", 0, 0), (" Mill closes", 1, 1)])
    run_once()
    land("b1", [("Rain ends", 72, 2)])
    run_once()
    land("b2", [("Mill closes", 73, 3)])
    run_once()
    got = sorted((r.title_key, r.offset) for r in spark.read.parquet(f"{run}/out").collect())
    assert [k for k, _ in got] == ["Mill closes", "Mill closes", "Rain ends"]
    assert ("Mill closes", 3) in got and ("Rain ends", 2) in got


def test_repeats_are_judged_alike_in_one_and_in_several_batches(spark, scratch):
    # made-up sightings: (title, hours after the start, whether it passes); the last one arrives very late
    sightings = [("Mill closes", 200, True), ("Mill closes", 220, False), ("Mill closes", 243, False),
                 ("Mill closes", 291, True), ("Rain ends", 230, True), ("Mill closes", 1, True)]
    for size in (len(sightings), 2, 1):
        run = os.path.join(scratch, f"apart-{uuid.uuid4().hex[:8]}")
        for start in range(0, len(sightings), size):
            data = [(b"Outlet", json.dumps({"title": t}).encode(), "news-headlines", 0, start + i,
                     dt.datetime(2025, 1, 6) + dt.timedelta(hours=h), 0)
                    for i, (t, h, _) in enumerate(sightings[start:start + size])]
            spark.createDataFrame(data, KAFKA_SCHEMA).coalesce(1).write.parquet(f"{run}/src/b{start}")
            stream = spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/src")
            run_to_end(jobs.dedup_topic_titles_within(stream, f"{run}/out", f"{run}/ck"))
        passed = sorted(r.offset for r in spark.read.parquet(f"{run}/out").collect())
        assert passed == [i for i, (_, _, passes) in enumerate(sightings) if passes]


def test_stream_table_reads_file_or_folder_tables(spark, scratch):
    from headline_analytics.tables import stream_table

    run = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}")
    folder_table = spark.read.parquet(f"{table_dir('sf0.001')}/prediction_log.parquet").repartition(3)
    folder_table.write.parquet(f"{run}/prediction_log.parquet")
    for folder in (table_dir("sf0.001"), run):
        name = f"copy_{uuid.uuid4().hex[:6]}"
        q = stream_table(spark, folder, "prediction_log").writeStream.format("memory").queryName(name) \
            .option("checkpointLocation", f"{run}/ck-{name}").trigger(availableNow=True).start()
        run_to_end(q)
        assert spark.table(name).count() == folder_table.count()


def test_quarantine_stream_equals_batch(spark):
    folder = table_dir("odd")
    streamed = sorted(tuple(r) for r in streams.stream_quarantine_topic(spark, folder).collect())
    batch = sorted(tuple(r) for r in topic.quarantine_bad_messages(spark, folder).collect())
    assert streamed == batch


def test_file_stream_restart_scores_each_key_once(spark, scratch):
    from headline_analytics.model import train_sentiment
    from headline_analytics.sources.corpus import labelled_corpus

    run = os.path.join(scratch, f"filestream-{uuid.uuid4().hex[:8]}")
    os.makedirs(f"{run}/in")
    model = train_sentiment(labelled_corpus(spark.read.parquet(f"{table_dir('sf0.001')}/labelled_headlines.parquet")))

    def land(name, titles):
        # made-up message lines, one file per call
        with open(f"{run}/in/{name}", "w") as f:
            for t in titles:
                f.write((json.dumps({"title": t, "ingestedAt": "2025-01-06T00:00:00.000000"}) if t != "" else "") + "\n")

    def run_once():
        lines = read_message_files(spark, f"{run}/in", streaming=True)
        run_to_end(jobs.score_message_files(lines, model, f"{run}/out", f"{run}/ck"))

    land("articles-p0-000.jsonl", [" Mill closes", "", "Rain ends"])
    run_once()
    land("articles-p0-001.jsonl", ["Mill closes\t", "Storm hits"])
    run_once()
    run_once()
    out = spark.read.parquet(f"{run}/out").collect()
    assert sorted(r.title_key for r in out) == ["Mill closes", "Rain ends", "Storm hits"]
    assert all(len(r.prob) == 2 and r.prediction in (0, 1) for r in out)


def test_running_counts_restart_without_double_counting(spark, scratch):
    from headline_analytics.model import train_sentiment
    from headline_analytics.sources.corpus import labelled_corpus

    run = os.path.join(scratch, f"running-{uuid.uuid4().hex[:8]}")
    model = train_sentiment(labelled_corpus(spark.read.parquet(f"{table_dir('sf0.001')}/labelled_headlines.parquet")))
    _records(spark, ["Mill closes", " Mill closes", "Rain ends", None], 0).write.parquet(f"{run}/src/b0")

    def run_once():
        src = spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/src")
        run_to_end(jobs.running_sentiment(src, model, f"{run}/counts", f"{run}/ck"))

    run_once()
    _records(spark, ["Rain ends", "Storm hits"], 100).write.parquet(f"{run}/src/b1")
    run_once()
    run_once()
    counts = {r.sentiment: r.cnt for r in read_changelog(spark, f"{run}/counts", ["sentiment"]).collect()}
    assert sum(counts.values()) == 3


def test_message_volume_restart_counts_each_record_once(spark, scratch):
    run = os.path.join(scratch, f"volume-{uuid.uuid4().hex[:8]}")
    first = _records(spark, ["a", "b", "c"], 0)
    first.write.parquet(f"{run}/src/b0")

    def run_once():
        src = spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/src")
        run_to_end(jobs.message_volume(src, f"{run}/counts", f"{run}/ck"))

    run_once()
    # a re-delivered copy of offset 2 plus two new records
    first.where("offset = 2").unionByName(_records(spark, ["d", "e"], 3)).write.parquet(f"{run}/src/b1")
    run_once()
    run_once()
    got = {(r.window_start, r.msg_key): r.n_records
           for r in read_changelog(spark, f"{run}/counts", ["window_start", "msg_key"]).collect()}
    assert got == {(dt.datetime(2025, 1, 6, 0, 0), "Outlet"): 5}


def test_copies_of_a_hot_title_are_spread_before_the_final_choice(spark, scratch):
    run = os.path.join(scratch, f"hot-{uuid.uuid4().hex[:8]}")
    for part in range(4):
        _records(spark, ["Mill closes"] * 200 + [f"Other {part}"], part * 1000).coalesce(1).write.parquet(f"{run}/src/b{part}")
    source = (spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(f"{run}/src"))
    query = jobs.dedup_topic_titles(source, f"{run}/out", f"{run}/ck")
    run_to_end(query)
    keys = [r.title_key for r in spark.read.parquet(f"{run}/out").collect()]
    assert sorted(keys) == ["Mill closes", "Other 0", "Other 1", "Other 2", "Other 3"]
    final, spread = query.recentProgress[0].stateOperators
    assert (final.numRowsTotal, spread.numRowsTotal > 10) == (2, True)


def test_reports_read_the_table_a_scoring_stream_wrote(spark, scratch):
    from headline_analytics.operators.predictions import label_predictions
    from headline_analytics.plans.common import sentiment_model
    from headline_analytics.sources.predictions import read_predictions

    run = os.path.join(scratch, f"shared-{uuid.uuid4().hex[:8]}")
    model = sentiment_model(spark, table_dir("sf0.001"))

    def score_new():
        source = spark.readStream.schema(KAFKA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/src")
        run_to_end(jobs.score_topic(source, model, f"{run}/table", f"{run}/ck"))
        return sorted(r.title for r in label_predictions(read_predictions(spark, f"{run}/table")).collect())

    _records(spark, [None, " "], 0).write.parquet(f"{run}/src/b0")
    assert score_new() == []  # nothing was scored, and the reports can still read the table
    _records(spark, ["Mill closes", "Mill reopens"], 100).write.parquet(f"{run}/src/b1")
    assert score_new() == ["Mill closes", "Mill reopens"]


def test_new_labels_lead_to_a_new_model(spark, scratch):
    from headline_analytics.plans.common import sentiment_model

    folder = os.path.join(scratch, f"labels-{uuid.uuid4().hex[:8]}")
    table = f"{folder}/labelled_headlines.parquet"
    rows = spark.createDataFrame([(1, "profits soar", "Positive"), (2, "profits rise", "Positive"), (3, "mill burns", "Negative")],
                                 "text_id long, text string, label_str string")  # made-up headlines
    rows.write.parquet(table)
    first = sentiment_model(spark, folder)
    assert sentiment_model(spark, folder) is first
    rows.write.mode("append").parquet(table)
    assert sentiment_model(spark, folder) is not first
