"""Topic jobs checked against a plain-Python decoding of the same records."""

import json
from collections import defaultdict

import pytest

from headline_analytics.plans import topic
from tests.support import table_dir

DATASETS = ["sf0.001", "odd"]


def _decode(records):
    """Python reading of each distinct record: UTF-8 with replacement, then a JSON object."""
    seen = {}
    for r in records:
        seen.setdefault((r.topic, r.partition, r.offset), r)
    out = {}
    for (tp, part, off), r in seen.items():
        fields, corrupt = dict.fromkeys(["title", "description", "source", "url", "publishedAt", "ingestedAt"]), False
        if r.value is not None:
            text = bytes(r.value).decode("utf-8", "replace")
            try:
                obj = json.loads(text)
            except ValueError:
                obj = None
            if isinstance(obj, dict):
                for k in fields:
                    v = obj.get(k)
                    fields[k] = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            else:
                corrupt = True
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        out[(part, off)] = dict(fields, corrupt=corrupt, msg_key=key, broker_time=r.timestamp, raw=r.value)
    return out


@pytest.fixture(scope="module", params=DATASETS)
def case(request, spark):
    folder = table_dir(request.param)
    records = spark.read.parquet(f"{folder}/topic_records.parquet").collect()
    return folder, _decode(records)


def test_decode_matches_python(spark, case):
    folder, expected = case
    got = {(r.partition, r.offset): r for r in topic.decode_topic_messages(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert (g.title, g.description, g.source, g.url, g.corrupt, g.msg_key) == \
            (e["title"], e["description"], e["source"], e["url"], e["corrupt"], e["msg_key"]), k


def test_drop_blank_and_quarantine_partition_the_records(spark, case):
    folder, expected = case
    kept = {(r.partition, r.offset) for r in topic.drop_blank_titles(spark, folder).collect()}
    rejected = {(r.partition, r.offset): r.reason for r in topic.quarantine_bad_messages(spark, folder).collect()}
    assert kept.isdisjoint(rejected) and kept | rejected.keys() == expected.keys()
    for k, reason in rejected.items():
        e = expected[k]
        want = "tombstone" if e["raw"] is None else "malformed" if e["corrupt"] else "blank_title"
        assert reason == want, k
    for k in kept:
        assert (expected[k]["title"] or "").strip()


def test_title_keys_and_repeats(spark, case):
    folder, expected = case
    keys = {r.title: r.title_key for r in topic.title_keys(spark, folder).collect()}
    titles = {e["title"] for e in expected.values() if e["title"] is not None}
    assert keys == {t: t.strip() for t in titles}
    counts = defaultdict(int)
    for e in expected.values():
        if (e["title"] or "").strip():
            counts[e["title"].strip()] += 1
    got = {r.title_key: r.n_records for r in topic.repeated_title_report(spark, folder).collect()}
    assert got == {k: n for k, n in counts.items() if n >= 2}


def test_approx_distinct_within_five_percent(spark, case):
    folder, expected = case
    exact = defaultdict(set)
    for e in expected.values():
        if not e["corrupt"] and (e["title"] or "").strip():
            exact[e["source"]].add(e["title"].strip())
    got = {r.source: r.approx_distinct for r in topic.approx_distinct_titles(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for s, keys in exact.items():
        assert abs(got[s] - len(keys)) <= 0.05 * len(keys), s


def test_lag_quantiles_rank_error(spark, case):
    folder, _ = case
    d = topic.decode_topic_messages(spark, folder).where("published_at IS NOT NULL AND ingested_at IS NOT NULL")
    lags = sorted((r.ingested_at - r.published_at).total_seconds() for r in d.collect())
    n = len(lags)
    for r in topic.approx_ingest_lag_quantiles(spark, folder).collect():
        below = sum(1 for x in lags if x < r.lag_seconds)
        upto = sum(1 for x in lags if x <= r.lag_seconds)
        assert below - 0.01 * n <= r.q * n <= upto + 0.01 * n + 1


_FORM = __import__("re").compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def _utc(text):
    """Python reading of an accepted time string as a naive UTC datetime, else None."""
    import datetime as dt

    if text is None or not _FORM.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_late_arrivals_by_source(spark, case):
    folder, expected = case
    timed, late = defaultdict(int), defaultdict(int)
    for e in expected.values():
        pub, ing = _utc(e["publishedAt"]), _utc(e["ingestedAt"])
        if e["corrupt"] or pub is None or ing is None:
            continue
        timed[e["source"]] += 1
        late[e["source"]] += (ing - pub).total_seconds() > 86400
    got = {r.source: (r.n_timed, r.n_late) for r in topic.late_arrivals_by_source(spark, folder).collect()}
    assert got == {s: (timed[s], late[s]) for s in timed}


def test_new_headlines_per_day(spark, case):
    folder, expected = case
    first, per_day = {}, defaultdict(int)
    for e in expected.values():
        key = (e["title"] or "").strip()
        if not key:
            continue
        day = e["broker_time"].date()
        per_day[day] += 1
        first[key] = min(first.get(key, day), day)
    new = defaultdict(int)
    for day in first.values():
        new[day] += 1
    got = {r.day: (r.n_new_keys, r.n_records) for r in topic.new_headlines_per_day(spark, folder).collect()}
    assert got == {d: (n, per_day[d]) for d, n in new.items()}
