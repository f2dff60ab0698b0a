import datetime as dt

from pyspark.sql import functions as F

from headline_analytics.functions import parse_message, parse_utc, sentiment_label, title_key
from headline_analytics.functions.text import PY_WHITESPACE, has_key


def test_whitespace_set_is_pythons():
    assert PY_WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_title_key_equals_python_strip(spark):
    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000] + ["\u200b", "\ufeff", "\U0001F4C8"]
    rows = [(c + "Mill" + c + "closes" + c,) for c in chars] + [(c * 3,) for c in chars] + [(None,)]
    out = spark.createDataFrame(rows, "t string").select("t", title_key("t").alias("k"), has_key("t").alias("h")).collect()
    for r in out:
        expected = None if r.t is None else r.t.strip()
        assert r.k == expected, repr(r.t)
        assert r.h == bool(expected)


def test_parse_utc_accepts_only_listed_forms(spark):
    cases = {
        "2025-01-04T10:14:39Z": dt.datetime(2025, 1, 4, 10, 14, 39),
        "2025-01-04 10:14:39": dt.datetime(2025, 1, 4, 10, 14, 39),
        "2025-01-04T10:14:39.123456": dt.datetime(2025, 1, 4, 10, 14, 39, 123456),
        "2025-01-04T02:55:29+01:00": dt.datetime(2025, 1, 4, 1, 55, 29),
        "2025-01-04 02:55:29-02:30": dt.datetime(2025, 1, 4, 5, 25, 29),
        "2025-01-04T10:14:39.5Z": dt.datetime(2025, 1, 4, 10, 14, 39, 500000),
        "": None, "2025-01-04": None, "2025-02-30 00:00:00": None, "2025-01-04T10:14:39.1234567Z": None,
        "2025-01-04T10:14": None, " 2025-01-04 10:14:39": None, "2025-01-04 10:14:39\n": None, "garbage": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_utc("s").alias("t")).collect()
    got = {r.s: r.t for r in rows}
    assert got == cases


def test_parse_message_cases(spark):
    # made-up message values covering the decoding rules
    values = ['{"title": "Rain ends", "extra": 1}', '{"title": 5}', "{}", "{bad", None, "", "[1]", "null"]
    rows = spark.createDataFrame([(v,) for v in values], "v string") \
        .select("v", parse_message("v").alias("m")).collect()
    got = {r.v: (r.m.title, r.m.corrupt) for r in rows}
    assert got == {
        '{"title": "Rain ends", "extra": 1}': ("Rain ends", False), '{"title": 5}': ("5", False),
        "{}": (None, False), "{bad": (None, True), None: (None, False), "": (None, True),
        "[1]": (None, True), "null": (None, True),
    }


def test_sentiment_label(spark):
    rows = spark.createDataFrame([(1,), (0,), (2,), (None,)], "p int").select(sentiment_label("p").alias("s")).collect()
    assert [r.s for r in rows] == ["Positive", "Negative", "Negative", "Negative"]
