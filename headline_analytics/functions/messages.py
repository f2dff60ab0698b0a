"""Decoding of six-field article messages carried as bytes or JSON text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FIELDS = ["title", "description", "source", "url", "publishedAt", "ingestedAt"]
MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS])


def decode_utf8(col) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def with_json_object(text: Column, schema: T.StructType, use: Callable[[Column], Column]) -> Column:
    """An array with one element: `use` of the fields of `schema`, or of NULL where text is not exactly one JSON object.

    The text is parsed once, as the first of two elements of an array. That rules out what follows
    an object, a second one included. Of repeated keys the last one counts, and a field of another
    type than declared is NULL on its own (a string field gets the JSON text of any value).
    Everything happens inside lambdas, since Spark would read and parse the text again for each
    place that uses it in a condition.
    """
    def parsed(t: Column) -> Column:
        return F.struct(F.trim(t, F.lit(" \t\r\n")).alias("bare"), F.from_json(
            F.concat(F.lit("["), t, F.lit(",{}]")), T.ArrayType(schema),
            {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).alias("pair"))

    def alone(p: Column) -> Column:
        return F.when((F.size(p["pair"]) == 2) & p["bare"].startswith("{") & p["bare"].endswith("}"), p["pair"][0])

    return F.transform(F.transform(F.transform(F.array(text), parsed), alone), use)


def is_json_object(text: Column) -> Column:
    """Whether text is exactly one JSON object; NULL text is not."""
    return with_json_object(text, MESSAGE_SCHEMA, lambda obj: obj.isNotNull())[0]


def _message(text: Column) -> Column:
    return with_json_object(text, MESSAGE_SCHEMA, lambda obj: F.struct(
        *[obj[f].alias(f) for f in MESSAGE_FIELDS], (text.isNotNull() & obj.isNull()).alias("corrupt")))


def parse_message(text) -> Column:
    """Parse JSON text against the declared message schema.

    Returns a struct with the six string fields plus `corrupt`. A non-string field becomes
    its JSON text, unknown keys are ignored and missing keys are NULL. NULL text gives NULL fields
    and corrupt false; text that is not a JSON object (malformed, truncated, an array, a scalar,
    empty) gives NULL fields and corrupt true.
    """
    return _message(F.col(text) if isinstance(text, str) else text)[0]


def with_message_fields(df: DataFrame, text, keep: list) -> DataFrame:
    """Select `keep` plus the decoded message fields (see `parse_message`) of `text`.

    The struct is expanded by `inline`: filters on the decoded fields then stay above the
    generator instead of being pushed into the scan, where each pushed copy would parse the
    JSON again.
    """
    return df.select(*keep, F.inline(_message(text)))
