"""Strict parsing of the mixed time strings found on the wire and in the predictions log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted: date, 'T' or space, time with an optional fraction of up to six digits, then
# 'Z', an offset '+HH:MM' / '-HH:MM', or nothing (read as UTC). \z anchors at the very end,
# so a trailing line break does not slip through.
_TIME_FORM = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_utc(col) -> Column:
    """Parse an accepted time string to a UTC timestamp; anything else gives NULL. Timestamps stay as they are.

    Zoneless strings get an explicit 'Z' before the cast, so the result does not depend on
    the session time zone. `try_cast` turns impossible dates (Feb 30, hour 24) into NULL
    instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    zoned = F.when(c.rlike(_ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(F.typeof(c) == "timestamp", c.try_cast("timestamp")).when(c.rlike(_TIME_FORM), zoned.try_cast("timestamp"))


def published_or(col, fallback) -> Column:
    """A missing, NULL or empty date becomes `fallback`; any other value is parsed to UTC."""
    c = F.col(col) if isinstance(col, str) else col
    fb = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.when(F.coalesce(c, F.lit("")) == F.lit(""), fb).otherwise(parse_utc(c))


_DAY_SECONDS = 86400


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / _DAY_SECONDS).cast("int"))
