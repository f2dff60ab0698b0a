"""Title identity: strip leading and trailing whitespace exactly as Python's str.strip does."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true, in code-point order:
# tab, line feed, vertical tab, form feed, carriage return, the four information
# separators U+001C-U+001F, space, next line U+0085, no-break space U+00A0, Ogham
# space mark U+1680, the spaces U+2000-U+200A, line and paragraph separators
# U+2028-U+2029, narrow no-break space U+202F, medium mathematical space U+205F and
# ideographic space U+3000. Zero-width space U+200B and U+FEFF are not whitespace.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_key(col) -> Column:
    """The title with leading and trailing whitespace removed; NULL stays NULL.

    `btrim` with an explicit character set treats the set as characters (not bytes), so
    multi-byte spaces such as U+3000 are removed while inner whitespace and case are kept.
    """
    return F.btrim(_col(col), F.lit(PY_WHITESPACE))


def has_key(col) -> Column:
    """True when the stripped title is non-empty; NULL titles count as empty."""
    return F.coalesce(title_key(col), F.lit("")) != F.lit("")


def or_empty(col) -> Column:
    """A missing or NULL string becomes ''."""
    return F.coalesce(_col(col), F.lit(""))
