"""Sentiment names of predicted classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEGATIVE = "Negative"


def sentiment_label(col) -> Column:
    """Class 1 is Positive; every other value, 0, 2 and NULL included, is Negative."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
