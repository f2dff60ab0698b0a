"""The labelled headline corpus used to train the sentiment model."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.functions.text import has_key

LABELS = ["Negative", "Positive"]  # class index 0 and 1


def _usable_text(text_col: str):
    return F.col(text_col).isNotNull() & has_key(text_col)


def _known_label(label_col: str):
    return F.coalesce(F.col(label_col).isin(*LABELS), F.lit(False))


def labelled_corpus(df: DataFrame, text_col: str = "text", label_col: str = "label_str",
                    id_col: str = "text_id", keep: Sequence[str] = ()) -> DataFrame:
    """Usable (text, label) pairs: text not blank and label exactly 'Positive' or 'Negative'.

    Case and spaces count, so 'positive' and 'Positive ' are rejected. Repeated texts are
    all kept, even with opposite labels. The `keep` columns are carried along.
    """
    return (df.where(_usable_text(text_col) & _known_label(label_col))
            .select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"),
                    F.col(label_col).alias("label_str"), *keep))


def rejected_corpus_rows(df: DataFrame, text_col: str = "text", label_col: str = "label_str",
                         id_col: str = "text_id") -> DataFrame:
    """The rows `labelled_corpus` leaves out, with the first reason that applies."""
    reason = (F.when(~_usable_text(text_col), F.lit("blank_text"))
              .when(~_known_label(label_col), F.lit("unknown_label")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"),
                    F.col(label_col).alias("label_str"), "reason"))
