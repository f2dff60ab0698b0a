"""Text features of the sentiment model, exposed as DataFrames.

The stages are MLlib's own transformers with the model's parameters, so every report on
tokens, stop words and hashed buckets agrees with what the classifier sees.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUM_FEATURES = 1 << 18
TOKEN_PATTERN = r"\W+"  # split on runs of characters other than ASCII letters, digits and '_'


def tokenizer(input_col: str = "text", output_col: str = "tokens", pattern: str = TOKEN_PATTERN) -> RegexTokenizer:
    """Lower-case, split on non-word runs, drop empty tokens."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=pattern,
                          gaps=True, toLowercase=True, minTokenLength=1)


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered",
                       language: str = "english") -> StopWordsRemover:
    """Spark's stop-word list for `language`, compared ignoring case; order and repeats kept."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=StopWordsRemover.loadDefaultStopWords(language),
                            caseSensitive=False)


def hashing_tf(input_col: str = "filtered", output_col: str = "rawFeatures",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw term counts in `num_features` buckets (MurmurHash3 x86-32, seed 42); collisions add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def tokenize(df: DataFrame, text_col: str = "text", output_col: str = "tokens") -> DataFrame:
    """Add lower-case word tokens of `text_col`; NULL text gives an empty list."""
    staged = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    return tokenizer("_text", output_col).transform(staged).drop("_text")


def remove_stop_words(df: DataFrame, tokens_col: str = "tokens", output_col: str = "filtered") -> DataFrame:
    """Add the tokens without English stop words."""
    return stop_words_remover(tokens_col, output_col).transform(df)


def terms(df: DataFrame, text_col: str = "text", output_col: str = "filtered") -> DataFrame:
    """Tokenize and remove stop words in one step."""
    return remove_stop_words(tokenize(df, text_col, "_tokens"), "_tokens", output_col).drop("_tokens")


def term_counts(df: DataFrame, filtered_col: str = "filtered", output_col: str = "rawFeatures",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the hashed term-count vector of `filtered_col`."""
    return hashing_tf(filtered_col, output_col, num_features).transform(df)


_VECTOR_JSON = T.StructType([T.StructField("v", T.StructType([
    T.StructField("type", T.ByteType()), T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
]))])


def vector_entries(df: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """One row per stored entry of a sparse vector: the `keep` columns, `index` and `value`.

    A vector serialises to JSON as its (type, size, indices, values) struct, which turns
    back into arrays on the JVM side; the 2^18-wide vector is never densified.
    """
    as_struct = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _VECTOR_JSON).getField("v")
    entries = F.arrays_zip(F.col("_vec.indices").alias("index"), F.col("_vec.values").alias("value"))
    return (df.select(*keep, as_struct.alias("_vec"))
            .select(*keep, F.explode_outer(entries).alias("_e"))
            .where(F.col("_e").isNotNull())
            .select(*keep, F.col("_e.index").alias("index"), F.col("_e.value").alias("value")))
