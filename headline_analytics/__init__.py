"""Headline sentiment analytics on Spark.

Batch and streaming jobs that turn landed news-provider responses, topic messages and
message files into one article schema, drop blank and repeated titles, train and apply a
TF-IDF logistic-regression sentiment model, and report on the accumulated predictions.
Every function takes and returns DataFrames (or starts a StreamingQuery); the caller owns
the SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "model"]
