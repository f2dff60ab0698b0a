"""Jobs over the labelled headlines (`labelled_headlines`): features, model and evaluation."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headline_analytics.model import load_model, positive_score, save_model, train_sentiment
from headline_analytics.operators import features as feat
from headline_analytics.operators.auc import area_under_roc as auc_frame
from headline_analytics.operators.auc import exact_auc
from headline_analytics.plans.common import sentiment_model
from headline_analytics.plans.sql_fragments import bucket_ctes
from headline_analytics.plans.sql_fragments import strip as sql_strip
from headline_analytics.plans.sql_fragments import terms as sql_terms
from headline_analytics.sources.corpus import LABELS, rejected_corpus_rows
from headline_analytics.sources.corpus import labelled_corpus as usable
from headline_analytics.tables import new_run_dir, read_table


def _headlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_headlines")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return usable(_headlines(spark, folder))


def labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Usable (text_id, text, label_str) rows; the rest are written to a quarantine with a reason."""
    path = f"{new_run_dir(spark, 'quarantine')}/labelled"
    rejected_corpus_rows(_headlines(spark, folder)).write.mode("overwrite").parquet(path)
    return corpus(spark, folder)


def tokenize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case word tokens of every labelled headline; NULL or blank text gives []."""
    return feat.tokenize(_headlines(spark, folder), "text").select("text_id", "tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    return feat.terms(_headlines(spark, folder), "text", "filtered").select("text_id", "filtered")


def bucket_counts(docs: DataFrame) -> DataFrame:
    """(text_id, bucket, count) for every non-zero hashed bucket of each document."""
    counted = feat.term_counts(feat.terms(docs, "text", "filtered"), "filtered", "rawFeatures")
    entries = feat.vector_entries(counted, "rawFeatures", ["text_id"])
    return entries.select("text_id", F.col("index").alias("bucket"), F.col("value").cast("long").alias("count"))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts (2^18 buckets) of every labelled headline's filtered tokens."""
    return bucket_counts(_headlines(spark, folder))


def idf_table(docs: DataFrame) -> DataFrame:
    """bucket, doc_freq and idf = ln((N + 1) / (doc_freq + 1)) over `docs` (N counts empty documents too)."""
    n = docs.count()
    return (bucket_counts(docs).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
            .withColumn("idf", F.log((F.lit(n) + 1) / (F.col("doc_freq") + 1))))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of every bucket present in the usable corpus."""
    return idf_table(corpus(spark, folder))


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of each (document, bucket) of the usable corpus.

    The IDF side has at most 2^18 rows (one per hash bucket), a bound fixed by the feature
    size rather than the data, so it is broadcast.
    """
    docs = corpus(spark, folder)
    idf = idf_table(docs).select("bucket", "idf")
    return (bucket_counts(docs).join(F.broadcast(idf), "bucket")
            .select("text_id", "bucket", (F.col("count") * F.col("idf")).alias("weight")))


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-NULL label with its row count and fixed class index (NULL if rejected)."""
    idx = F.when(F.col("label_str") == LABELS[0], 0).when(F.col("label_str") == LABELS[1], 1)
    return (_headlines(spark, folder).where(F.col("label_str").isNotNull())
            .groupBy("label_str").agg(F.count(F.lit(1)).alias("n"))
            .select("label_str", "n", idx.cast("int").alias("label_index")))


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term of the usable corpus: occurrences, documents, and documents per label."""
    termed = feat.terms(corpus(spark, folder), "text", "filtered")
    per_doc = (termed.select("text_id", "label_str", F.explode_outer("filtered").alias("term"))
               .where(F.col("term").isNotNull())
               .groupBy("term", "text_id", "label_str").agg(F.count(F.lit(1)).alias("n")))
    return (per_doc.groupBy("term")
            .agg(F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("doc_freq"),
                 F.count(F.when(F.col("label_str") == "Positive", 1)).alias("docs_positive"),
                 F.count(F.when(F.col("label_str") == "Negative", 1)).alias("docs_negative")))


def _label(col: str = "label_str") -> F.Column:
    return F.when(F.col(col) == LABELS[1], 1).otherwise(0)


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of a stand-in score (text length in code points) against the label."""
    scored = corpus(spark, folder).select(F.char_length("text").alias("score"), _label().alias("label"))
    return auc_frame(spark, scored, "score", "label")


def save_and_reload(spark: SparkSession, model, docs: DataFrame, model_path: str):
    """Save the model, reload it and write its training AUC beside it; returns the reloaded model."""
    save_model(model, model_path)
    reloaded = load_model(model_path)
    scored = positive_score(docs, reloaded, "text").select("prob_positive", _label().alias("label"))
    auc = exact_auc(scored, "prob_positive", "label")
    spark.createDataFrame([(json.dumps({"training_auc": auc}),)], "value string") \
        .write.mode("overwrite").text(f"{model_path}-metrics")
    return reloaded


def train_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (once per session) and save the model on usable rows, quarantining the others; score the training rows."""
    run = new_run_dir(spark, "sentiment_model")
    rejected_corpus_rows(_headlines(spark, folder)).write.mode("overwrite").parquet(f"{run}/quarantine")
    docs = corpus(spark, folder)
    model = save_and_reload(spark, sentiment_model(spark, folder), docs, f"{run}/model")
    return (positive_score(docs, model, "text")
            .select("text_id", _label().cast("int").alias("label"), "prob_positive",
                    F.col("prediction").cast("int").alias("prediction")))


HOLDOUT_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("n_test_positive", T.LongType()), T.StructField("auc", T.DoubleType()),
])


def evaluate_holdout_auc(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Fit on rows outside the hold-out (text_id mod 5 = 0) and report AUC on the hold-out."""
    docs = corpus(spark, folder)
    held = F.pmod(F.col("text_id"), F.lit(folds)) == 0
    train, test = docs.where(~held), docs.where(held)
    model = train_sentiment(train)
    scored = positive_score(test, model, "text").select("prob_positive", _label().alias("label")).persist()
    try:
        n_train = train.count()
        counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        auc = exact_auc(scored, "prob_positive", "label")
    finally:
        scored.unpersist()
    return spark.createDataFrame([(n_train, counts.n, counts.p or 0, auc)], HOLDOUT_SCHEMA)


FIT_SCHEMA = T.StructType([
    T.StructField("n_rows", T.LongType()), T.StructField("n_iterations", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()), T.StructField("n_nonzero_coefficients", T.LongType()),
    T.StructField("final_objective", T.DoubleType()), T.StructField("training_auc", T.DoubleType()),
])


def fit_logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier fitted on the usable corpus (once per session), reported as one row."""
    model = sentiment_model(spark, folder)
    lr = model.stages[-1]
    summary = lr.summary
    history = summary.objectiveHistory
    row = (int(summary.predictions.count()), int(summary.totalIterations), float(lr.intercept),
           int(lr.coefficients.numNonzeros()), float(history[-1]) if history else None,
           float(summary.areaUnderROC))
    return spark.createDataFrame([row], FIT_SCHEMA)


# Reference SQL (DuckDB) stating what the jobs above return.

_USABLE = f"""(SELECT text_id, text, label_str FROM labelled_headlines
  WHERE text IS NOT NULL AND {sql_strip('text')} <> '' AND label_str IN ('Positive', 'Negative'))"""

LABELLED_CORPUS_SQL = f"SELECT * FROM {_USABLE}"

INDEX_LABELS_SQL = """
SELECT label_str, count(*) AS n,
       CASE label_str WHEN 'Negative' THEN 0 WHEN 'Positive' THEN 1 END::INT AS label_index
FROM labelled_headlines WHERE label_str IS NOT NULL GROUP BY label_str
"""

TOKENIZE_TITLES_SQL = """
SELECT text_id, regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+') AS tokens FROM labelled_headlines
"""

AREA_UNDER_ROC_SQL = f"""
WITH s AS (SELECT length(text) AS score, CASE WHEN label_str = 'Positive' THEN 1 ELSE 0 END AS label
           FROM {_USABLE}),
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS r FROM s)
SELECT sum(label) AS n_pos, sum(1 - label) AS n_neg,
       CASE WHEN sum(label) > 0 AND sum(1 - label) > 0
            THEN (sum(r * label) - sum(label) * (sum(label) + 1) / 2) / (sum(label) * sum(1 - label)) END AS auc
FROM r
"""

REMOVE_STOP_WORDS_SQL = f"""
SELECT text_id, {sql_terms('text')} AS filtered FROM labelled_headlines
"""

_BUCKETED = """
WITH docs AS (SELECT text_id, {terms} AS f FROM {source}),
toks AS (SELECT text_id, unnest(f) AS w FROM docs),
terms AS (SELECT DISTINCT w FROM toks),
{buckets},
counts AS (SELECT text_id, bucket, count(*) AS count FROM toks JOIN buckets USING (w) GROUP BY ALL)"""

HASHED_TERM_COUNTS_SQL = _BUCKETED.format(terms=sql_terms("text"), source="labelled_headlines",
                                          buckets=bucket_ctes()) + """
SELECT text_id, bucket, count FROM counts
"""

IDF_WEIGHTS_SQL = _BUCKETED.format(terms=sql_terms("text"), source=_USABLE, buckets=bucket_ctes()) + f"""
SELECT bucket, count(*) AS doc_freq, ln(((SELECT count(*) FROM {_USABLE}) + 1) / (count(*) + 1)) AS idf
FROM counts GROUP BY bucket
"""

TFIDF_FEATURES_SQL = _BUCKETED.format(terms=sql_terms("text"), source=_USABLE, buckets=bucket_ctes()) + f"""
, idf AS (SELECT bucket, ln(((SELECT count(*) FROM {_USABLE}) + 1) / (count(*) + 1)) AS idf
          FROM counts GROUP BY bucket)
SELECT text_id, bucket, count * idf AS weight FROM counts JOIN idf USING (bucket)
"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT text_id, label_str, unnest({sql_terms('text')}) AS term FROM {_USABLE}),
d AS (SELECT term, text_id, label_str, count(*) AS n FROM t GROUP BY ALL)
SELECT term, sum(n) AS n_occurrences, count(*) AS doc_freq,
       count(*) FILTER (WHERE label_str = 'Positive') AS docs_positive,
       count(*) FILTER (WHERE label_str = 'Negative') AS docs_negative
FROM d GROUP BY term
"""
