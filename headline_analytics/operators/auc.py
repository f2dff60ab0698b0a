"""Exact area under the ROC curve."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUC_SCHEMA = T.StructType([
    T.StructField("n_pos", T.LongType()), T.StructField("n_neg", T.LongType()),
    T.StructField("auc", T.DoubleType()),
])


def _measured(scored: DataFrame, score_col: str, label_col: str) -> tuple[int, int, float | None]:
    """Rows per label and the AUC, from one pass over `scored` that counts its distinct scores."""
    counts = (scored.groupBy(F.col(score_col).cast("double").alias("score"), F.col(label_col).cast("double").alias("label"))
              .agg(F.count(F.lit(1)).alias("n"))).where("label IN (0, 1)").withColumn("weight", F.col("n").cast("double")).persist()
    try:
        sizes = {r.label: r.n for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
        n_pos, n_neg = sizes.get(1.0, 0), sizes.get(0.0, 0)
        if not n_pos or not n_neg:
            return n_pos, n_neg, None
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", weightCol="weight",
                                                  metricName="areaUnderROC", numBins=0)
        return n_pos, n_neg, float(evaluator.evaluate(counts))
    finally:
        counts.unpersist()


def exact_auc(scored: DataFrame, score_col: str, label_col: str) -> float | None:
    """ROC AUC of a score against a 0/1 label, tied scores counting one half.

    MLlib's evaluator with `numBins=0` sorts the distinct scores across the cluster and
    integrates the full ROC curve, which equals the rank-sum statistic. NULL when a class
    is empty.
    """
    return _measured(scored, score_col, label_col)[2]


def area_under_roc(spark: SparkSession, scored: DataFrame, score_col: str = "score",
                   label_col: str = "label") -> DataFrame:
    """One row: n_pos, n_neg and the exact AUC (NULL when either class is empty)."""
    return spark.createDataFrame([_measured(scored, score_col, label_col)], AUC_SCHEMA)
