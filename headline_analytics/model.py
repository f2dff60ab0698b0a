"""The headline sentiment model: tokens, stop words, hashed counts, IDF, logistic regression.

Negative is class 0 and Positive class 1 whatever their frequencies: the label indexer is
built from a fixed label list instead of being fitted, so a Positive majority cannot flip
the classes, and any other label fails the fit instead of adding a third class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, IDFModel, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.operators.features import hashing_tf, stop_words_remover, tokenizer
from headline_analytics.sources.corpus import LABELS

MAX_ITER = 50


def index_labels(input_col: str = "label_str", output_col: str = "label") -> StringIndexerModel:
    """Negative is 0 and Positive 1 whatever their frequencies; any other label fails."""
    return StringIndexerModel.from_labels(LABELS, inputCol=input_col, outputCol=output_col, handleInvalid="error")


def classifier(max_iter: int = MAX_ITER, reg_param: float = 0.0) -> LogisticRegression:
    """Binomial logistic regression with intercept and standardisation, tolerance 1e-6."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0, fitIntercept=True,
                              standardization=True, tol=1e-6, family="binomial")


def sentiment_pipeline(max_iter: int = MAX_ITER, reg_param: float = 0.0) -> Pipeline:
    """The unfitted six-stage pipeline over `text` and `label_str`."""
    return Pipeline(stages=[
        tokenizer("text", "tokens"),
        stop_words_remover("tokens", "filtered"),
        hashing_tf("filtered", "rawFeatures"),
        IDF(inputCol="rawFeatures", outputCol="features"),
        index_labels(),
        classifier(max_iter, reg_param),
    ])


def fit_idf(df: DataFrame, input_col: str = "rawFeatures", output_col: str = "features") -> IDFModel:
    """IDF weights ln((N + 1) / (df + 1)) over the rows of `df`; no minimum frequency."""
    return IDF(inputCol=input_col, outputCol=output_col).fit(df)


def fit_classifier(df: DataFrame, max_iter: int = MAX_ITER, reg_param: float = 0.0) -> LogisticRegressionModel:
    """Fit the classifier on `features` and a 0/1 `label` column."""
    return classifier(max_iter, reg_param).fit(df)


def train_sentiment(corpus: DataFrame, max_iter: int = MAX_ITER, reg_param: float = 0.0) -> PipelineModel:
    """Fit the pipeline on usable `(text, label_str)` rows.

    The corpus is read once per optimiser pass, so it is persisted for the fit (spilling to
    disk if it does not fit in memory) and released afterwards. Its partitioning is kept:
    each pass aggregates one dense 2^18 gradient per partition, so splitting a small corpus
    further only adds aggregation work.
    """
    data = corpus.select("text", "label_str").persist()
    try:
        return sentiment_pipeline(max_iter, reg_param).fit(data)
    finally:
        data.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def scoring_stages(model: PipelineModel) -> PipelineModel:
    """The fitted stages that need only text: everything but the label indexer."""
    return PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)])


def with_model_text(df: DataFrame, text_col: str = "title") -> DataFrame:
    """Add `text`, the model input: the title with NULL as ''; the description is never scored."""
    return df.withColumn("text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def score(df: DataFrame, model: PipelineModel, text_col: str = "title") -> DataFrame:
    """Add `prob` ([negative, positive]) and `prediction` (1 when prob[1] > 0.5) for the text.

    NULL text is scored as ''. Stateless and row-local: works unchanged on streams. The
    fitted stages read a column named `text`; an input column of that name is set aside
    during scoring and restored, and the intermediate feature columns are dropped.
    """
    clash = "text" in df.columns
    work = df.withColumnRenamed("text", "_input_text") if clash else df
    source = "_input_text" if clash and text_col == "text" else text_col
    scored = scoring_stages(model).transform(with_model_text(work, source))
    out = (scored
           .withColumn("prob", vector_to_array(F.col("probability")))
           .withColumn("prediction", (F.col("prob").getItem(1) > 0.5).cast("int"))
           .drop("text", "tokens", "filtered", "rawFeatures", "features", "rawPrediction", "probability"))
    return out.withColumnRenamed("_input_text", "text") if clash else out


PREDICTION_COLUMNS = ["title", "source", "url", "prob", "prediction", "published_at", "ingested_at"]


def prediction_columns(scored: DataFrame) -> DataFrame:
    """The stored prediction row: title, source, url, prob, prediction and the two times."""
    return scored.select(*PREDICTION_COLUMNS)


def positive_score(df: DataFrame, model: PipelineModel, text_col: str = "text") -> DataFrame:
    """Add `prob_positive` and `prediction` for `text_col`."""
    return (score(df, model, text_col)
            .withColumn("prob_positive", F.col("prob").getItem(1))
            .drop("prob"))


_CACHE: dict[tuple[str, str], PipelineModel] = {}


def cached_model(spark: SparkSession, key: str, build) -> PipelineModel:
    """Fit once per session and `key`, which names the state of the corpus; later jobs reuse the model."""
    k = (spark.sparkContext.applicationId, key)
    if k not in _CACHE:
        _CACHE[k] = build()
    return _CACHE[k]
