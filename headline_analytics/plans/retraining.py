"""Retraining jobs, and the registry that names the model the scoring jobs use.

A registry is a folder of saved models with a small versioned table naming the one in
service. A model is named only once it is saved whole, so a job that stops half-way leaves
the earlier one in service.
"""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool
from typing import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.functions.times import utc_day
from headline_analytics.model import classifier, load_model, positive_score, save_model, sentiment_pipeline, train_sentiment
from headline_analytics.operators.auc import exact_auc
from headline_analytics.operators.snapshots import commit_snapshot, read_snapshot
from headline_analytics.sources.corpus import LABELS, labelled_corpus
from headline_analytics.tables import new_run_dir, read_table


def put_in_service(spark: SparkSession, registry: str, model: PipelineModel) -> None:
    """Save the model and make it the one the scoring jobs use."""
    path = f"{registry}/models/{uuid.uuid4().hex[:12]}"
    save_model(model, path)
    commit_snapshot(spark, f"{registry}/in_service", spark.createDataFrame([(path,)], "path string"))


def model_in_service(spark: SparkSession, registry: str) -> PipelineModel | None:
    named = read_snapshot(spark, f"{registry}/in_service")
    return None if named is None else load_model(named.first().path)


def serving_model(spark: SparkSession, registry: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The saved model in service; if there is none yet, the one that `fit` gives, saved first."""
    model = model_in_service(spark, registry)
    if model is None:
        put_in_service(spark, registry, fit())
        model = model_in_service(spark, registry)
    return model


def _positive() -> Column:
    return (F.col("label_str") == LABELS[1]).cast("int")


CANDIDATE_SCHEMA = ("month date, n_train long, n_test long, candidate_auc double, promoted boolean, "
                    "serving_auc double")


def _both_labels(n: int, n_positive: int) -> bool:
    return 0 < n_positive < n


def promote_candidates(spark: SparkSession, labelled: DataFrame, registry: str, folds: int = 5) -> DataFrame:
    """One candidate model per month of new labels, put into service if it beats all before it.

    Rows whose id is divisible by `folds` are held out of every fit and judge the candidates.
    Months judged by an earlier run in the same registry are kept as they are, so the job goes
    on with the months since; run it once a month is over.
    """
    docs = labelled_corpus(labelled, keep=["labelled_at"]).withColumn("month", F.trunc(utc_day("labelled_at"), "month"))
    held_out = F.pmod("text_id", F.lit(folds)) == 0
    test, train = docs.where(held_out).persist(), docs.where(~held_out).persist()
    try:
        n_test, test_positive = test.agg(F.count(F.lit(1)), F.coalesce(F.sum(_positive()), F.lit(0))).first()
        months = train.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum(_positive()).alias("p")).orderBy("month").collect()
        judged = read_snapshot(spark, f"{registry}/candidates")
        rows = [] if judged is None else [tuple(r) for r in judged.orderBy("month").collect()]
        done = {r[0] for r in rows}
        best = rows[-1][-1] if rows else None
        n = positive = 0
        for month, new, new_positive in months:
            n, positive = n + new, positive + new_positive
            if month in done:
                continue
            auc, promoted = None, False
            if _both_labels(n, positive) and _both_labels(n_test, test_positive):
                model = train_sentiment(train.where(F.col("month") <= F.lit(month)))
                auc = exact_auc(positive_score(test, model).withColumn("label", _positive()), "prob_positive", "label")
                promoted = best is None or auc > best
                if promoted:
                    put_in_service(spark, registry, model)
                    best = auc
            rows.append((month, n, n_test, auc, promoted, best))
            commit_snapshot(spark, f"{registry}/candidates", spark.createDataFrame(rows, CANDIDATE_SCHEMA).coalesce(1))
    finally:
        test.unpersist()
        train.unpersist()
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def promote_retrained_models(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Monthly retraining on the labelled headlines; the last model promoted stays in service in `registry`."""
    return promote_candidates(spark, read_table(spark, folder, "labelled_headlines"),
                              registry or new_run_dir(spark, "model_registry"))


TUNING_SCHEMA = "reg_param double, fold int, n_train long, n_test long, auc double, chosen boolean"


def with_folds(docs: DataFrame, folds: int) -> DataFrame:
    """Add `fold`, taken from the least id of the row's text, so that repeated texts share one."""
    first = docs.groupBy("text").agg(F.pmod(F.min("text_id"), F.lit(folds)).cast("int").alias("fold"))
    return docs.join(first, "text")


def cross_validate(docs: DataFrame, fold: int, reg_params: list[float]) -> list[float]:
    """The AUC inside `fold` of classifiers fitted outside it, one per penalty.

    Term weights are fitted once for all penalties; the classifiers are fitted side by side.
    """
    features = Pipeline(stages=sentiment_pipeline().getStages()[:-1]).fit(docs.where(F.col("fold") != fold))
    ready = features.transform(docs).select("fold", "features", "label").persist()
    train, test = ready.where(F.col("fold") != fold), ready.where(F.col("fold") == fold)

    def auc(reg_param: float) -> float:
        scored = classifier(reg_param=reg_param).fit(train).transform(test)
        return exact_auc(scored.select(vector_to_array("probability")[1].alias("p"), "label"), "p", "label")

    try:
        with ThreadPool(len(reg_params)) as pool:
            return pool.map(auc, reg_params)
    finally:
        ready.unpersist()


def tune_regularisation(spark: SparkSession, labelled: DataFrame, registry: str,
                        reg_params: tuple[float, ...] = (0.0, 0.01, 0.1), folds: int = 3) -> DataFrame:
    """Choose the penalty with the best mean AUC over `folds` folds; put a model fitted with it into service.

    A fold where either side lacks a label has no AUC. Of tied penalties the smallest is chosen.
    Without both labels no model can be fitted, and none is put into service.
    """
    docs = with_folds(labelled_corpus(labelled), folds).persist()
    try:
        sizes = {r.fold: (r.n, r.p) for r in
                 docs.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(_positive()).alias("p")).collect()}
        total = [sum(part) for part in zip(*sizes.values())] or [0, 0]
        results = {}
        for fold in range(folds):
            n, p = sizes.get(fold, (0, 0))
            usable = _both_labels(n, p) and _both_labels(total[0] - n, total[1] - p)
            aucs = cross_validate(docs, fold, list(reg_params)) if usable else [None] * len(reg_params)
            results |= {(reg, fold): (total[0] - n, n, auc) for reg, auc in zip(reg_params, aucs)}

        def mean_auc(reg: float) -> float:
            known = [results[reg, fold][2] for fold in range(folds) if results[reg, fold][2] is not None]
            return sum(known) / len(known) if known else 0.0

        chosen = max(sorted(reg_params), key=mean_auc)
        if _both_labels(*total):
            put_in_service(spark, registry, train_sentiment(docs, reg_param=chosen))
    finally:
        docs.unpersist()
    return spark.createDataFrame([(reg, fold, *row, reg == chosen) for (reg, fold), row in results.items()], TUNING_SCHEMA)


def tune_sentiment_model(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Cross-validated choice of the classifier's penalty; the model fitted with it goes into service in `registry`."""
    return tune_regularisation(spark, read_table(spark, folder, "labelled_headlines"),
                               registry or new_run_dir(spark, "model_registry"))
