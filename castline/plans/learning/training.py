"""Shared ML utilities: feature vectors, model persistence and evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.operators.ordering import RunningAggregate, with_running
from castline.sources.database import Transaction, Database

log = logging.getLogger(__name__)


def feature_vector(features: Iterable[str]) -> Column:
    """Build a feature vector from SQL expressions, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    return array_to_vector(F.expr(f"array({values})")).alias("features")


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, database: Database, name: str
) -> tuple[Model, str]:
    """Train a model, save it under the database root, and return the reloaded model and its path."""
    path = f"{database.root}/{name}/{uuid.uuid4().hex}"
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path), path


def report_metrics(txn: Transaction, name: str, metrics: DataFrame) -> None:
    """Write a single-row table of evaluation metrics and log them."""
    log.info("%s: %s", name, txn.replace(name, metrics).first().asDict())


def area_under_roc(df: DataFrame, label_col: str, score_cols: list[str]) -> DataFrame:
    """Return one row with `<score>_auc` per score column: the probability that a positive outranks a negative."""
    label_counts = (
        df.unpivot(label_col, score_cols, "method", "score")
        .groupBy("method", "score")
        .agg(
            F.expr(f"count_if({label_col} = 1) AS positives"),
            F.expr(f"count_if({label_col} = 0) AS negatives"),
        )
    )
    ranked = with_running(
        label_counts,
        ["method"],
        ["score"],
        beaten=RunningAggregate("sum", "negatives", "before"),
    )
    auc_sql = "try_divide(sum(positives * (beaten + negatives / 2)), double(sum(positives)) * sum(negatives)) AS area"
    auc_df = ranked.groupBy("method").agg(F.expr(auc_sql))
    return auc_df.selectExpr(
        *(
            f"max(if(method = '{score}', area, NULL)) AS {score}_auc"
            for score in score_cols
        )
    )
