"""Subscription lapse (churn) prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import AS_OF
from castline.functions.times import days_between, start_of_day
from castline.operators.skew import salted_join
from castline.plans.learning.training import (
    area_under_roc,
    feature_vector,
    fit_and_save,
    report_metrics,
)
from castline.sources.database import Database, read_tables
from castline.sources.scratch import materialize

# Labelled subscriptions whose ID is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5

FEATURES = (
    "age_days",
    "subscription_level = 'Subscriber'",
    "subscription_level IS NULL",
    "if(subscription_level = 'Subscriber', age_days, 0)",
    "ln(1 + greatest(days_registered_before, 0))",
)


def predict_subscription_lapse(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Predict each subscription's lapse probability using logistic regression on its age, level and account age.

    The model is saved under `lapse_model`. `lapse_quality` compares its test AUC with a baseline that ranks by age.
    """
    tables = read_tables(spark, data_dir)
    subscription_date = F.col("subscription_date")
    examples = materialize(
        salted_join(
            tables["subscriptions"].drop("channel_id"),
            tables["users"],
            "user_id",
            "left",
        ).select(
            "subscription_id",
            "subscription_level",
            days_between(subscription_date, start_of_day(as_of)).alias("age_days"),
            days_between(F.col("registration_date"), subscription_date).alias(
                "days_registered_before"
            ),
            F.expr(
                "CASE subscription_status WHEN 'Inactive' THEN 1D WHEN 'Active' THEN 0D END AS label"
            ),
        )
    ).select(
        "*",
        feature_vector(FEATURES),
        F.expr(
            f"if(label IS NULL, 'unlabelled', if(subscription_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')) AS split"
        ),
    )
    # Add one all-zero example per class so the model can be fitted even if one or both classes are missing.
    prior = spark.range(2, numPartitions=1).select(
        feature_vector("0" for _ in FEATURES), F.expr("double(id) AS label")
    )
    train_df = (
        examples.filter("split = 'train'").select("features", "label").union(prior)
    )

    database = Database(spark, target)
    model, path = fit_and_save(
        LogisticRegression(regParam=1e-4, tol=1e-5), train_df, database, "lapse_model"
    )
    scored = model.transform(examples).withColumn(
        "lapse_probability", vector_to_array("probability")[1]
    )

    test_df = scored.filter("split = 'test'").selectExpr(
        "label", "lapse_probability AS model", "age_days AS age"
    )
    metrics = area_under_roc(test_df, "label", ["model", "age"])
    txn = database.change()
    report_metrics(txn, "lapse_quality", metrics.withColumn("model_path", F.lit(path)))
    txn.commit()
    return scored.select("subscription_id", "split", "lapse_probability")
