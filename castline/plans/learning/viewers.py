"""Viewer count prediction for upcoming streams."""

from __future__ import annotations

from datetime import date
from math import log1p

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castline.operators.skew import salted_join
from castline.plans.learning.training import (
    feature_vector,
    fit_and_save,
    report_metrics,
)
from castline.sources.database import Database, read_tables
from castline.sources.scratch import materialize

PERIOD_DAYS = 30

# Weight of a channel's subscriber-count prior, as an equivalent number of past streams.
HISTORY_PRIOR = 0.25

MAX_LABEL = log1p(2**31 - 1)

FEATURES = (
    f"label_sum / (history + {HISTORY_PRIOR})",
    f"1 / (history + {HISTORY_PRIOR})",
    f"ln(1 + subscriptions) / (history + {HISTORY_PRIOR})",
    "history + subscriptions = 0",
    "sin(hour(start_datetime) * pi() / 12)",
    "cos(hour(start_datetime) * pi() / 12)",
    "weekday(date(start_datetime)) >= 5",
)


def _period(time_col: str, learn_before: date) -> Column:
    """Return the period index: 0 on or after `learn_before`, then -1, -2 and so on for the preceding periods."""
    return F.expr(
        f"least(floor(datediff(date({time_col}), DATE '{learn_before}') / {PERIOD_DAYS}), 0)"
    )


def _compute_point_in_time_features(
    streams: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute each channel's cumulative totals as of the start of each period, ignoring streams with no viewers."""
    events = streams.selectExpr(
        "channel_id",
        "period",
        "int(label > 0) AS history",
        "label AS label_sum",
        "0 AS subscriptions",
    ).union(subscriptions.selectExpr("channel_id", "period", "0", "0D", "1"))
    feature_cols = ["history", "label_sum", "subscriptions"]
    history_window = (
        Window.partitionBy("channel_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy("channel_id", "period")
        .agg(*(F.sum(name).alias(name) for name in feature_cols))
        .withColumns({name: F.sum(name).over(history_window) for name in feature_cols})
        .fillna(0, feature_cols)
    )


def predict_broadcast_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = date(2024, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Predict viewers for each stream on or after `learn_before` from its channel history and time slot.

    The model is linear in ln(1 + viewers). As at inference time, training features use only history from earlier
    periods, so the model also learns cold-start behaviour. Recent periods have higher weights. The model is saved under
    `viewer_model`, and `viewer_quality` compares its error with a baseline that always predicts the mean.
    """
    tables = read_tables(spark, data_dir)
    streams = tables["streams"].withColumns(
        {
            "label": F.expr("if(viewers >= 0, log1p(viewers), NULL)"),
            "period": _period("start_datetime", learn_before),
        }
    )
    subscriptions = tables["subscriptions"].withColumn(
        "period", _period("subscription_date", learn_before)
    )
    channel_features = materialize(
        _compute_point_in_time_features(streams, subscriptions)
    )
    stream_labels = streams.select(
        "stream_id", "channel_id", "period", "start_datetime", "viewers", "label"
    )
    examples = salted_join(
        stream_labels, channel_features, ["channel_id", "period"]
    ).select("*", feature_vector(FEATURES))

    train_df = examples.filter("period < 0 AND label IS NOT NULL").selectExpr(
        "features", "label", "-1 / period AS weight"
    )
    # Add one low-weight, all-zero example so the model can be fitted even if there is no history.
    prior = spark.range(1, numPartitions=1).select(
        feature_vector("0" for _ in FEATURES), F.lit(0.0), F.lit(1e-3)
    )
    database = Database(spark, target)
    regression = LinearRegression(regParam=1e-3, solver="normal", weightCol="weight")
    model, path = fit_and_save(
        regression, train_df.union(prior), database, "viewer_model"
    )

    clipped_prediction = F.expr(f"least(greatest(prediction, 0), {MAX_LABEL}D)")
    scored = model.transform(examples.filter("period = 0")).withColumn(
        "prediction", clipped_prediction
    )
    metrics = scored.withColumn(
        "mean", streams.filter("period < 0").selectExpr("avg(label)").scalar()
    ).selectExpr(
        "count(label) AS test_rows",
        "avg(abs(label - prediction)) AS model_error",
        "avg(abs(label - mean)) AS constant_error",
    )
    txn = database.change()
    report_metrics(txn, "viewer_quality", metrics.withColumn("model_path", F.lit(path)))
    txn.commit()
    return scored.selectExpr(
        "stream_id", "viewers", "expm1(prediction) AS predicted_viewers"
    )
