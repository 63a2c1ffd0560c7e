"""Bot classification for watched accounts, trained on moderator reviews.

Humans also flood, repeat messages and switch chats, so volume alone is a weak signal. Bots differ in behaviour: they
post at regular intervals, switch chats within seconds, and repeat one slogan with different casing and numbers.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.defaults import SEED
from castline.functions.times import micros_between
from castline.operators.ordering import number_rows
from castline.plans.learning.training import (
    area_under_roc,
    feature_vector,
    fit_and_save,
    report_metrics,
)
from castline.sources.database import Database, read_tables
from castline.sources.scratch import materialize

# Labelled accounts whose ID is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5

# Session timeout: longer gaps between messages do not count as pauses.
MAX_PAUSE_SECONDS = 1_800

# A pause is steady if it is within this factor of the previous pause, after adding one second to both.
STEADY_FACTOR = 1.5

# Minimum normalized length of a slogan. Excludes greetings and emotes, which humans also repeat.
MIN_SLOGAN_LETTERS = 16

# A verdict is disputed if the model assigns at least this probability to the opposite class.
DISPUTE_THRESHOLD = 0.8

FEATURES = (
    "held_lines",
    "long_share",
    "slogan_share",
    "variant_share",
    "log_pause",
    "steady_share",
    "hop_share",
)


def _compute_timing_features(lines: DataFrame) -> DataFrame:
    """Compute timing features, lagging by self-join because a window would put a whole account in one task."""
    sort_cols = ["user_id", "timestamp", "message_id"]
    numbered = with_lags = number_rows(
        lines.select(*sort_cols, "chat_id"), sort_cols, "number"
    )
    for offset, name in enumerate(["last", "second_last"], start=1):
        lagged = numbered.selectExpr(
            "user_id",
            f"number + {offset} AS number",
            f"struct(timestamp, chat_id) AS {name}",
        )
        with_lags = with_lags.join(lagged, ["user_id", "number"], "left")
    spans = {
        "pause": ("last.timestamp", "timestamp"),
        "last_pause": ("second_last.timestamp", "last.timestamp"),
    }
    gaps = {
        name: micros_between(*map(F.col, span)) / 1e6 for name, span in spans.items()
    }
    pauses = with_lags.withColumns(
        {
            name: F.when(seconds <= MAX_PAUSE_SECONDS, seconds)
            for name, seconds in gaps.items()
        }
    )
    return pauses.groupBy("user_id").agg(
        F.expr("avg(log1p(pause)) AS log_pause"),
        F.expr(
            f"avg(int(abs(log1p(pause) - log1p(last_pause)) < ln({STEADY_FACTOR}))) AS steady_share"
        ),
        F.expr(
            "avg(int(chat_id <> last.chat_id)) FILTER (WHERE pause IS NOT NULL) AS hop_share"
        ),
    )


def _compute_repetition_features(lines: DataFrame) -> DataFrame:
    """Compute repetition features from messages normalized to lowercase letters.

    Only hashes of the text are shuffled, and counts are pre-aggregated by exact text.
    """
    letters = F.regexp_replace(F.lower("message_text"), r"\P{L}+", "")
    text_cols = [
        F.xxhash64(letters).alias("wording"),
        (F.length(letters) >= MIN_SLOGAN_LETTERS).alias("is_long"),
    ]
    return (
        lines.groupBy("user_id", F.xxhash64("message_text"), *text_cols)
        .count()
        .groupBy("user_id", "wording", "is_long")
        .agg(F.expr("sum(count) AS uses"), F.expr("count(*) AS variants"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(uses) AS held_lines"),
            F.expr("sum(if(is_long, uses, 0)) / sum(uses) AS long_share"),
            F.expr(
                "sum(if(is_long AND uses > 1, uses, 0)) / sum(uses) AS slogan_share"
            ),
            F.expr("sum(if(is_long, variants - 1, 0)) / sum(uses) AS variant_share"),
        )
    )


def compute_author_features(lines: DataFrame) -> DataFrame:
    """Return `user_id` and the `FEATURES` for each author of the given chat messages.

    `long_share` is the fraction of messages long enough to be a slogan, `slogan_share` the fraction that are repeated
    slogans, and `variant_share` the fraction that are new variants of a slogan.

    `steady_share` is the fraction of pauses similar to the previous one, `hop_share` the fraction that end in a
    different chat, and `log_pause` their mean ln(1 + seconds). These are null if there are too few pauses. Timestamp
    ties are broken by `message_id`.
    """
    return _compute_repetition_features(lines).join(
        _compute_timing_features(lines), "user_id"
    )


def classify_watched_accounts(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, target: str | None = None
) -> DataFrame:
    """Predict the bot probability of each account in `held_messages`, using `account_reviews` as labels.

    Moderators can prioritize unreviewed accounts by `bot_probability` and recheck `disputed` verdicts. Only Human and
    Bot verdicts are used for training, and unknown users are excluded. The random forest is saved under `bot_model`.
    `bot_quality` compares its test AUC with a baseline that ranks by message count.
    """
    tables = read_tables(spark, data_dir)
    examples = materialize(
        compute_author_features(tables["held_messages"])
        .join(tables["users"], "user_id", "left_semi")
        .join(tables["account_reviews"].select("user_id", "verdict"), "user_id", "left")
        .selectExpr(
            "*", "CASE verdict WHEN 'Bot' THEN 1D WHEN 'Human' THEN 0D END AS label"
        )
        .selectExpr(
            "*",
            f"if(label IS NULL, 'unlabelled', if(user_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')) AS split",
        )
    ).select("*", feature_vector(FEATURES))
    # Add one all-zero example with a neutral label so the model can be fitted even if there are no reviews.
    prior = spark.range(1, numPartitions=1).select(
        feature_vector("0" for _ in FEATURES), F.lit(0.5)
    )
    train_df = (
        examples.filter("split = 'train'").select("features", "label").union(prior)
    )

    # A leaf's mean label is its fraction of bots. The minimum leaf size limits the impact of one mislabelled account.
    forest = RandomForestRegressor(
        numTrees=40, maxDepth=6, minInstancesPerNode=5, bootstrap=False, seed=seed
    )
    database = Database(spark, target)
    model, path = fit_and_save(
        forest.setPredictionCol("bot_probability"), train_df, database, "bot_model"
    )
    scored = model.transform(examples)

    test_df = scored.filter("split = 'test'").selectExpr(
        "label", "bot_probability AS model", "held_lines AS volume"
    )
    metrics = area_under_roc(test_df, "label", ["model", "volume"])
    txn = database.change()
    report_metrics(txn, "bot_quality", metrics.withColumn("model_path", F.lit(path)))
    txn.commit()
    disputed_sql = f"coalesce(abs(bot_probability - label) >= {DISPUTE_THRESHOLD}, false) AS disputed"
    return scored.selectExpr(
        "user_id", "verdict", "split", "bot_probability", disputed_sql, *FEATURES
    )
