"""Imputation of missing genres in the game catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.text import words
from castline.operators.ranking import first_per_group
from castline.operators.skew import KeyAggregates, salted_join
from castline.plans.learning.training import report_metrics
from castline.sources.database import working_copy
from castline.sources.scratch import materialize, materialize_with_metrics

# Labelled games whose ID is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5


def _compute_feature_weights(
    feature_counts: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compute the weight that one occurrence of a feature adds to a genre's score.

    Uses naive Bayes, smoothed by averaging per-genre and overall feature frequencies. Unobserved (feature, genre)
    pairs then have zero weight, so only observed pairs are needed.
    """
    pair_counts, metrics = materialize_with_metrics(
        feature_counts.join(train_df, "game_id")
        .groupBy("clue", "genre")
        .agg(F.expr("sum(occurrences) AS together")),
        total="coalesce(sum(together), 0)",
    )
    feature_totals = KeyAggregates.of(
        pair_counts, "clue", "genres", of_clue="sum(together)"
    )
    genre_totals = KeyAggregates.of(
        pair_counts, "genre", "clues", of_genre="sum(together)"
    )
    return feature_totals.attach(genre_totals.attach(pair_counts)).selectExpr(
        "clue",
        "genre",
        f"log1p((together / of_genre) / (of_clue / {metrics['total']})) AS weight",
    )


def infer_game_genres(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Predict the genre of each streamed game from the title words and channels of its streams.

    Writes two tables to the working copy: `games`, with only null genres imputed, and `genre_quality`, with the test
    accuracy. Games with no features seen in training fall back to the most frequent genre.
    """
    database = working_copy(spark, data_dir, target)
    tables = database.tables
    games = tables["games"].withColumn(
        "split",
        F.expr(
            f"if(genre IS NULL, 'unlabelled', if(game_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train'))"
        ),
    )
    train_df = games.filter("split = 'train'").select("game_id", "genre")
    game_streams = tables["stream_games"].join(tables["streams"], "stream_id")
    # The channel feature contains a space, so it cannot collide with a title word.
    feature = F.explode(
        F.array_append(words("stream_title"), F.expr("concat('channel ', channel_id)"))
    )
    feature_counts = materialize(
        game_streams.select("game_id", feature.alias("clue"))
        .groupBy("game_id", "clue")
        .agg(F.expr("count(*) AS occurrences"))
    )

    scores = (
        salted_join(
            feature_counts,
            materialize(_compute_feature_weights(feature_counts, train_df)),
            "clue",
        )
        .groupBy("game_id", F.expr("genre AS guess"))
        .agg(F.expr("sum(occurrences * weight) AS score"))
    )
    top_genre = (
        train_df.groupBy("genre")
        .count()
        .orderBy(F.desc("count"), "genre")
        .limit(1)
        .select("genre")
        .scalar()
    )
    predictions = materialize(
        game_streams.groupBy("game_id")
        .agg(F.expr("count(*) AS stream_count"))
        .join(games, "game_id")
        .join(
            first_per_group(scores, ["game_id"], [F.desc("score"), "guess"]),
            "game_id",
            "left",
        )
        .select(
            "game_id",
            "stream_count",
            "split",
            "genre",
            F.coalesce("guess", top_genre).alias("predicted_genre"),
        )
    )

    txn = database.change()
    scored_games = tables["games"].join(
        predictions.select("game_id", "predicted_genre"), "game_id", "left"
    )
    txn.replace(
        "games",
        scored_games.selectExpr(
            "game_id", "game_name", "coalesce(genre, predicted_genre) AS genre"
        ),
    )
    test_df = predictions.filter("split = 'test'")
    metrics = test_df.selectExpr(
        "count(*) AS test_games", "avg(int(genre = predicted_genre)) AS accuracy"
    )
    report_metrics(txn, "genre_quality", metrics)
    txn.commit()
    return predictions.drop("genre")
