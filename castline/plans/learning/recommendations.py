"""Channel recommendations based on subscription history."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.functions.times import start_of_day
from castline.operators.ordering import ROW_NUMBER, RunningAggregate, with_running
from castline.operators.ranking import top_per_group
from castline.operators.skew import (
    KEYS_PER_TASK,
    SaltPlan,
    KeyAggregates,
    force_sort_merge_join,
)
from castline.plans.learning.training import report_metrics
from castline.session import shuffle_partitions
from castline.sources.database import Database, read_tables
from castline.sources.scratch import materialize, materialize_counted

# Pseudo-count added to each channel's subscribers, so that tiny channels do not produce high-confidence rules.
CONFIDENCE_PRIOR = 5

# Rank sequences are generated in pages of this size to avoid large arrays in a single row.
PAGE_SIZE = 1_000

# Key of the global popularity list, which applies to every user. Other lists are keyed by their source channel.
_POPULAR_LIST_KEY = "named_struct('known', bigint(NULL))"


def _rank_candidates(followed: DataFrame, user_count: int) -> DataFrame:
    """Build ranked candidate lists with columns `list`, `rank`, `channel_id` and `score`.

    A channel's list contains all channels that users subscribed to immediately before or after it. A subscription has
    at most two neighbours in its user's history, so the total size is linear in the number of subscriptions.
    """
    audience_sizes = KeyAggregates.of(followed, "channel_id", "audience")
    share_sql = f"audience / {max(user_count, 1)}"
    previous = RunningAggregate("max", "struct(since, channel_id)", "before")
    transitions = (
        with_running(followed, ["user_id"], ["since", "channel_id"], previous=previous)
        .selectExpr("previous.channel_id AS earlier", "channel_id AS later")
        .dropna()
        .selectExpr("stack(2, earlier, later, later, earlier) AS (channel_id, next)")
        .groupBy("channel_id", "next")
        .count()
    )
    rules = audience_sizes.attach(transitions).selectExpr(
        "struct(channel_id AS known) AS list",
        "next AS channel_id",
        f"count / (audience + {CONFIDENCE_PRIOR}) AS confidence",
    )
    scored = audience_sizes.attach(rules).selectExpr(
        "list", "channel_id", f"confidence + {share_sql} AS score"
    )
    candidates = scored.union(
        audience_sizes.table.selectExpr(_POPULAR_LIST_KEY, "channel_id", share_sql)
    ).withColumn("loss", -F.col("score"))
    return materialize(
        with_running(
            candidates, ["list"], ["loss", "channel_id"], rank=ROW_NUMBER
        ).drop("loss")
    )


def _top_unfollowed_channels(
    user_lists: DataFrame,
    ranked_lists: DataFrame,
    users: DataFrame,
    followed: DataFrame,
    count: int,
) -> DataFrame:
    """Return each user's top `count` channels not yet followed, across their candidate lists in `user_lists`.

    The first pass joins the head of each list as a single array. The second scans further only if the list's next
    channel could still enter the user's top `count`, and only as deep as needed to skip channels they already follow.
    """
    key_cols = ["user_id", "channel_id"]
    head_size = 2 * count
    salt_plan = SaltPlan.of(user_lists, "list")
    num_partitions = max(
        shuffle_partitions(user_lists.sparkSession),
        ceil(user_lists.count() * head_size / KEYS_PER_TASK),
    )

    def select_top_unfollowed(candidates: DataFrame) -> DataFrame:
        unfollowed = (
            candidates.unionByName(
                followed.select(key_cols).dropna(), allowMissingColumns=True
            )
            .repartition(num_partitions, *key_cols)
            .groupBy(key_cols)
            .agg(
                F.expr("max(score) AS score"),
                F.expr("max(score IS NULL) AS is_followed"),
            )
            .filter("NOT is_followed")
            .drop("is_followed")
        )
        return top_per_group(
            unfollowed, ["user_id"], [F.desc("score"), "channel_id"], count
        )

    list_heads = materialize(
        ranked_lists.groupBy("list").agg(
            F.expr(
                f"collect_list(struct(channel_id, score)) FILTER (WHERE rank <= {head_size:d}) AS head"
            ),
            F.expr(
                f"min(struct(-score AS loss, channel_id)) FILTER (WHERE rank > {head_size:d}) AS next"
            ),
            F.expr("count(*) AS length"),
        )
    )
    initial_top = materialize(
        select_top_unfollowed(
            salt_plan.merge(user_lists, list_heads).selectExpr(
                "user_id", "inline(head)"
            )
        )
    )
    cutoffs = initial_top.filter(f"place = {count:d}").selectExpr(
        "user_id", "struct(-score AS loss, channel_id) AS bar"
    )
    tail_ranks = (
        salt_plan.merge(user_lists, list_heads.dropna(subset="next").drop("head"))
        .join(
            force_sort_merge_join(
                materialize(
                    users.join(force_sort_merge_join(cutoffs), "user_id", "left")
                )
            ),
            "user_id",
        )
        .selectExpr("*", f"least(length, channels + {count:d}) AS last")
        .filter(f"last > {head_size:d} AND (bar IS NULL OR next < bar)")
        .selectExpr(
            "*", f"explode(sequence({head_size + 1:d}, last, {PAGE_SIZE})) AS first"
        )
        .selectExpr(
            "user_id",
            "list",
            f"explode(sequence(first, least(first + {PAGE_SIZE - 1}, last))) AS rank",
        )
    )
    tail_candidates = salt_plan.merge(tail_ranks, ranked_lists, also=["rank"])
    return select_top_unfollowed(
        initial_top.select(*key_cols, "score").union(
            tail_candidates.select(*key_cols, "score")
        )
    )


def _compute_hit_rates(
    test_df: DataFrame, users: DataFrame, followed: DataFrame, **suggestions: DataFrame
) -> DataFrame:
    """Compute each method's hit rate over known users who subscribed to a new channel in the test period.

    A user counts as a hit if the method recommended at least one of their new channels.
    """
    key_cols = ["user_id", "channel_id"]
    new_follows = (
        test_df.select(key_cols)
        .distinct()
        .join(force_sort_merge_join(followed), key_cols, "left_anti")
    )
    for method, suggested in suggestions.items():
        new_follows = new_follows.join(
            force_sort_merge_join(suggested.selectExpr(*key_cols, f"1 AS {method}")),
            key_cols,
            "left",
        )
    return (
        new_follows.groupBy("user_id")
        .agg(
            *(
                F.expr(f"coalesce(max({method}), 0) AS {method}")
                for method in suggestions
            )
        )
        .join(force_sort_merge_join(users), "user_id", "left_semi")
        .selectExpr(
            "count(*) AS test_users",
            *(f"avg({method}) AS {method}_hit_share" for method in suggestions),
        )
    )


def recommend_channels(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = date(2024, 8, 1),
    count: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Recommend the top `count` new channels for each user who subscribed before `learn_before`.

    The model mines association rules from consecutive subscriptions, without pruning. A channel's score is its share
    of all users plus the highest confidence of any rule leading to it from a channel the user follows. Results are
    exact, without cross joining users with all channels or with all rules of a popular channel.

    Recommendations are written to `channel_suggestions`. Later subscriptions are used only for evaluation against a
    popularity baseline, reported in `suggestion_quality`.
    """
    subscriptions = read_tables(spark, data_dir)["subscriptions"]
    key_cols = ["user_id", "channel_id"]
    is_train = F.col("subscription_date") < start_of_day(learn_before)
    followed = materialize(
        subscriptions.filter(is_train)
        .groupBy(key_cols)
        .agg(F.expr("min(subscription_date) AS since"))
    )
    users, user_count = materialize_counted(
        followed.groupBy("user_id").agg(F.expr("count(*) AS channels"))
    )
    ranked_lists = _rank_candidates(followed, user_count)

    baseline_user_lists = users.selectExpr("user_id", f"{_POPULAR_LIST_KEY} AS list")
    user_lists = baseline_user_lists.union(
        followed.selectExpr("user_id", "struct(channel_id AS known)")
    )
    top_channels = _top_unfollowed_channels(
        user_lists, ranked_lists, users, followed, count
    )

    txn = Database(spark, target).change()
    suggestions = txn.replace(
        "channel_suggestions",
        top_channels.select("user_id", "place", "channel_id", "score"),
    )
    baseline = _top_unfollowed_channels(
        baseline_user_lists,
        ranked_lists.filter("list.known IS NULL"),
        users,
        followed,
        count,
    )
    metrics = _compute_hit_rates(
        subscriptions.filter(~is_train),
        users,
        followed,
        model=suggestions,
        popularity=baseline,
    )
    report_metrics(txn, "suggestion_quality", metrics)
    txn.commit()
    return suggestions
