"""Creating accounts from sign-up requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import USERS
from castline.operators.combining import filter_by_batch_keys
from castline.operators.constraints import build_row_rules
from castline.operators.inserts import with_serial_keys, trim_varchar_columns
from castline.operators.skew import SaltPlan
from castline.operators.uniqueness import (
    SuffixFormat,
    resolve_conflicts_in_order,
    make_columns_unique,
)
from castline.sources.database import read_tables, working_copy
from castline.sources.scratch import materialize

ACCOUNT_SUFFIX_FORMATS = {
    "login": SuffixFormat(USERS.max_lengths["login"]),
    "email": SuffixFormat(USERS.max_lengths["email"], ending_from="@"),
}


def register_signups(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Create accounts for eligible sign-ups in request order, and return each request's outcome and `user_id`.

    A request is `invalid` if a value is missing or too long. It is `taken` if its email or login belongs to an
    existing user or to an earlier accepted request. All others are `accepted` and appended to the working copy.
    """
    database = working_copy(spark, data_dir, target)
    users = database.tables["users"]
    violation_exprs = [
        expr
        for rule, expr in build_row_rules(USERS).items()
        if rule != "not_null:user_id"
    ]
    signups = trim_varchar_columns(
        read_tables(spark, data_dir)["signups"].distinct(), USERS.max_lengths
    )
    requests = materialize(
        signups.withColumn("invalid", F.expr(" OR ".join(violation_exprs)))
    )

    candidates = requests.filter("NOT invalid")
    for column in USERS.unique_columns:
        candidates = SaltPlan.of(requests, column).join(
            candidates,
            filter_by_batch_keys(users, requests, column).select(column),
            "left_anti",
        )
    accepted = resolve_conflicts_in_order(
        candidates, "request_id", USERS.unique_columns
    )
    requests_with_ids = requests.join(
        with_serial_keys(accepted, "user_id", ["request_id"], users),
        "request_id",
        "left",
    )

    database.append(
        "users", requests_with_ids.filter("user_id IS NOT NULL").select(USERS.columns)
    )
    outcome_sql = "CASE WHEN invalid THEN 'invalid' WHEN user_id IS NULL THEN 'taken' ELSE 'accepted' END AS outcome"
    return requests_with_ids.selectExpr("request_id", outcome_sql, "user_id")


def _require_unique(requests: DataFrame, users: DataFrame) -> None:
    incoming, existing = (
        df.selectExpr(
            "stack(2, 'login', login, 'email', email) AS (column_name, value)",
            f"{is_new} AS is_new",
        )
        for df, is_new in ((requests, True), (users, False))
    )
    values = incoming.unionByName(filter_by_batch_keys(existing, incoming, "value"))
    conflict_flags = (
        values.dropna()
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) > 1 AND bool_or(is_new) AS clash"))
    )
    if conflict := conflict_flags.filter("clash").first():
        raise RuntimeError(f"A requested {conflict.column_name} is still not unique.")


def make_values_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a unique login and email for every request, changing only the values that conflict."""
    tables = read_tables(spark, data_dir)
    users = tables["users"]
    requests = materialize(
        tables["signups"].select("request_id", "login", "email").distinct()
    )
    suggestions = materialize(
        make_columns_unique(requests, ACCOUNT_SUFFIX_FORMATS, "request_id", users)
    )
    _require_unique(suggestions, users)
    return suggestions.select(
        "request_id", "login", "email", "login_changed", "email_changed"
    )
