"""Cascading and restricted deletes based on the declared foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.model import TABLES, Field, Table
from castline.operators.combining import union_all
from castline.operators.skew import SaltPlan
from castline.session import run_concurrently
from castline.sources.scratch import materialize


@dataclass(frozen=True)
class DeleteResult:
    """The outcome of delete requests. Each `request` is the key of a row targeted for deletion."""

    reached: dict[str, DataFrame]
    """Per table, `request` and the key of each row that the request would delete."""

    blockers: DataFrame
    """`request`, `table_name` and `blocking_rows` for each rejected request and table that blocks it."""

    survivors: dict[str, DataFrame]
    """The rows remaining in each affected table after the allowed deletes are applied."""


def _count_blocking_rows(
    df: DataFrame, foreign_keys: list[Field], affected: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows that reference anything a request would delete, counting each once per request."""
    if len(foreign_keys) == 1:
        counts = df.groupBy(foreign_keys[0].name).agg(
            F.expr("count(*) AS blocking_rows")
        )
        return counts.join(
            affected[foreign_keys[0].parent], foreign_keys[0].name
        ).select("request", "blocking_rows")
    # Pre-aggregating on several foreign keys would barely reduce the row count, so join directly and salt hot keys.
    salt_plans = run_concurrently(
        df.sparkSession, lambda fk: SaltPlan.of(df, fk.name), foreign_keys
    )
    for fk, plan in zip(foreign_keys, salt_plans, strict=True):
        df = plan.join(
            df,
            affected[fk.parent].withColumnRenamed("request", f"by_{fk.name}"),
            "left",
        )
    request_cols = ", ".join(f"by_{fk.name}" for fk in foreign_keys)
    return df.selectExpr(
        f"explode(array_distinct(array({request_cols}))) AS request",
        "1L AS blocking_rows",
    ).dropna()


def delete_where_allowed(
    tables: Mapping[str, DataFrame], table: Table, keys: DataFrame
) -> DeleteResult:
    """Try to delete each of `keys` as a separate atomic request.

    Deletes propagate through cascading foreign keys. Any other reference to an affected row
    blocks the request, which then changes nothing.
    """
    key = table.serial_key
    affected = {
        table.name: materialize(keys.selectExpr(f"{key} AS request", key).distinct())
    }
    blocker_dfs = [
        affected[table.name]
        .limit(0)
        .selectExpr("request", "'' AS table_name", "0L AS blocking_rows")
    ]
    for child in TABLES.values():
        foreign_keys = [fk for fk in child.foreign_keys if fk.parent in affected]
        if cascade_fks := [fk for fk in foreign_keys if fk.cascade]:
            dependent_dfs = (
                tables[child.name].join(affected[fk.parent], fk.name)
                for fk in cascade_fks
            )
            affected[child.name] = materialize(
                union_all(df.select("request", *child.key) for df in dependent_dfs)
            )
        if restrict_fks := [fk for fk in foreign_keys if not fk.cascade]:
            child_df = tables[child.name].select(
                sorted({*child.key, *(fk.name for fk in restrict_fks)})
            )
            counts = _count_blocking_rows(child_df, restrict_fks, affected)
            blocker_dfs.append(counts.withColumn("table_name", F.lit(child.name)))

    blockers = materialize(
        union_all(blocker_dfs)
        .groupBy("request", "table_name")
        .agg(F.expr("sum(blocking_rows) AS blocking_rows"))
    )
    remaining = {
        name: tables[name].join(
            df.join(blockers, "request", "left_anti"),
            list(TABLES[name].key),
            "left_anti",
        )
        for name, df in affected.items()
    }
    return DeleteResult(affected, blockers, remaining)


def delete_with_dependents(
    tables: Mapping[str, DataFrame], table: Table, keys: DataFrame
) -> dict[str, DataFrame]:
    """Delete `keys` and all direct and transitive dependents. Return the remaining rows of every table."""
    parents = {fk.parent for child in TABLES.values() for fk in child.foreign_keys}
    deleted_keys = {table.name: materialize(keys.select(*table.key).distinct())}
    remaining = {}
    for child in TABLES.values():
        df = tables[child.name]
        salt_plans = {
            fk.parent: SaltPlan.of(df, fk.name)
            for fk in child.foreign_keys
            if fk.parent in deleted_keys
        }
        if salt_plans and child.name in parents:
            dependent_dfs = (
                plan.join(df, deleted_keys[parent], "left_semi")
                for parent, plan in salt_plans.items()
            )
            deleted_keys[child.name] = materialize(
                union_all(dependent_dfs).select(*child.key)
            )
        if child is table:
            df = df.join(deleted_keys[table.name], list(table.key), "left_anti")
        for parent, plan in salt_plans.items():
            df = plan.join(df, deleted_keys[parent], "left_anti")
        remaining[child.name] = df.select(child.columns)
    return remaining
