"""Conflict resolution for rows that claim the same unique value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.functions.text import sql_string
from castline.operators.combining import filter_by_batch_keys, union_all
from castline.operators.graphs import find_component_roots
from castline.operators.ordering import ROW_NUMBER, with_running
from castline.operators.ranking import top_per_group
from castline.operators.skew import SaltPlan, KeyAggregates
from castline.session import run_concurrently
from castline.sources.scratch import (
    Workspace,
    materialize,
    materialize_counted,
    release,
)

# Number of attempts that may truncate a replacement's suffix to preserve a very long ending, such as an email domain.
_SHORT_SUFFIX_ATTEMPTS = 3

# An unpivoted cell: its column index and its value.
_CELL_COLUMNS = ["_column", "_value"]

# Maximum requests per connected component that a task processes in one pass.
_TANGLE_ROWS = 500_000


@dataclass(frozen=True)
class SuffixFormat:
    """The format of a replacement: the original value, `separator` and the row's key, truncated to `max_length`."""

    max_length: int = 255
    separator: str = "_"

    ending_from: str | None = None
    """Text from the last occurrence of this delimiter stays at the end, e.g. to preserve an email domain."""


def _with_candidate_values(
    pending: DataFrame, key: str, attempt: int, formats: Sequence[SuffixFormat]
) -> DataFrame:
    """Add `_new`: `_value` with the row's key inserted before its ending, truncated to fit the format of `_column`."""

    def by_column(literals: Iterable[str]) -> str:
        return f"array({', '.join(literals)})[_column]"

    max_length = by_column(f"{fmt.max_length:d}" for fmt in formats)
    delimiter = by_column(
        sql_string(fmt.ending_from) if fmt.ending_from else "string(NULL)"
        for fmt in formats
    )
    suffix = f"concat_ws({by_column(sql_string(fmt.separator) for fmt in formats)}, '', {key}, {attempt or 'NULL'})"
    ending = f"if(contains(_value, {delimiter}), concat({delimiter}, substring_index(_value, {delimiter}, -1)), '')"
    min_suffix_length = 1 if attempt < _SHORT_SUFFIX_ATTEMPTS else "length(_tag)"
    prefix = f"left(_value, least(length(_value), {max_length} - length(_tag)) - length(_ending))"
    return (
        pending.selectExpr("*", f"{suffix} AS _tag", f"{ending} AS _ending")
        .withColumn(
            "_ending",
            F.expr(
                f"if(length(_ending) + {min_suffix_length} <= {max_length}, _ending, '')"
            ),
        )
        .selectExpr(
            key,
            *_CELL_COLUMNS,
            f"substring(concat({prefix}, _tag, _ending), -{max_length}) AS _new",
        )
    )


def make_columns_unique(
    df: DataFrame,
    columns: Mapping[str, SuffixFormat],
    key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Make each of `columns` unique within `df` and against the same column of `existing`, without dropping rows.

    The row with the lowest `key` keeps a value that is not yet taken; all others get their key as a suffix.
    Replacements are also checked, and are regenerated on collision. Nulls are unchanged. Added `<column>_changed`
    columns flag the modified values. All columns are resolved together, so each attempt scans `existing` once.
    """
    unpivot_expr = (
        f"posexplode(array({', '.join(columns)})) AS ({', '.join(_CELL_COLUMNS)})"
    )
    pending = df.selectExpr(key, unpivot_expr).dropna(subset="_value")
    taken = (df.limit(0) if existing is None else existing).selectExpr(unpivot_expr)
    replacements = []
    for attempt in count():
        candidates = _with_candidate_values(
            pending, key, attempt, list(columns.values())
        )
        # The first attempt claims both the value and a replacement, so one scan of existing values is usually enough.
        stack_args = "1, 1, _new" if attempt else "2, 0, _value, 1, _new"
        claims = candidates.selectExpr(
            key, "_column", f"stack({stack_args}) AS (_choice, _value)"
        )
        reserved = filter_by_batch_keys(taken, claims, _CELL_COLUMNS).selectExpr(
            "NULL", "_column", "-1", "_value"
        )
        winners = (
            claims.union(reserved)
            .groupBy(_CELL_COLUMNS)
            .agg(F.expr(f"min(struct(_choice, {key})) AS _claim"))
        )
        accepted = winners.select("_column", "_claim.*").filter("_choice >= 0")
        choices = accepted.groupBy(key, "_column").agg(
            F.expr("min(_choice) AS _choice")
        )
        results, num_rejected = materialize_counted(
            candidates.join(choices, [key, "_column"], "left"), "_choice IS NULL"
        )
        replacements.append(
            results.filter("_choice = 1").select(key, "_column", "_new")
        )
        if not num_rejected:
            break
        pending = results.filter("_choice IS NULL").select(key, *_CELL_COLUMNS)
        taken = taken.union(results.select(_CELL_COLUMNS)).union(
            replacements[-1].drop(key)
        )
    for index, column in enumerate(columns):
        df = df.join(
            union_all(replacements).filter(f"_column = {index}"), key, "left"
        ).selectExpr(
            *(
                f"coalesce(_new, {name}) AS {name}" if name == column else name
                for name in df.columns
            ),
            f"_new IS NOT NULL AS {column}_changed",
        )
    return df


def make_unique(
    df: DataFrame,
    column: str,
    key: str,
    existing: DataFrame | None = None,
    **format_options: int | str | None,
) -> DataFrame:
    """Apply `make_columns_unique` to a single column, passing `format_options` to `SuffixFormat`."""
    return make_columns_unique(
        df, {column: SuffixFormat(**format_options)}, key, existing
    )


def _resolve_conflict_chains(
    requests: DataFrame, order: str, columns: Sequence[str]
) -> DataFrame:
    """Return the accepted requests in chains of single conflicts that start at a request with no earlier conflict.

    A request with no conflicting predecessor is accepted, and one with a single predecessor is accepted exactly when
    that one is rejected, so outcomes alternate along a chain. Pointer jumping doubles the distance to `ahead` in each
    iteration and tracks its parity in `odd`.
    """
    predecessors = (
        top_per_group(requests.select(order, column), [column], [order], 2).selectExpr(
            order,
            f"lag({order}) OVER (PARTITION BY {column} ORDER BY {order}) AS rival",
        )
        for column in columns
    )
    is_link = F.expr(
        f"count(*) = {len(columns)} AND min(rival) <=> max(rival) AS is_link"
    )
    chained = (
        union_all(predecessors)
        .groupBy(order)
        .agg(F.expr("min(rival) AS ahead"), is_link)
        .filter("is_link")
    )
    is_pending = "ahead IS NOT NULL"
    links, num_pending = materialize_counted(
        chained.selectExpr(order, "ahead", f"{is_pending} AS odd"), is_pending
    )
    while num_pending:
        previous = links
        # The inner join drops chains that lead to a request with multiple predecessors, since it has no link.
        jumps = previous.join(previous.toDF("ahead", "further", "further_odd"), "ahead")
        doubled = previous.filter("ahead IS NULL").union(
            jumps.selectExpr(order, "further", "odd <> further_odd")
        )
        links, num_pending = materialize_counted(doubled, is_pending)
        release(previous)
    return links.filter("NOT odd").select(order)


def _resolve_conflict_components(
    requests: DataFrame, order: str, columns: Sequence[str]
) -> DataFrame:
    """Process the first `_TANGLE_ROWS` requests of each connected component in order and return the accepted ones."""

    def accept_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, taken = None, set()
        for batch in batches:
            accepted_mask = []
            for component, *values in zip(
                *(batch[name].to_pylist() for name in ("_group", *columns)), strict=True
            ):
                if component != current_component:
                    current_component, taken = component, set()
                accepted_mask.append(taken.isdisjoint(enumerate(values)))
                if accepted_mask[-1]:
                    taken.update(enumerate(values))
            yield batch.select([order]).filter(pa.array(accepted_mask, pa.bool_()))

    with Workspace() as workspace:
        # Encode each value as the `order` of the first request that claims it.
        encoded = requests
        for column in columns:
            value_stats = KeyAggregates.of(
                requests, column, "_rivals", _first=f"min({order})"
            )
            workspace.adopt(value_stats.table)
            encoded = (
                value_stats.attach(encoded)
                .drop(column, "_rivals")
                .withColumnRenamed("_first", column)
            )
        encoded = workspace.table(encoded)
        edges = encoded.selectExpr(
            f"{order} AS source", f"explode(array({', '.join(columns)})) AS target"
        )
        components = workspace.adopt(find_component_roots(edges)).toDF(order, "_group")
        labeled = encoded.join(components, order, "left").withColumn(
            "_group", F.coalesce("_group", order)
        )
        earliest = with_running(labeled, ["_group"], [order], _place=ROW_NUMBER).filter(
            f"_place <= {_TANGLE_ROWS}"
        )
        sorted_requests = earliest.repartition("_group").sortWithinPartitions(
            "_group", order
        )
        return materialize(
            sorted_requests.mapInArrow(accept_in_order, requests.select(order).schema)
        )


def resolve_conflicts_in_order(
    requests: DataFrame, order: str, columns: Sequence[str]
) -> DataFrame:
    """Return `order` for the accepted requests, where each claims all of its non-null `columns` or none of them.

    A rejected request reserves nothing, so its other values stay available to later requests. Each pass resolves whole
    conflict chains using only joins, then removes the requests that conflict with accepted ones. This handles even a
    value or chain that covers a third of all requests.

    When most requests depend on several predecessors, no shortcut is known and a pass fails to halve the pending set.
    The next pass then processes a bounded number of requests per connected component sequentially. The result is the
    same as processing all requests sequentially.
    """
    # Deduplicate first: a duplicate request is always rejected, whatever the outcome of the original.
    pending, num_pending = materialize_counted(
        requests.groupBy(*columns).agg(F.min(order).alias(order))
    )
    accepted = [requests.select(order).limit(0)]
    resolver = _resolve_conflict_chains
    while num_pending:
        accepted.append(resolver(pending, order, columns))
        remaining = previous = pending
        winners = previous.join(accepted[-1], order, "left_semi")
        for salt_plan in run_concurrently(
            requests.sparkSession, partial(SaltPlan.of, previous), columns
        ):
            remaining = salt_plan.join(
                remaining, winners.select(salt_plan.key), "left_anti"
            )
        pending, num_remaining = materialize_counted(remaining)
        release(previous)
        is_stalled = (
            resolver is _resolve_conflict_chains and 2 * num_remaining > num_pending
        )
        resolver = (
            _resolve_conflict_components if is_stalled else _resolve_conflict_chains
        )
        num_pending = num_remaining
    return union_all(accepted)
