"""Constraint validation for incoming rows in the `load_rows` format.

Each incoming row has a `row_no` (arrival order), a `batch_id`, a target `table_name`, an array of `omitted`
column names, and the columns of all tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.model import TABLES, Table
from castline.operators.combining import union_all
from castline.operators.constraints import row_violations_sql
from castline.operators.inserts import with_defaults, trim_varchar_columns
from castline.operators.skew import SaltPlan
from castline.sources.scratch import materialize


def filter_by_target_table(incoming: DataFrame, table: Table) -> DataFrame:
    """Return the rows whose `table_name` exactly matches the table's name."""
    return incoming.filter(f"table_name = '{table.name}'")


def prepare_incoming_rows(incoming: DataFrame) -> DataFrame:
    """Fill defaults for omitted columns and trim excess trailing spaces before any validation runs."""
    defaults = {
        column: value
        for table in TABLES.values()
        for column, value in table.defaults.items()
    }
    max_lengths = {
        column: max_length
        for table in TABLES.values()
        for column, max_length in table.max_lengths.items()
    }
    return trim_varchar_columns(
        with_defaults(incoming, defaults, "omitted"), max_lengths
    )


def check_row_rules() -> Column:
    """Return an array column of row-level constraint violations, most severe first."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN {row_violations_sql(table)}"
        for table in TABLES.values()
    )
    return F.expr(f"CASE table_name {cases} ELSE array('unknown_table') END")


# (table name, columns) for every primary key and unique constraint. `slot` is the index into this list.
_UNIQUE_KEYS = [
    (table.name, columns)
    for table in TABLES.values()
    for columns in (table.key, *((column,) for column in table.unique_columns))
]

# Common encoding of key values. IDs go in `number`; other values go in `text`, hashed into `number` for fast sorting.
_KEY_VALUE_COLUMNS = ["number", "text", "slot"]


def new_row_column(key: str) -> str:
    """Return the name of the column holding the `row_no` that `key` references in a load with new keys.

    The column is null when `key` references an existing row.
    """
    return f"{key}_row"


def _constraint_key_sql(
    kind: str, key_table: Table, columns: tuple[str, ...], new_keys: bool
) -> str:
    def id_and_marker_sql(column: str) -> tuple[str, str]:
        row_col = new_row_column(column)
        return (
            (f"coalesce({row_col}, {column})", f"if({row_col} IS NULL, '', 'new')")
            if new_keys
            else (column, "''")
        )

    types = [field.type for field in key_table.fields if field.name in columns]
    if types == ["bigint"]:
        number_sql, text_sql = id_and_marker_sql(columns[0])
    else:
        text_sql = (
            columns[0]
            if types == ["string"]
            else " || ',' || ".join(" || ".join(id_and_marker_sql(c)) for c in columns)
        )
        number_sql = f"xxhash64({text_sql})"
    key_index = _UNIQUE_KEYS.index((key_table.name, columns))
    rule_sql = f"'{kind}' AS kind, '{kind}:{','.join(columns)}' AS rule"
    return f"struct({rule_sql}, {number_sql} AS number, {text_sql} AS text, {key_index} AS slot)"


def _unique_keys_sql(table: Table, new_keys: bool = False) -> list[str]:
    unique_exprs = (
        _constraint_key_sql("unique", table, (column,), new_keys)
        for column in table.unique_columns
    )
    return [
        _constraint_key_sql("primary_key", table, table.key, new_keys),
        *unique_exprs,
    ]


def _foreign_keys_sql(table: Table, new_keys: bool) -> list[str]:
    return [
        _constraint_key_sql("foreign_key", TABLES[fk.parent], (fk.name,), new_keys)
        for fk in table.foreign_keys
    ]


@dataclass(frozen=True)
class KeyUses:
    """Validation inputs extracted from a load in one pass, so a single join checks a constraint across all tables.

    Each row of `uses` is one key value of an incoming row, with `kind` set to `primary_key`, `unique` or
    `foreign_key`. The existing tables are read once, to flag primary and unique keys that already exist and to drop
    foreign keys that already resolve. All later checks scale with the size of the load, not the database.
    """

    rows: DataFrame
    """`row_no`, `batch_id`, `table_name` and the row-level violations (`broken`) of each incoming row."""

    uses: DataFrame
    by_value: SaltPlan

    @classmethod
    def of(
        cls,
        incoming: DataFrame,
        tables: Mapping[str, DataFrame],
        new_keys: bool = False,
    ) -> KeyUses:
        """Extract the key values of a load. With `new_keys`, `incoming` needs a `new_row_column` per serial key."""
        cases = " ".join(
            f"WHEN '{name}' THEN array({', '.join(_unique_keys_sql(table, new_keys) + _foreign_keys_sql(table, new_keys))})"
            for name, table in TABLES.items()
        )
        metadata_cols = ["row_no", "batch_id", "table_name"]
        rows = materialize(
            incoming.select(
                *metadata_cols,
                check_row_rules().alias("broken"),
                F.expr(f"CASE table_name {cases} END AS uses"),
            )
        )
        incoming_keys = rows.selectExpr(*metadata_cols, "inline(uses)").dropna(
            subset=_KEY_VALUE_COLUMNS
        )
        salt_plan = SaltPlan.of(incoming_keys, _KEY_VALUE_COLUMNS)
        existing_keys = union_all(
            tables[name].selectExpr(
                f"inline(array({', '.join(_unique_keys_sql(table))}))"
            )
            for name, table in TABLES.items()
        )
        # Unlike an outer or anti join, an inner join lets Spark broadcast a small load and avoid shuffling the tables.
        matched_keys = (
            existing_keys.join(
                incoming_keys.select(_KEY_VALUE_COLUMNS).distinct(), _KEY_VALUE_COLUMNS
            )
            .selectExpr(*_KEY_VALUE_COLUMNS, "true AS is_stored")
            .distinct()
        )
        flagged_keys = salt_plan.join(incoming_keys, matched_keys, "left").filter(
            "kind <> 'foreign_key' OR is_stored IS NULL"
        )
        return cls(rows.drop("uses"), materialize(flagged_keys), salt_plan)

    def without(self, rejected: DataFrame) -> KeyUses:
        """Exclude the keys of `rejected` rows by `row_no`, so they neither conflict nor satisfy foreign keys."""
        return replace(
            self, uses=self.uses.join(rejected.select("row_no"), "row_no", "left_anti")
        )

    def orphans(self, condition: str = "true", within: Sequence[str] = ()) -> DataFrame:
        """Return foreign keys matching `condition` with no parent in the database or the same `within` group."""
        foreign_keys = self.uses.filter(f"kind = 'foreign_key' AND ({condition})")
        parent_keys = (
            self.uses.filter("kind = 'primary_key'")
            .select(*_KEY_VALUE_COLUMNS, *within)
            .distinct()
        )
        return self.by_value.join(foreign_keys, parent_keys, "left_anti", also=within)

    def repeats(self, condition: str = "true", within: Sequence[str] = ()) -> DataFrame:
        """Return duplicates among the primary and unique keys matching `condition`.

        A key is a duplicate if it is already stored or appears earlier in the same `within` group.
        """
        unique_keys = self.uses.filter(f"kind <> 'foreign_key' AND ({condition})")
        first_occurrences = (
            unique_keys.filter("is_stored IS NULL")
            .groupBy(*_KEY_VALUE_COLUMNS, *within)
            .agg(F.expr("min(row_no) AS row_no"))
        )
        # Join back on row number rather than key value to avoid skew from heavily duplicated values.
        return unique_keys.join(first_occurrences, ["row_no", "slot"], "left_anti")

    def clashes(
        self, excluded_batches: DataFrame, batch_salt_plan: SaltPlan
    ) -> DataFrame:
        """Return `clashes` deltas that sum, per `batch_id`, to the number of key conflicts with lower batch IDs.

        Every primary or unique key of `excluded_batches` counts as a conflict and blocks no other batch. Any batch
        that contains a duplicate key must be in `excluded_batches`.
        """
        unique_keys = self.uses.filter("kind <> 'foreign_key'")
        eligible_keys = batch_salt_plan.join(
            unique_keys, excluded_batches.select("batch_id").distinct(), "left_anti"
        )
        first_batches = eligible_keys.groupBy(_KEY_VALUE_COLUMNS).agg(
            F.expr("min(batch_id) AS batch_id")
        )
        return unique_keys.selectExpr("batch_id", "1 AS clashes").union(
            first_batches.selectExpr("batch_id", "-1")
        )
