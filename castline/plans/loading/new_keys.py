"""Validated inserts that assign new serial keys to their rows, as an application's inserts do."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import TABLES
from castline.operators.inserts import get_key_ranges
from castline.operators.offers import KeyUses, new_row_column
from castline.operators.ordering import ROW_NUMBER, with_running
from castline.operators.skew import salted_join
from castline.plans.loading.batches import BatchLoad
from castline.sources.database import read_tables, working_copy
from castline.sources.scratch import materialize

# Maps each serial key column to its table.
_TABLE_BY_SERIAL_KEY = {
    table.serial_key: name for name, table in TABLES.items() if table.serial_key
}


def _case_by_table_sql(expr_by_table: dict[str, str]) -> str:
    return f"CASE table_name {' '.join(f'WHEN {name!r} THEN {expr}' for name, expr in expr_by_table.items())} END"


def _pivot_keys(df: DataFrame, value_column: str, names: dict[str, str]) -> DataFrame:
    """Pivot `value_column` on `key` into one row per `row_no`. `names` maps each key to its output column."""
    return df.groupBy("row_no").agg(
        *(
            F.expr(f"max({value_column}) FILTER (WHERE key = '{key}') AS {name}")
            for key, name in names.items()
        )
    )


class NewKeyLoad(BatchLoad):
    """A batch load that treats incoming serial keys as placeholders, which may be null, duplicated or already in use.

    A foreign key resolves to the first row in its batch with that placeholder, falling back to the existing parent
    row. The load records every row's outcome and final keys in `load_keys`.
    """

    def run(self) -> DataFrame:
        """Run or resume the load, and return each row's outcome and keys."""
        super().run()
        return self._published("load_keys")

    def write(self, batches: DataFrame, names: Iterable[str]) -> None:
        """Assign serial keys to the committed rows, remap their foreign keys, and write them."""
        incoming_rows = self._offered.select("row_no", "batch_id", "table_name")
        row_outcomes = self._by_batch.join(
            incoming_rows, batches.select("batch_id", "outcome")
        )
        committed = row_outcomes.filter("outcome = 'committed'")
        # Safe to broadcast: `get_key_ranges` returns one row per table.
        assigned_ids = (
            with_running(
                committed.select("row_no", "table_name"),
                ["table_name"],
                ["row_no"],
                place=ROW_NUMBER,
            )
            .join(F.broadcast(get_key_ranges(self._database.tables)), "table_name")
            .selectExpr("row_no AS meant_row", "next_key + place - 1 AS new_id")
        )
        new_ids = _pivot_keys(
            salted_join(self._meanings, assigned_ids, "meant_row"),
            "new_id",
            {k: f"new_{k}" for k in _TABLE_BY_SERIAL_KEY},
        )
        rekeyed_rows = self._offered.join(
            materialize(committed.select("row_no").join(new_ids, "row_no", "left")),
            "row_no",
        ).withColumns(
            {key: F.coalesce(f"new_{key}", key) for key in _TABLE_BY_SERIAL_KEY}
        )
        self._change.append_by_table(
            rekeyed_rows, [name for name in TABLES if name in names]
        )

        def foreign_key_sql(index: int) -> str:
            fks_by_table = {
                name: table.foreign_keys[index:] for name, table in TABLES.items()
            }
            return _case_by_table_sql(
                {name: fks[0].name for name, fks in fks_by_table.items() if fks}
            )

        serial_key_sql = _case_by_table_sql(
            {name: key for key, name in _TABLE_BY_SERIAL_KEY.items()}
        )
        keys = rekeyed_rows.selectExpr(
            "row_no",
            f"{serial_key_sql} AS new_id",
            f"{foreign_key_sql(0)} AS first_parent",
            f"{foreign_key_sql(1)} AS second_parent",
        )
        self._record(
            "load_keys",
            lambda: row_outcomes.select("row_no", "table_name", "outcome").join(
                keys, "row_no", "left"
            ),
        )

    @cached_property
    def _meanings(self) -> DataFrame:
        """Map each (`row_no`, `key`) that resolves to an incoming row to its `meant_row`: itself or its parent."""
        key_map_by_table = {
            name: f"map({', '.join(f'{key!r}, {key}' for key in _TABLE_BY_SERIAL_KEY if key in table.columns)})"
            for name, table in TABLES.items()
        }
        key_values = materialize(
            self._offered.selectExpr(
                "row_no",
                "batch_id",
                "table_name",
                f"explode({_case_by_table_sql(key_map_by_table)}) AS (key, label)",
            )
        )
        is_own_key = f"key <=> {_case_by_table_sql({name: repr(key) for key, name in _TABLE_BY_SERIAL_KEY.items()})}"
        join_keys = ["batch_id", "key", "label"]
        first_rows = (
            key_values.filter(is_own_key)
            .groupBy(join_keys)
            .agg(F.expr("min(row_no) AS meant_row"))
        )
        references = salted_join(
            key_values.filter(f"NOT {is_own_key}"), first_rows, join_keys
        ).select("row_no", "key", "meant_row")
        return materialize(
            references.union(
                key_values.filter(is_own_key).select("row_no", "key", "row_no")
            )
        )

    @cached_property
    def _keys(self) -> KeyUses:
        referenced_rows = _pivot_keys(
            self._meanings,
            "meant_row",
            {key: new_row_column(key) for key in _TABLE_BY_SERIAL_KEY},
        )
        resolved = self._offered.join(referenced_rows, "row_no", "left")
        # A row with a null placeholder is still assigned a key, so the null is not a constraint violation.
        with_filled_keys = resolved.withColumns(
            {key: F.coalesce(key, new_row_column(key)) for key in _TABLE_BY_SERIAL_KEY}
        )
        return KeyUses.of(with_filled_keys, self._database.tables, new_keys=True)


def load_with_new_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Insert the valid batches with new serial keys, and return every row's outcome and final keys.

    Each table's committed rows are assigned keys in arrival order, starting after its largest existing key. Foreign
    keys to parents in the same batch are remapped; `first_parent` and `second_parent` follow the table's column order.
    `load_id` defaults to the identity of the input files, so reloading the same files is idempotent.
    """
    source = read_tables(spark, data_dir)
    database = working_copy(spark, data_dir, target)
    return NewKeyLoad(
        database,
        source["load_rows"],
        f"new keys {load_id or source.identity('load_rows')}",
    ).run()
