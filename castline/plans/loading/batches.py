"""Atomic, resumable batch loads."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.model import TABLES
from castline.operators.combining import union_all
from castline.operators.offers import KeyUses, prepare_incoming_rows
from castline.operators.skew import SaltPlan
from castline.session import run_concurrently
from castline.sources.database import Database, read_tables, working_copy


class BatchLoad:
    """Load incoming batches into a database in three steps: validate (`judge`), stage (`write`), commit (`publish`).

    Completed writes are checkpointed under `load_id`. A new `BatchLoad` with the same ID skips those writes, and is a
    no-op if the load was already committed. Validation results are also appended to `load_faults` and `load_batches`,
    tagged with the load ID.
    """

    def __init__(self, database: Database, incoming: DataFrame, load_id: str):
        self._database = database
        self._offered = prepare_incoming_rows(incoming)
        self._load_id = load_id
        self._change = database.change(load_id, resumable=True)

    def run(self) -> DataFrame:
        """Run any remaining steps and return each batch's outcome."""
        if not self._database.has_applied(self._load_id):
            self.write(self.judge(), TABLES)
            self.publish()
        return self._published("load_batches")

    def judge(self) -> DataFrame:
        """Record all constraint violations and return each batch's outcome.

        A batch with any invalid row is `invalid`. A valid batch is a `conflict` if a valid batch with a lower ID uses
        one of its keys or unique values, and `committed` otherwise.
        """
        steps = (
            lambda: self._record("load_faults", self._faults),
            lambda: self._by_batch,
        )
        violations, _ = run_concurrently(self._database.spark, call, steps)
        return self._record("load_batches", lambda: self._outcomes(violations))

    def write(self, batches: DataFrame, names: Iterable[str]) -> None:
        """Stage accepted rows for the named tables in one pass, parent tables first, without making them visible."""
        names, committed = set(names), batches.filter("outcome = 'committed'").select(
            "batch_id"
        )
        accepted_rows = self._by_batch.join(self._offered, committed, "left_semi")
        self._change.append_by_table(
            accepted_rows, [name for name in TABLES if name in names]
        )

    def publish(self) -> None:
        """Atomically commit all staged writes."""
        self._change.commit()

    def _published(self, name: str) -> DataFrame:
        return (
            self._database.tables[name]
            .filter(F.col("load_id") == self._load_id)
            .drop("load_id")
        )

    def _record(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return self._change.append(
            name, lambda: build_df().withColumn("load_id", F.lit(self._load_id))
        )

    @cached_property
    def _keys(self) -> KeyUses:
        return KeyUses.of(self._offered, self._database.tables)

    @cached_property
    def _by_batch(self) -> SaltPlan:
        return SaltPlan.of(self._offered, "batch_id")

    def _faults(self) -> DataFrame:
        id_cols = ["row_no", "batch_id", "table_name"]
        row_violations = self._keys.rows.selectExpr(*id_cols, "explode(broken) AS rule")
        key_violations = self._keys.orphans(within=["batch_id"]).unionByName(
            self._keys.repeats(within=["batch_id"])
        )
        return row_violations.union(key_violations.select(*id_cols, "rule"))

    def _outcomes(self, violations: DataFrame) -> DataFrame:
        outcome_sql = "CASE WHEN bad_rows > 0 THEN 'invalid' WHEN clashes > 0 THEN 'conflict' ELSE 'committed' END"
        return (
            self._keys.rows.selectExpr(
                "batch_id", "1 AS offered_rows", "0 AS bad_rows", "0 AS clashes"
            )
            .union(
                violations.select("batch_id", "row_no")
                .distinct()
                .selectExpr("batch_id", "0", "1", "0")
            )
            .union(
                self._keys.clashes(violations, self._by_batch).selectExpr(
                    "batch_id", "0", "0", "clashes"
                )
            )
            .groupBy("batch_id")
            .agg(
                *(
                    F.expr(f"sum({column}) AS {column}")
                    for column in ("offered_rows", "bad_rows", "clashes")
                )
            )
            .selectExpr(
                "batch_id", "offered_rows", "bad_rows", f"{outcome_sql} AS outcome"
            )
            .selectExpr(
                "*", "if(outcome = 'committed', offered_rows, 0) AS written_rows"
            )
        )


def validated_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load batches that pass validation into a working copy and return each batch's outcome.

    By default, `load_id` is derived from the input files, so reloading the same files is idempotent.
    """
    source = read_tables(spark, data_dir)
    database = working_copy(spark, data_dir, target)
    return BatchLoad(
        database, source["load_rows"], load_id or source.identity("load_rows")
    ).run()


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_after: str = "channels",
    target: str | None = None,
) -> DataFrame:
    """Simulate recovery: interrupt a load after a table, resume it, rerun it, and count visible rows at each stage."""
    source = read_tables(spark, data_dir)
    root = working_copy(spark, data_dir, target).root
    load_id = source.identity("load_rows")

    def open_load() -> BatchLoad:
        return BatchLoad(Database(spark, root), source["load_rows"], load_id)

    snapshots = {"rows_before": read_tables(spark, root)}
    partial_load = open_load()
    table_order = list(TABLES)
    partial_load.write(
        partial_load.judge(), table_order[: table_order.index(stop_after) + 1]
    )
    snapshots["rows_while_stopped"] = read_tables(spark, root)
    for stage in ("rows_after_restart", "rows_after_repeat"):
        open_load().run()
        snapshots[stage] = read_tables(spark, root)

    counts = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"'{stage}' AS moment", "count(*) AS row_count"
        )
        for stage, tables in snapshots.items()
        for name in TABLES
    )
    return (
        counts.groupBy("table_name").pivot("moment", list(snapshots)).sum("row_count")
    )
