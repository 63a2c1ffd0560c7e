"""Writing all standard reports for one state of the data."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castline.defaults import AS_OF
from castline.operators.combining import union_all
from castline.plans.reports.standard import STANDARD_REPORTS
from castline.session import run_concurrently
from castline.sources.database import working_copy
from castline.sources.folders import Folder
from castline.sources.scratch import new_output_folder


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: date = AS_OF,
    parameters: dict[str, dict] | None = None,
) -> DataFrame:
    """Write each standard report to the plain Parquet folder `<target>/<report>`, and count what it holds there.

    `parameters` maps a report's name to its arguments. All reports read one snapshot, even if a load is published
    meanwhile. They are moved into place only once all are written, so a failing report leaves the earlier output as it
    was. That output is not deleted but moved to `<target>/_runs/<run>/replaced`.
    """
    parameters = parameters or {}
    names = [report.__name__ for report in STANDARD_REPORTS]
    if unknown := set(parameters) - set(names):
        raise ValueError(f"There is no report named {', '.join(sorted(unknown))}.")
    snapshot_dir = working_copy(spark, data_dir, None).root
    root = (target or new_output_folder(spark)).rstrip("/")
    run = f"{root}/_runs/{uuid.uuid4().hex}"

    def write(report: Callable[..., DataFrame]) -> StructType:
        dated = {"as_of": as_of} if "as_of" in signature(report).parameters else {}
        rows = report(
            spark, snapshot_dir, **dated | parameters.get(report.__name__, {})
        )
        rows.write.parquet(f"{run}/new/{report.__name__}")
        return rows.schema

    written = {}
    for name, schema in zip(
        names, run_concurrently(spark, write, STANDARD_REPORTS), strict=True
    ):
        if (earlier := Folder(spark, f"{root}/{name}")).exists():
            earlier.move_to(f"{run}/replaced/{name}")
        Folder(spark, f"{run}/new/{name}").move_to(f"{root}/{name}")
        written[name] = spark.read.schema(schema).parquet(f"{root}/{name}")
    return union_all(
        written[name].selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"{len(written[name].columns)} AS column_count",
        )
        for name in names
    )
