"""Helpers to write small tables, read rows back and compare results."""

import os
import uuid
from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from castline.model import SCHEMAS
from castline.plain_sql import plain_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Maps DuckDB types to Spark SQL types. DuckDB widens integer sums to 128 bits (HUGEINT).
SQL_TYPES = {
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


def arrow_table(table_name, rows):
    """Build an Arrow table with the table's declared schema. Rows are dicts, or tuples in column order."""
    return _arrow_rows(SCHEMAS[table_name], rows)


def frame(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and rows given as tuples or dicts."""
    return spark.createDataFrame(_arrow_rows(schema, rows), schema)


def _arrow_rows(schema, rows):
    columns = (column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        (column, ARROW_TYPES[column_type]) for column, column_type in columns
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir, table_name):
    """Read a table's rows as named tuples without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    row_type = namedtuple(table_name, table.column_names)
    return [row_type(**record) for record in table.to_pylist()]


def ids(data_dir, table_name):
    """Return a table's serial keys in ascending order."""
    return sorted(row[0] for row in read_stored_rows(data_dir, table_name))


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def _run_plain_sql_with_types(job, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if files := [path] if path.is_file() else list(path.glob("*.parquet")):
                connection.read_parquet(list(map(str, files))).create_view(path.stem)
        result = connection.sql(plain_sql(job))
        return (
            result.columns,
            [SQL_TYPES[str(dtype)] for dtype in result.types],
            result.fetchall(),
        )


def run_plain_sql(job, data_dir):
    """Run a job's plain SQL in DuckDB and return the column names and rows."""
    columns, _, rows = _run_plain_sql_with_types(job, data_dir)
    return columns, rows


def assert_matches_plain_sql(result_df, job, data_dir):
    columns, types, rows = _run_plain_sql_with_types(job, data_dir)
    assert result_df.dtypes == list(zip(columns, types, strict=True))
    assert to_multiset(result_df) == to_multiset(rows)


def assert_proportion(successes, trials, probability):
    """Assert that `successes` is within five standard deviations of its binomial expectation."""
    assert (
        abs(successes - trials * probability)
        <= 5 * (trials * probability * (1 - probability)) ** 0.5
    )


def assert_uniform_over(samples, population):
    """Assert that each decile of the population receives a proportional share of the samples."""
    decile_by_value = {
        value: 10 * rank // len(population)
        for rank, value in enumerate(sorted(population))
    }
    counts = Counter(decile_by_value[value] for value in samples)
    sizes = Counter(decile_by_value.values())
    for decile, size in sizes.items():
        assert_proportion(counts[decile], len(samples), size / len(population))


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_adaptive_execution(spark):
    """Return a new session with AQE and automatic broadcast joins disabled, so jobs must handle skew themselves."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def recorded_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(group_id, group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def largest_shuffle_read(spark, job_ids):
    """Return the maximum number of shuffle records read by any task in the given jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    summaries = (
        context.statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    )
    return max(
        summary.get().shuffleReadMetrics().readRecords().head()
        for summary in summaries
        if summary.isDefined()
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plan text of the block's most recent queries."""
    job_description, plans = uuid.uuid4().hex, []
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    max_executions = 200
    recent_executions = store.executionsList(
        max(store.executionsCount() - max_executions, 0), max_executions
    )
    queries = (
        recent_executions.apply(index) for index in range(recent_executions.size())
    )
    plans += [
        query.physicalPlanDescription()
        for query in queries
        if query.description() == job_description
    ]
