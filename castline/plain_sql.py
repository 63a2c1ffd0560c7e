"""Reference SQL that defines the expected output of each job.

A job's query is in the `sql` directory next to its code. It targets DuckDB, reads views named after the tables
and favors simplicity over scalability. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def plain_sql(job: Callable) -> str | None:
    """Return a job's reference query, or None if its output is random, model-based or approximate."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
