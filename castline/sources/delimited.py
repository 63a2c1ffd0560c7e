r"""Read and write tab-delimited text in PostgreSQL's `COPY` format.

Null is `\N`, and backslashes, tabs and line breaks are escaped. Unlike quoted CSV, every row is exactly one
line, so files of any size are splittable across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castline.functions.text import sql_string
from castline.model import Field, Table

NULL = r"\N"
SEPARATOR = "\t"

# Control characters and their escape sequences.
ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\v": r"\v", "\f": r"\f", "\r": r"\r"}

# Placeholder for an escaped backslash during decoding. The octal form does not end in a backslash, so it
# cannot combine with the next character and be misread as another escape sequence.
OCTAL_BACKSLASH = r"\134"

_ENCODING = [("\\", r"\\"), *ESCAPES.items()]
_DECODING = [
    (r"\\", OCTAL_BACKSLASH),
    *((escape, char) for char, escape in ESCAPES.items()),
    (OCTAL_BACKSLASH, "\\"),
]


def _replace_all(expr: str, replacements: list[tuple[str, str]]) -> str:
    for old, new in replacements:
        expr = f"replace({expr}, {sql_string(old)}, {sql_string(new)})"
    return expr


def _encode(field: Field) -> str:
    expr = (
        _replace_all(field.name, _ENCODING)
        if field.type == "string"
        else f"CAST({field.name} AS string)"
    )
    return f"coalesce({expr}, {sql_string(NULL)})"


def _decode(field: Field, index: int) -> str:
    raw_expr = f"nullif(cells[{index}], {sql_string(NULL)})"
    value_expr = (
        _replace_all(raw_expr, _DECODING)
        if field.type == "string"
        else f"CAST({raw_expr} AS {field.type})"
    )
    return f"{value_expr} AS {field.name}"


def write_delimited(df: DataFrame, table: Table, path: str) -> None:
    """Write a table's rows to a new directory as tab-delimited text files."""
    fields_sql = ", ".join(_encode(field) for field in table.fields)
    df.selectExpr(
        f"concat_ws({sql_string(SEPARATOR)}, {fields_sql}) AS line"
    ).write.text(path)


def read_delimited(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read tab-delimited text using the table's schema. A line with the wrong number of fields raises an error."""
    num_fields = len(table.fields)
    error_message = sql_string(
        f"A line of {table.name} does not have {num_fields} cells."
    )
    return (
        spark.read.text(path)
        .selectExpr(f"split(value, {sql_string(SEPARATOR)}) AS cells")
        .selectExpr(
            f"if(size(cells) = {num_fields}, cells, raise_error({error_message})) AS cells"
        )
        .selectExpr(
            *(_decode(field, index) for index, field in enumerate(table.fields))
        )
    )
