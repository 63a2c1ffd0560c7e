"""Text expressions. A character is a Unicode code point, and text is never case-folded or normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than space, tab, line feed and carriage return.
WORD_PATTERN = "[^ \t\n\r]+"


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def words(text: Column | str) -> Column:
    """Split text into words, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def trim_excess_spaces(column: str, max_length: int) -> Column:
    """Truncate text to `max_length` characters if the excess is only spaces, matching SQL VARCHAR semantics."""
    return F.expr(
        f"if(length(rtrim({column})) <= {max_length}, left({column}, {max_length}), {column})"
    )
