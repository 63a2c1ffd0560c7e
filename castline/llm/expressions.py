"""Column expressions shared by several operators. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all regex matches, in order. Null text yields no matches."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns, given as expressions or SQL, that are evaluated exactly once per row.

    The optimizer may inline a regular column's expression wherever it is used. Inside a lambda it would then run once
    per array element, which is quadratic in the text length. Expressions are never inlined across a generator.
    """
    aliased = (
        (F.expr(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    )
    return df.select("*", F.inline(F.array(F.struct(*aliased))))
