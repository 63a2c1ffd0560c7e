"""Expressions for TIMESTAMP_NTZ values. All are independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00:00 on `day`."""
    return F.expr(f"TIMESTAMP_NTZ '{day:%Y-%m-%d} 00:00:00'")


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def months_before(day: date, months: int) -> Column:
    """Return the start-of-day timestamp for `subtract_months(day, months)`."""
    return start_of_day(subtract_months(day, months))


def month_start(column: str) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")


def epoch_hour_sql(timestamp_sql: str) -> str:
    """Return SQL that converts a timestamp to whole wall-clock hours since the Unix epoch."""
    return f"(24L * unix_date(CAST({timestamp_sql} AS date)) + hour({timestamp_sql}))"


def epoch_minute(column: str) -> Column:
    """Convert a timestamp to whole wall-clock minutes since the Unix epoch."""
    return F.expr(f"{epoch_hour_sql(column)} * 60 + minute({column})")


def micros_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end` in whole microseconds."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end` in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY
