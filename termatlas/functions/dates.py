"""Strict date parsing and calendar weeks."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_sub, dayofweek, lit, month, when, year

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(value: Column) -> Column:
    """Parse a year-month-day string with optional zero padding; return null for anything else.

    A plain cast would also accept `2025`, surrounding spaces and a trailing time. Date values pass
    through unchanged, so parsing is idempotent.
    """
    text = value.cast("string")
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def week_start(date: Column) -> Column:
    """Return the Sunday on or before `date`."""
    return date_sub(date, dayofweek(date) - 1)


def month_key(date: Column) -> Column:
    """Return the month of `date` as a yyyymm integer, or 0 if `date` is null."""
    return coalesce(year(date) * 100 + month(date), lit(0))
