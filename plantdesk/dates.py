"""Helpers for the date sets that jobs use to read or overwrite selected partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

# Null is a valid date value. Dates outside Python's range (e.g. from a bad clock) remain strings.
Day = date | str | None
Dates = Collection[Day]


def parse_day(date_str: str | None) -> Day:
    """Parse a date that Spark cast to a string. Null and unparseable values are returned as is."""
    try:
        return date_str and date.fromisoformat(date_str)
    except ValueError:
        return date_str


def date_array(dates: Dates) -> Column:
    """Build a date array. Unlike ``lit``, supports years below 1000 and the October 1582 calendar gap."""
    return expr(f"array({_format_date_literals(dates)})")


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[Day]:
    """Collect the distinct dates in ``df``. Result size is bounded by date range, not row count."""
    return set(count_rows_by_date(df, date_col))


def count_rows_by_date(df: DataFrame, date_col: Column | str) -> dict[Day, int]:
    """Return the row count for each date in ``df``."""
    counts = df.groupBy(date_col).count().toDF("day", "rows")
    formatted_counts = counts.withColumn("day", col("day").cast("string"))
    return {
        parse_day(date_str): count for date_str, count in formatted_counts.collect()
    }


def is_in_dates(date_col: str, dates: Dates) -> Column:
    """Build a null-aware filter on ``dates`` with a single IN predicate, allowing partition pruning."""
    predicate = (
        expr(f"`{date_col}` IN ({_format_date_literals(dates)})")
        if any(dates)
        else lit(False)
    )
    return predicate | isnull(date_col) if None in dates else predicate


def _format_date_literals(dates: Dates) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates if day is not None)
