"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` only once per row. Use as a top-level expression in a ``select``.

    Catalyst inlines a projected expression into every filter it pushes below the projection,
    which repeats expensive parsing. It cannot push a filter below the generator it depends on.
    """
    return explode(array(value))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(*(when(cond, label) for label, cond in conditions.items()))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def violates_rule(rule: Column) -> Column:
    """Return true if ``rule`` is false or null, so null inputs count as violations."""
    return ~rule.eqNullSafe(True)


def is_full_match(text: Column, pattern: str) -> Column:
    """Match all of ``text`` against ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer. The result is exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def mean(total: Column, count: Column) -> Column:
    """Divide an exact decimal sum by its count as a double to avoid decimal division rounding."""
    return total.cast("double") / count


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
