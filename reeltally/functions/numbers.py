"""Rounding, ratios and month-over-month comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, try_divide, when


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals by scaling the double and rounding half to even.

    `round` and `bround` use the decimal representation and break ties differently, which would
    affect every index computed from rounded values. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(value * 100) / 100 + 0.0


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to two decimals, or null on division by zero."""
    return round_two_decimals(try_divide(numerator, denominator) * 100)


def trend(current: Column, previous: Column) -> Column:
    """Return 'up' if the rounded index exceeds 100 or the value rose from zero, else 'down'."""
    rose_from_zero = (previous == 0) & (current > 0)
    return when((percent(current, previous) > 100) | rose_from_zero, "up").otherwise(
        "down"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def sum_columns(*col_names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and coalescing null sums to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]
