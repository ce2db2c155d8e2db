"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, floor, lit, month, trunc, year


def week_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(moment, "week")


def month_of(moment: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(moment, "month")


def month_number(moment: Column | str) -> Column:
    """Return months since January 1970, so consecutive months map to consecutive integers."""
    return (year(moment) - 1970) * 12 + month(moment) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    return add_months(expr("DATE '1970-01-01'"), month_index)


def wall_clock(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock difference in seconds, with microsecond precision.

    `timestamp_diff` converts through the session time zone and is off by an hour for timestamps
    in a daylight saving gap. Direct subtraction avoids that conversion.
    """
    return (end - start).cast("decimal(19,6)").cast("double")


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor((moment - wall_clock(datetime.min)).cast("bigint") / bucket_seconds)
