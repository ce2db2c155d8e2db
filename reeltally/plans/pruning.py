"""Date filters that support partition pruning and predicate pushdown.

Spark does not use Parquet statistics for TIMESTAMP_NTZ columns, so filtering on the timestamp
alone still scans every file. If a table also has a date column (see `DAY_COLUMNS`), these filters
use it to prune partitions or row groups. Otherwise they fall back to range predicates on the
timestamp, which a database can serve from an index.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from reeltally.settings import DateRange
from reeltally.sources.schemas import DAY_COLUMNS


def build_date_range_predicate(day_expr: str, *date_ranges: DateRange) -> str:
    """Build a pushdown-friendly SQL predicate matching `day_expr` to any of the date ranges."""
    predicates = (
        f"({day_expr} >= DATE '{first}' AND {day_expr} <= DATE '{last}')"
        for first, last in date_ranges
    )
    return " OR ".join(predicates)


def paid_within(payments: DataFrame, *date_ranges: DateRange) -> DataFrame:
    """Return payments dated within any of the date ranges."""
    return payments.filter(
        build_date_range_predicate(
            _get_day_expr(payments, "payment_date"), *date_ranges
        )
    )


def filter_played_within(activity: DataFrame, *date_ranges: DateRange) -> DataFrame:
    """Return playbacks that start within any of the date ranges."""
    return activity.filter(
        build_date_range_predicate(_get_day_expr(activity, "play_start"), *date_ranges)
    )


def filter_played_after(activity: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return playbacks with a non-null start that is strictly after `cutoff`, if one is given."""
    if cutoff is None:
        return activity.filter("play_start IS NOT NULL")
    return _filter_by_time_bound(activity, "play_start", ">", cutoff)


def filter_recorded_since(df: DataFrame, since: datetime) -> DataFrame:
    """Return rows recorded in the source at or after `since`."""
    return _filter_by_time_bound(df, "recorded_at", ">=", since)


def _filter_by_time_bound(
    df: DataFrame, timestamp_col: str, operator: str, lower_bound: datetime
) -> DataFrame:
    return df.filter(
        f"{_get_day_expr(df, timestamp_col)} >= DATE '{lower_bound.date()}'"
        f" AND {timestamp_col} {operator} TIMESTAMP_NTZ '{lower_bound}'"
    )


def _get_day_expr(df: DataFrame, timestamp_col: str) -> str:
    day_col = DAY_COLUMNS[timestamp_col]
    return day_col if day_col in df.columns else f"date({timestamp_col})"
