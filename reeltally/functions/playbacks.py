"""Column expressions and aggregates for the activity table.

Averages are kept as a sum and a count until the final step, so partial aggregates can be merged
across users, days or batches without rescanning the playbacks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    nullif,
    substring_index,
    to_date,
    trim,
    try_divide,
)

from reeltally.functions.dates import seconds_between
from reeltally.functions.numbers import round_two_decimals

UNKNOWN = "unknown"
PLAYBACK_TOTALS = ("views", "seconds", "timed_views")
COMPLETION_TOTALS = ("completion_sum", "completion_count")


def watching_day() -> Column:
    """Return the playback's start date, even if it ran past midnight, aliased as `day`."""
    return to_date("play_start").alias("day")


def has_positive_duration() -> Column:
    """Return whether the playback ends after it starts."""
    return expr("play_end > play_start")


def playback_seconds() -> Column:
    """Return the duration in seconds. Negative durations are kept; a null end time gives null."""
    return seconds_between(col("play_start"), col("play_end"))


def playback_minutes() -> Column:
    """Return `playback_seconds` in fractional minutes."""
    return playback_seconds() / 60


def playback_totals() -> list[Column]:
    """Build the aggregate expressions for the `PLAYBACK_TOTALS` columns."""
    seconds = playback_seconds()
    return [
        count("*").alias("views"),
        F.sum(seconds).alias("seconds"),
        count(seconds).alias("timed_views"),
    ]


def viewers() -> Column:
    """Return the exact distinct count of users."""
    return count_distinct("user_id").alias("viewers")


def avg_session_time() -> Column:
    """Compute the average playback duration in minutes from `PLAYBACK_TOTALS`."""
    return try_divide(col("seconds") / 60, "timed_views").alias("avg_session_time")


def avg_completion() -> Column:
    """Compute the average fraction of the title watched from `COMPLETION_TOTALS`."""
    return try_divide(*COMPLETION_TOTALS).alias("avg_completion")


def avg_views_per_user() -> Column:
    """Return `views` / `viewers` rounded to two decimals, or null if there are no viewers."""
    return round_two_decimals(try_divide("views", "viewers")).alias(
        "avg_views_per_user"
    )


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a free-text label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def device_kind() -> Column:
    """Extract the normalized device type from `device`, dropping the version suffix."""
    device_type = normalize_label(substring_index("device", "/", 1))
    return coalesce(device_type, lit(UNKNOWN)).alias("device_kind")
