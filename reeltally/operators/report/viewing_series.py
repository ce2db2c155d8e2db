"""Daily viewing time series over the reporting window.

Each playback counts as one session and is attributed to its start date. Days without playbacks are
omitted, and averages are not rounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, when

from reeltally.functions.numbers import sum_columns
from reeltally.functions.playbacks import (
    COMPLETION_TOTALS,
    PLAYBACK_TOTALS,
    avg_completion,
    avg_session_time,
    avg_views_per_user,
    playback_totals,
    viewers,
    watching_day,
)
from reeltally.operators.viewing.catalog import with_completion
from reeltally.plans.pruning import filter_played_after, filter_played_within
from reeltally.settings import Settings


def daily_session_minutes(activity: DataFrame, settings: Settings) -> DataFrame:
    """Compute the average playback duration per day."""
    daily_totals = (
        _filter_to_window(activity, settings)
        .groupBy(watching_day())
        .agg(*playback_totals())
    )
    return daily_totals.select("day", avg_session_time())


def daily_views_per_user(activity: DataFrame, settings: Settings) -> DataFrame:
    """Compute daily playbacks, viewers and playbacks per viewer across all titles."""
    return (
        _filter_to_window(activity, settings)
        .groupBy(watching_day())
        .agg(count("*").alias("views"), viewers())
        .select("*", avg_views_per_user())
    )


def daily_completion(
    activity: DataFrame, titles: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the average completion rate for each day on which a catalog title was played."""
    catalog_playbacks = with_completion(
        _filter_to_window(activity, settings), titles
    ).filter("in_catalog")
    daily_totals = catalog_playbacks.groupBy(watching_day()).agg(
        *sum_columns(*COMPLETION_TOTALS)
    )
    return daily_totals.select("day", avg_completion())


def daily_unique_viewers(
    activity: DataFrame, titles: DataFrame, settings: Settings
) -> DataFrame:
    """Count daily distinct viewers of catalog titles. The headline KPI also includes unknown titles."""
    catalog_playbacks = with_completion(
        _filter_to_window(activity, settings), titles
    ).filter("in_catalog")
    return catalog_playbacks.groupBy(watching_day()).agg(
        viewers().alias("unique_viewers")
    )


def session_and_completion(
    activity: DataFrame, titles: DataFrame, settings: Settings
) -> DataFrame:
    """Compute daily average playback duration (all titles) and completion (catalog titles only)."""
    return (
        with_completion(_filter_to_window(activity, settings), titles)
        .groupBy(watching_day())
        .agg(*playback_totals(), *sum_columns(*COMPLETION_TOTALS))
        .select("day", avg_session_time(), avg_completion())
    )


def viewing_days(
    activity: DataFrame, titles: DataFrame, settings: Settings
) -> DataFrame:
    """Compute all viewing series in one scan; `in_catalog` flags days with a catalog playback.

    Pre-aggregating by user yields both viewer counts without the row expansion that two distinct
    aggregates would cause.
    """
    in_catalog = bool_or("in_catalog").alias("in_catalog")
    return (
        with_completion(_filter_to_window(activity, settings), titles)
        .groupBy(watching_day(), "user_id")
        .agg(*playback_totals(), *sum_columns(*COMPLETION_TOTALS), in_catalog)
        .groupBy("day")
        .agg(
            *sum_columns(*PLAYBACK_TOTALS, *COMPLETION_TOTALS),
            in_catalog,
            count("user_id").alias("viewers"),
            count(when(col("in_catalog"), col("user_id"))).alias("unique_viewers"),
        )
        .select(
            "day",
            "in_catalog",
            "viewers",
            "unique_viewers",
            avg_session_time(),
            avg_completion(),
            avg_views_per_user(),
        )
    )


def _filter_to_window(activity: DataFrame, settings: Settings) -> DataFrame:
    return filter_played_within(
        filter_played_after(activity, settings.playback_cutoff), settings.window
    )
