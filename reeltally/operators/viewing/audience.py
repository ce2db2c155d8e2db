"""Exact counts of distinct viewers over rolling windows, cohorts and subtotals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    date_add,
    date_format,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from reeltally.functions.dates import month_of, week_start
from reeltally.functions.numbers import sum_columns
from reeltally.functions.playbacks import (
    PLAYBACK_TOTALS,
    avg_session_time,
    device_kind,
    playback_totals,
    watching_day,
)
from reeltally.operators.viewing.catalog import with_genre
from reeltally.plans.windows import is_first_row_for_user, estimate_window_partitions

ACTIVE_WINDOWS = (1, 7, 30)
SUBTOTAL = "ALL"

_MONTH_FIRST_ORDER = ("month", "genre", "device_kind")
_GENRE_FIRST_ORDER = ("genre", "device_kind", "month")
_DEVICE_FIRST_ORDER = ("device_kind", "month", "genre")

# Grouping sets in `grouping_id` order, each paired with a sort order that starts with its columns.
_GROUPINGS = (
    (("month", "genre", "device_kind"), _MONTH_FIRST_ORDER),
    (("month", "genre"), _MONTH_FIRST_ORDER),
    (("month", "device_kind"), _DEVICE_FIRST_ORDER),
    (("month",), _MONTH_FIRST_ORDER),
    (("genre", "device_kind"), _GENRE_FIRST_ORDER),
    (("genre",), _GENRE_FIRST_ORDER),
    (("device_kind",), _DEVICE_FIRST_ORDER),
    ((), _MONTH_FIRST_ORDER),
)


def filter_identified_playbacks(activity: DataFrame) -> DataFrame:
    """Keep playbacks with a non-null `user_id` and `play_start`."""
    return activity.filter("user_id IS NOT NULL AND play_start IS NOT NULL")


def rolling_active_viewers(activity: DataFrame) -> DataFrame:
    """Count distinct viewers over the trailing 1, 7 and 30 days for each day with playbacks.

    Only a user's latest visit counts on a given day, so each visit covers the days until the next
    one (`reach`). Visits are aggregated by day and reach before being exploded across those days,
    which avoids duplicating user ids for every day of the window.
    """
    max_window_days = max(ACTIVE_WINDOWS)
    next_visit = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    visit_counts = (
        filter_identified_playbacks(activity)
        .select("user_id", watching_day())
        .distinct()
        .withColumn("reach", least(datediff(next_visit, "day"), lit(max_window_days)))
        .groupBy("day", "reach")
        .count()
    )

    def count_active_viewers(days: int) -> Column:
        return F.sum(when(col("days_since") < days, col("count"))).alias(
            f"viewers_{days}d"
        )

    return (
        visit_counts.withColumn(
            "days_since", explode(sequence(lit(0), col("reach") - 1))
        )
        .groupBy(date_add("day", "days_since").alias("day"))
        .agg(*map(count_active_viewers, ACTIVE_WINDOWS))
        .filter("viewers_1d IS NOT NULL")
        .withColumn(
            "stickiness", col("viewers_1d") / col(f"viewers_{max_window_days}d")
        )
    )


def compute_weekly_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each viewer's first playback week."""
    first_week = col("first_week")
    cohort_counts = (
        filter_identified_playbacks(activity)
        .groupBy("user_id")
        .agg(collect_set(week_start("play_start")).alias("weeks"))
        .select(array_min("weeks").alias("first_week"), explode("weeks").alias("week"))
        .groupBy(
            first_week,
            (datediff("week", first_week) / 7).cast("int").alias("week_number"),
        )
        .agg(count("*").alias("viewers"))
    )
    # The whole cohort is active in its first week, so the maximum viewer count is the cohort size.
    cohort_size = F.max("viewers").over(Window.partitionBy(first_week))
    return cohort_counts.select(
        first_week, "week_number", cohort_size.alias("cohort_size"), "viewers"
    ).withColumn("retention", col("viewers") / col("cohort_size"))


def engagement_cube(activity: DataFrame, titles: DataFrame) -> DataFrame:
    """Build a cube of playbacks, viewers and average duration by month, genre and device kind.

    Cubing raw playbacks would shuffle every user once for each of the eight grouping sets.
    Instead, one row per user is flagged in each group the user belongs to. The flags are additive
    and sum to distinct viewer counts, so the cube can run on pre-aggregated rows.
    """
    dimensions = ("month", "genre", "device_kind")
    viewer_flags = {
        f"viewers_{grouping_id}": is_first_row_for_user(group_cols, sort_cols).cast(
            "int"
        )
        for grouping_id, (group_cols, sort_cols) in enumerate(_GROUPINGS)
    }
    base_aggregates = (
        with_genre(activity.filter("play_start IS NOT NULL"), titles)
        .groupBy(
            "user_id", month_of("play_start").alias("month"), "genre", device_kind()
        )
        .agg(*playback_totals())
        .repartition(estimate_window_partitions(activity), "user_id")
        .withColumns(viewer_flags)
        .groupBy(date_format("month", "yyyy-MM").alias("month"), "genre", "device_kind")
        .agg(*sum_columns(*PLAYBACK_TOTALS, *viewer_flags))
    )
    viewer_count = array(*map(F.sum, viewer_flags))[F.grouping_id().cast("int")]
    return (
        base_aggregates.cube(*dimensions)
        .agg(*sum_columns(*PLAYBACK_TOTALS), viewer_count.alias("viewers"))
        .fillna(SUBTOTAL, list(dimensions))
        .select(*dimensions, "views", "viewers", avg_session_time())
    )
