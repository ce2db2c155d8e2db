"""Joins between playbacks and the title catalog.

The catalog may contain several rows per title. A playback's completion is computed against each
distinct duration of its title. It is not capped, and is null for a null or zero duration.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    struct,
    try_divide,
)

from reeltally.functions.numbers import finite_or_null
from reeltally.functions.playbacks import (
    UNKNOWN,
    normalize_label,
    playback_minutes,
    watching_day,
)
from reeltally.plans.pruning import filter_played_after
from reeltally.plans.skew import join_lookup


def get_title_durations(titles: DataFrame) -> DataFrame:
    """Return the distinct pairs of `title_id` and `duration`."""
    return (
        titles.filter("title_id IS NOT NULL").select("title_id", "duration").distinct()
    )


def get_max_title_durations(titles: DataFrame) -> DataFrame:
    """Return the maximum positive, finite `duration` per title, dropping titles that have none."""
    return (
        titles.filter(isnotnull("title_id") & (finite_or_null(col("duration")) > 0))
        .groupBy("title_id")
        .agg(F.max("duration").alias("duration"))
    )


def watched_titles(
    activity: DataFrame, titles: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return the durations of titles played after the cutoff."""
    played_title_ids = (
        filter_played_after(activity, cutoff).select("title_id").distinct()
    )
    return get_title_durations(titles).join(played_title_ids, "title_id")


def with_completion(playbacks: DataFrame, titles: DataFrame) -> DataFrame:
    """Add `in_catalog` and the `COMPLETION_TOTALS` columns to each playback.

    The join neither drops nor duplicates rows, so playback counts and average completion can be
    computed in the same pass.
    """
    duration_lookup = (
        titles.groupBy("title_id")
        .agg(expr("sort_array(collect_set(nullif(duration, 0))) AS listed"))
        .selectExpr(
            "title_id",
            "bigint(size(listed)) AS durations",
            "get(listed, 0) AS duration",
            "aggregate(listed, 0D, (total, one) -> total + 1 / one) AS per_minute",
        )
    )
    playbacks_with_minutes = playbacks.withColumn("minutes", playback_minutes())
    return join_lookup(playbacks_with_minutes, duration_lookup, "title_id").selectExpr(
        *playbacks.columns,
        "durations IS NOT NULL AS in_catalog",
        # Divide directly for a single duration, so float error cannot shift a mean on a rounding tie.
        "if(durations > 1, minutes * per_minute, minutes / duration) AS completion_sum",
        "if(minutes IS NULL, 0, durations) AS completion_count",
    )


def with_genre(playbacks: DataFrame, titles: DataFrame) -> DataFrame:
    """Add one normalized `genre` to each playback: the first in code point order, or 'unknown'."""
    genres = titles.groupBy("title_id").agg(
        F.min(normalize_label(col("genre"))).alias("genre")
    )
    return join_lookup(playbacks, genres, "title_id").fillna({"genre": UNKNOWN})


def playback_facts(
    activity: DataFrame, titles: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Build one row per post-cutoff playback and distinct title duration, dropping unknown titles."""
    # Wrap durations in a struct because collect_list drops nulls.
    duration_list = collect_list(struct("duration")).alias("durations")
    duration_lookup = get_title_durations(titles).groupBy("title_id").agg(duration_list)
    return (
        join_lookup(
            filter_played_after(activity, cutoff), duration_lookup, "title_id", "inner"
        )
        .select(
            "user_id",
            "title_id",
            "play_start",
            watching_day().alias("watching_day"),
            playback_minutes().alias("viewing_time"),
            inline("durations"),
        )
        .withColumn("completion", try_divide("viewing_time", "duration"))
    )
