"""Title performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
)

from reeltally.functions.numbers import sum_columns
from reeltally.functions.playbacks import (
    COMPLETION_TOTALS,
    avg_completion,
    playback_minutes,
    playback_totals,
    viewers,
    watching_day,
)
from reeltally.operators.viewing.catalog import get_max_title_durations, with_completion
from reeltally.plans.skew import join_lookup


def title_performance(activity: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute views, viewers, minutes and completion for every catalog title, watched or not."""
    title_names = (
        titles.filter("title_id IS NOT NULL")
        .groupBy("title_id")
        .agg(F.min("title_name").alias("title_name"))
    )
    totals = (
        with_completion(activity.filter("play_start IS NOT NULL"), titles)
        .groupBy("title_id")
        .agg(*playback_totals(), viewers(), *sum_columns(*COMPLETION_TOTALS))
    )
    minutes = (col("seconds") / 60).alias("minutes")
    return (
        title_names.join(totals, "title_id", "left")
        .fillna(0, ["views", "viewers", "seconds"])
        .select("title_id", "title_name", "views", "viewers", minutes, avg_completion())
    )


def top_titles_daily(
    activity: DataFrame, titles: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each day's top catalog titles by viewers, then views, with their previous-day rank.

    `previous_place` can exceed `top_k`, so all titles are ranked before filtering. Ranking runs
    after aggregation, on at most one row per catalog title and day.
    """
    daily_counts = (
        activity.filter("play_start IS NOT NULL")
        .groupBy(watching_day(), "title_id")
        .agg(viewers(), count("*").alias("views"))
        .join(titles.select("title_id").distinct(), "title_id")
    )
    rank_window = Window.partitionBy("day").orderBy(
        desc("viewers"), desc("views"), "title_id"
    )
    previous_day_window = (
        Window.partitionBy("title_id").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    return (
        daily_counts.withColumn("place", row_number().over(rank_window))
        .withColumn("previous_place", F.min("place").over(previous_day_window))
        .filter(col("place") <= top_k)
        .select("day", "place", "title_id", "viewers", "views", "previous_place")
    )


def compute_drop_off(activity: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute playback drop-off for each title at each tenth of its duration.

    `stopped` counts playbacks that ended within the segment and `reached` counts those that
    completed it. Mean completion cannot distinguish half the viewers leaving immediately from all
    of them leaving halfway. Playbacks with a null or negative duration are excluded.
    """
    valid_playbacks = activity.filter("play_end >= play_start")
    tenths_seen = floor(least(playback_minutes() * 10 / col("duration"), lit(10)))
    return (
        join_lookup(
            valid_playbacks, get_max_title_durations(titles), "title_id", "inner"
        )
        .groupBy("title_id", tenths_seen.alias("tenths_seen"))
        .count()
        .withColumn("tenth", explode(sequence(lit(1), lit(10))))
        .groupBy("title_id", "tenth")
        .agg(
            expr("sum(count) AS playbacks"),
            expr("sum(if(tenths_seen = tenth - 1, count, 0)) AS stopped"),
            expr("sum(if(tenths_seen >= tenth, count, 0)) AS reached"),
        )
        .withColumn("reached_share", col("reached") / col("playbacks"))
    )
