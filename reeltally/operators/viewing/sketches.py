"""Approximate metrics from bounded-size sketches, without shuffling raw user IDs or durations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.playbacks import playback_minutes, watching_day
from reeltally.operators.viewing.audience import (
    ACTIVE_WINDOWS,
    SUBTOTAL,
    filter_identified_playbacks,
)
from reeltally.settings import DateRange

# Log2 of the HyperLogLog bucket count. The standard error is about 0.8% at 14 and 1.2% at 13.
_DAY_SKETCH_LG_K = 14
_TITLE_SKETCH_LG_K = 13

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

# A frequent-items sketch of this size keeps count errors within 0.1% of the total row count.
_MAX_TRACKED_USERS = 4_096


def daily_viewer_sketches(activity: DataFrame) -> DataFrame:
    """Return the playback count and a HyperLogLog `sketch` of viewers for each day."""
    return (
        filter_identified_playbacks(activity)
        .groupBy(watching_day())
        .agg(
            count("*").alias("views"),
            hll_sketch_agg("user_id", _DAY_SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_viewers_in_range(sketches: DataFrame, date_range: DateRange) -> DataFrame:
    """Merge `daily_viewer_sketches` over a date range into one row with estimated `viewers`."""
    sketches_in_range = sketches.filter(col("day").between(*date_range))
    return sketches_in_range.agg(_estimate_union(col("sketch")).alias("viewers"))


def estimate_active_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day active viewers for each day in `daily_viewer_sketches`."""
    days_since = col("days_since")
    day_offsets = sequence(lit(0), lit(max(ACTIVE_WINDOWS) - 1))
    estimates = [
        _estimate_union(when(days_since < days, col("sketch"))).alias(
            f"viewers_{days}d"
        )
        for days in ACTIVE_WINDOWS
    ]
    return (
        sketches.withColumn("days_since", explode(day_offsets))
        .groupBy(date_add("day", days_since).alias("day"))
        .agg(F.sum(when(days_since == 0, col("views"))).alias("views"), *estimates)
        .filter("views IS NOT NULL")
    )


def estimate_title_audience(activity: DataFrame) -> DataFrame:
    """Return views and estimated viewers per title, for each month and for the 'ALL' period."""
    monthly_sketches = (
        filter_identified_playbacks(activity)
        .filter("title_id IS NOT NULL")
        .groupBy("title_id", month_of("play_start").alias("month"))
        .agg(
            count("*").alias("views"),
            hll_sketch_agg("user_id", _TITLE_SKETCH_LG_K).alias("sketch"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit(SUBTOTAL))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("title_id", "period")
        .agg(
            F.sum("views").alias("views"),
            _estimate_union(col("sketch")).alias("viewers"),
        )
    )


def estimate_length_percentiles(activity: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of playback minutes per day."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        playback_minutes(), list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    percentile_cols = [
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return (
        activity.filter("play_start IS NOT NULL AND play_end IS NOT NULL")
        .groupBy(watching_day())
        .agg(count("*").alias("playbacks"), estimates.alias("estimates"))
        .select("day", "playbacks", *percentile_cols)
    )


def find_heavy_viewers(activity: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return users whose estimated share of a month's playbacks is at least `min_share`.

    The default leaves enough margin for sketch error to include every user at 1% or above and
    exclude every user below 0.5%.
    """
    top_k = math.ceil(1 / min_share)
    max_items_tracked = max(_MAX_TRACKED_USERS, top_k)
    return (
        filter_identified_playbacks(activity)
        .groupBy(month_of("play_start").alias("month"))
        .agg(
            count("*").alias("month_views"),
            expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked})").alias(
                "heaviest"
            ),
        )
        .select("month", inline("heaviest").alias("user_id", "views"), "month_views")
        .filter(col("views") >= col("month_views") * min_share)
    )


def _estimate_union(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
