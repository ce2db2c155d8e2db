"""Retained, acquired and churned viewers between two periods, from daily Theta sketches.

A stable viewer count can mask high turnover. Unlike HyperLogLog sketches, Theta sketches support
intersection and difference. Each sketch retains the smallest user ID hashes, so it is exact until
it reaches capacity and stops growing after that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.playbacks import watching_day
from reeltally.operators.viewing.audience import filter_identified_playbacks
from reeltally.operators.viewing.catalog import with_genre
from reeltally.plans.pruning import build_date_range_predicate
from reeltally.settings import DateRange

# A sketch retains between 2^15 and 2^16 8-byte hashes, which limits the standard error of each
# estimate to 0.55% of the viewers across both periods.
SKETCH_LG_K = 15

_PERIOD_STACK_SQL = """
    stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))
    AS (grain, period_start)
"""

# At day grain, use the same comparison day as the next morning's report.
_PRIOR_PERIOD_START_SQL = """
    CASE grain
        WHEN 'day' THEN date_sub(add_months(date_add(period_start, 1), -1), 1)
        WHEN 'week' THEN date_sub(period_start, 7)
        ELSE add_months(period_start, -1)
    END
"""

# Emit each monthly sketch twice: as that month's current sketch and the next month's prior sketch.
_MONTH_STACK_SQL = """
    stack(2, played, views, sketch, NULL, add_months(played, 1), 0L, NULL, sketch)
    AS (month, views, own, earlier)
"""


def daily_audience_sketches(activity: DataFrame) -> DataFrame:
    """Return daily `views` by identified users and a Theta `sketch` of those users."""
    return (
        filter_identified_playbacks(activity)
        .groupBy(watching_day())
        .agg(*_sketch_aggregates())
    )


def estimate_turnover_between(
    sketches: DataFrame, period: DateRange, prior_period: DateRange
) -> DataFrame:
    """Return one row of turnover estimates for two date ranges, which may overlap or be empty."""
    in_period, in_prior = (
        expr(build_date_range_predicate("day", date_range))
        for date_range in (period, prior_period)
    )
    period_sketches = sketches.filter(in_period | in_prior).agg(
        coalesce(F.sum(when(in_period, col("views"))), lit(0)).alias("views"),
        _union_sketches(when(in_period, col("sketch"))).alias("sketch"),
        _union_sketches(when(in_prior, col("sketch"))).alias("earlier_sketch"),
    )
    return period_sketches.select("views", *_turnover_columns())


def estimate_audience_turnover(sketches: DataFrame) -> DataFrame:
    """Estimate turnover against the prior period for every day, week and month with playbacks.

    Weeks and months are compared with the preceding one, and days with the same day a month earlier.
    """
    periods = (
        sketches.selectExpr(_PERIOD_STACK_SQL, "views", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("views").alias("views"),
            _union_sketches(col("sketch")).alias("sketch"),
        )
    )
    prior_periods = periods.selectExpr(
        "grain", "period_start AS earlier_start", "sketch AS earlier_sketch"
    )
    return (
        periods.withColumn("earlier_start", expr(_PRIOR_PERIOD_START_SQL))
        .join(prior_periods, ["grain", "earlier_start"], "left")
        .select("grain", "period_start", "earlier_start", "views", *_turnover_columns())
    )


def daily_genre_sketches(activity: DataFrame, titles: DataFrame) -> DataFrame:
    """Return `daily_audience_sketches` per `genre`, using 'unknown' for titles without a genre."""
    playbacks = filter_identified_playbacks(activity).select(
        "user_id", "title_id", "play_start"
    )
    return (
        with_genre(playbacks, titles)
        .groupBy(watching_day(), "genre")
        .agg(*_sketch_aggregates())
    )


def estimate_genre_turnover(sketches: DataFrame) -> DataFrame:
    """Estimate month-over-month viewer inflow and outflow for each genre.

    A viewer new to a genre counts as switched in if they watched anything in the prior month, and
    otherwise as won (acquired by the service). A viewer who left a genre counts as switched out
    if they are still active, and otherwise as lost (churned). Every month with playbacks has a
    row for each genre played in that month or the prior one. Estimation errors are relative to
    the service-wide viewers across both months.
    """
    stacked_sketches = (
        sketches.groupBy(month_of("day").alias("played"), "genre")
        .agg(
            F.sum("views").alias("views"),
            _union_sketches(col("sketch")).alias("sketch"),
        )
        .selectExpr("genre", _MONTH_STACK_SQL)
    )
    current, prior, all_current, all_prior = map(
        col, ("own", "earlier", "all_own", "all_earlier")
    )
    genre_sketches = stacked_sketches.groupBy("month", "genre").agg(
        F.sum("views").alias("views"),
        _union_sketches(current).alias("own"),
        _union_sketches(prior).alias("earlier"),
    )
    service_sketches = (
        genre_sketches.groupBy("month")
        .agg(
            _union_sketches(current).alias("all_own"),
            _union_sketches(prior).alias("all_earlier"),
        )
        .filter(theta_sketch_estimate(all_current) > 0)
    )
    segments = {
        "kept_viewers": theta_intersection(current, prior),
        "switched_in_viewers": theta_intersection(
            theta_difference(current, prior), all_prior
        ),
        "won_viewers": theta_difference(current, all_prior),
        "switched_out_viewers": theta_intersection(
            theta_difference(prior, current), all_current
        ),
        "lost_viewers": theta_difference(prior, all_current),
    }
    return genre_sketches.join(service_sketches, "month").select(
        "month", "genre", "views", *_estimate_cardinalities(segments)
    )


def _sketch_aggregates() -> list[Column]:
    return [
        count("*").alias("views"),
        theta_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"),
    ]


def _estimate_cardinalities(segments: dict[str, Column]) -> list[Column]:
    return [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in segments.items()
    ]


def _union_sketches(sketches: Column) -> Column:
    return theta_union_agg(sketches, SKETCH_LG_K)


def _turnover_columns() -> list[Column]:
    """Return turnover estimates from `sketch` and `earlier_sketch` (null for an empty period)."""
    current = col("sketch")
    prior = coalesce("earlier_sketch", theta_difference(current, current))
    segments = {
        "kept_viewers": theta_intersection(current, prior),
        "won_viewers": theta_difference(current, prior),
        "lost_viewers": theta_difference(prior, current),
    }
    return _estimate_cardinalities(segments)
