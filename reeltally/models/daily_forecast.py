"""Forecast daily trials, charges and playbacks.

The model is a linear trend with multiplicative day-of-week and day-of-month seasonality: viewing
and sign-ups follow a weekly cycle, while campaigns and their renewals follow a monthly one. It is
fitted with window functions on one row per metric and day over the full history. All days
contribute to the seasonal factors, while the trend gives more weight to recent days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile,
    sequence,
    try_divide,
    when,
)

from reeltally.operators.monitoring.counts import COUNTED_METRICS, daily_counts
from reeltally.settings import Settings

# Half-life of the exponentially decaying weights used to fit the trend.
_HALF_LIFE_DAYS = 28

# Seasonal factors are relative to a centred rolling median with this many days on each side.
_NEIGHBOURING_DAYS = 14

# A day of the month gets its own factor only if it differs from the rest by more than this many
# standard deviations of Poisson noise.
_NOISE_LIMIT = 2.5

# Trend inputs are clipped to within this many mean absolute deviations of the rolling median.
_OUTLIER_THRESHOLD = 3


def daily_forecast(
    payments: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return `actual` and `forecast` per metric and window day, trained on all pre-window days."""
    weekday_window = Window.partitionBy("metric", dayofweek("day"))
    monthday_window = Window.partitionBy("metric", dayofmonth("day"))
    observed = col("seen")
    level = col("level")
    expected = col("expected")
    capped = least(observed, 2 * level + 1)
    weekday_factor = try_divide(
        F.sum(capped).over(weekday_window), F.sum(level).over(weekday_window)
    )
    excess = median(try_divide(observed, expected)).over(monthday_window) - 1
    shrinkage = try_divide(
        lit(_NOISE_LIMIT**2), excess**2 * F.sum(expected).over(monthday_window)
    )
    monthday_factor = 1 + coalesce(excess * greatest(1 - shrinkage, lit(0)), lit(0))
    deviation = col("adjusted") - level
    max_deviation = _OUTLIER_THRESHOLD * _recency_weighted_mean(F.abs(deviation))
    return (
        _build_metric_calendar(payments, activity, settings)
        .withColumn("level", _local_median(observed))
        .withColumn("season", coalesce(weekday_factor, lit(1)))
        .withColumn("expected", level * col("season"))
        .withColumn("season", col("season") * monthday_factor)
        .withColumn("adjusted", try_divide(observed, "season"))
        .withColumn("level", _local_median(col("adjusted")))
        .withColumn(
            "adjusted",
            level + least(greatest(deviation, -max_deviation), max_deviation),
        )
        .select(
            "metric",
            "day",
            "actual",
            (_linear_trend("adjusted") * col("season")).alias("forecast"),
        )
        .filter(col("day") >= settings.window.first)
    )


def _build_metric_calendar(
    payments: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Build a date spine per metric with the `actual` count, copied to `seen` on training days.

    Days before a metric's first row are excluded from its history rather than zero-filled.
    """
    first_day, last_day = settings.window
    day = col("day")
    window_start_rows = payments.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(COUNTED_METRICS))).alias("metric"),
        lit(first_day).alias("day"),
        lit(0).alias("value"),
    )
    next_counted_day = lead("counted").over(
        Window.partitionBy("metric").orderBy("counted")
    )
    return (
        daily_counts(payments, activity)
        .filter(day <= last_day)
        .unionByName(window_start_rows)
        .groupBy("metric", day.alias("counted"))
        .agg(F.sum("value").alias("value"))
        .withColumn("until", coalesce(date_sub(next_counted_day, 1), lit(last_day)))
        .withColumn("day", explode(sequence("counted", "until")))
        .selectExpr("metric", "day", "if(day = counted, value, 0) AS actual")
        .withColumn("seen", when(day < first_day, col("actual")))
        .withColumn("time", datediff(day, lit(first_day)).cast("double"))
    )


def _local_median(values: Column) -> Column:
    rolling_window = Window.partitionBy("metric").orderBy("day")
    rolling_window = rolling_window.rowsBetween(-_NEIGHBOURING_DAYS, _NEIGHBOURING_DAYS)
    return when(values.isNotNull(), percentile(values, 0.5).over(rolling_window))


def _recency_weighted_mean(values: Column) -> Column:
    """Return each metric's mean of the non-null values, exponentially weighted by recency."""
    metric_window = Window.partitionBy("metric")
    weight = when(values.isNotNull(), F.pow(2.0, col("time") / _HALF_LIFE_DAYS))
    return try_divide(
        F.sum(weight * values).over(metric_window), F.sum(weight).over(metric_window)
    )


def _linear_trend(column_name: str) -> Column:
    """Return each metric's weighted least-squares linear trend, floored at zero."""
    values = col(column_name)
    time = when(values.isNotNull(), col("time"))
    mean_time = _recency_weighted_mean(time)
    mean_value = _recency_weighted_mean(values)
    variance = _recency_weighted_mean(time * time) - mean_time * mean_time
    slope = when(
        variance > 1e-6,
        (_recency_weighted_mean(time * values) - mean_time * mean_value) / variance,
    )
    return greatest(
        mean_value + coalesce(slope, lit(0.0)) * (col("time") - mean_time), lit(0.0)
    )
