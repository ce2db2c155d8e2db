"""Monitoring of daily trial, payment and view counts over the full history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from reeltally.functions.payments import is_charge, is_trial, payment_day
from reeltally.functions.playbacks import watching_day

COUNTED_METRICS = ("trials", "payments", "views")


def metric_events(payments: DataFrame, activity: DataFrame) -> DataFrame:
    """Return `metric`, `day` and `recorded_at` for every counted event with a non-null date."""
    billing_metric = when(is_trial(), "trials").otherwise("payments").alias("metric")
    billed = payments.filter((is_trial() | is_charge()) & isnotnull("user_payment_id"))
    return (
        billed.select(billing_metric, payment_day(), "recorded_at")
        .unionByName(
            activity.select(lit("views").alias("metric"), watching_day(), "recorded_at")
        )
        .filter("day IS NOT NULL")
    )


def daily_counts(payments: DataFrame, activity: DataFrame) -> DataFrame:
    """Count events per metric and day as `value`, omitting days without events."""
    grouped = metric_events(payments, activity).groupBy("metric", "day")
    return grouped.agg(count("*").alias("value"))


def late_row_impact(payments: DataFrame, activity: DataFrame) -> DataFrame:
    """Measure the share of each day's events that had not arrived by the following midnight."""
    delay_days = _arrival_delay_days()
    return (
        metric_events(payments, activity)
        .groupBy("metric", "day")
        .agg(
            count("*").alias("final_count"),
            count_if(delay_days == 0).alias("reported_count"),
            (count_if(delay_days > 0) / count("*")).alias("late_share"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def nowcast(
    payments: DataFrame, activity: DataFrame, as_of: date, settling_days: int = 42
) -> DataFrame:
    """Scale up recent daily counts known at the start of `as_of` to allow for late-arriving rows.

    Days older than `settling_days` are assumed complete. `arrived_share` is the fraction of their
    rows that had arrived by a recent day's current age. If there are no complete days, both it and
    `expected_count` are null.
    """
    age = datediff(lit(as_of), "day")
    is_recent = age <= settling_days
    # Group recent rows by their current age, and settled rows by the age they first became visible.
    counts_by_age = (
        metric_events(payments, activity)
        .filter(_arrival_delay_days() < age)
        .groupBy(
            "metric",
            when(is_recent, age).otherwise(_arrival_delay_days() + 1).alias("age"),
        )
        .agg(
            count_if(is_recent).alias("reported_count"),
            count_if(~is_recent).alias("settled"),
        )
    )
    metric_window = Window.partitionBy("metric")
    settled_count = F.sum("settled")
    arrived_share = try_divide(
        settled_count.over(metric_window.orderBy("age")),
        settled_count.over(metric_window),
    )
    return (
        counts_by_age.select(
            "metric",
            date_sub(lit(as_of), "age").alias("day"),
            "reported_count",
            arrived_share.alias("arrived_share"),
        )
        .filter("reported_count > 0")
        .withColumn("expected_count", try_divide("reported_count", "arrived_share"))
    )


def detect_anomalies(
    payments: DataFrame,
    activity: DataFrame,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
    z_limit: float = 3.0,
) -> DataFrame:
    """Flag anomalous daily counts by their z-score against a trailing baseline.

    Days without rows are excluded from the baseline rather than treated as zero. The z-score is
    null when the baseline is too short or has zero variance.
    """
    metric_window = Window.partitionBy("metric").orderBy(unix_date("day"))
    baseline_window = metric_window.rangeBetween(-baseline_days, -1)
    has_min_history = count("value").over(baseline_window) >= min_baseline_days
    mean = when(has_min_history, avg("value").over(baseline_window))
    z_score = try_divide(
        col("value") - mean, stddev_samp("value").over(baseline_window)
    )
    return (
        daily_counts(payments, activity)
        .withColumns({"baseline_mean": mean, "z_score": z_score})
        .withColumn("is_anomaly", coalesce(F.abs("z_score") > z_limit, lit(False)))
    )


def _arrival_delay_days() -> Column:
    """Return calendar days from event date to arrival, or 0 for an early or unknown arrival."""
    return greatest(datediff("recorded_at", "day"), lit(0))
