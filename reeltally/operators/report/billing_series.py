"""Daily billing series over the report's window.

The series are sparse: days with no matching rows are omitted rather than zero-filled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    count,
    dayofmonth,
    inline,
    isnotnull,
    struct,
    transform,
    try_divide,
    when,
)

from reeltally.functions.numbers import percent, round_two_decimals
from reeltally.functions.payments import (
    cash_in,
    is_charge,
    is_trial,
    payment_count,
    payment_day,
    trial_count,
)
from reeltally.plans.pruning import paid_within
from reeltally.settings import DateRange, Settings


def daily_trials(payments: DataFrame, settings: Settings) -> DataFrame:
    """Count trials per day."""
    trials = paid_within(payments, settings.window).filter(is_trial())
    return trials.groupBy(payment_day()).agg(trial_count())


def daily_payments(payments: DataFrame, settings: Settings) -> DataFrame:
    """Count charges per day."""
    charges = paid_within(payments, settings.window).filter(is_charge())
    return charges.groupBy(payment_day()).agg(payment_count())


def daily_cash_in(payments: DataFrame, settings: Settings) -> DataFrame:
    """Compute gross revenue per day."""
    return daily_payments(payments, settings).select("day", cash_in(settings.price))


def daily_new_payer_share(payments: DataFrame, settings: Settings) -> DataFrame:
    """Return users who started a trial as a percentage of all users with a payments row that day.

    The headline KPI of the same name instead treats a user as new only on their first day.
    """
    days = billing_days(payments, settings).filter("trial_count IS NOT NULL")
    return days.select(
        "day", "new_paying_users", "paying_users", "new_paying_users_rate"
    )


def daily_conversion(payments: DataFrame, settings: Settings) -> DataFrame:
    """Divide daily charges from last month's trial users by the trials on the same day last month.

    A charge counts if its user had a trial on any day of the month before the window. Days are
    matched by day of month, so a trial day can appear twice and the 31st may have no match.
    """
    return (
        billing_days(payments, settings)
        .select(col("day").alias("paid_day"), inline("conversions"))
        .select("trial_day", "paid_day", "conversion")
    )


def payments_and_conversion(payments: DataFrame, settings: Settings) -> DataFrame:
    """Return daily charge counts with the day's conversion rate, which is null if unavailable."""
    return (
        billing_days(payments, settings)
        .filter("payment_count IS NOT NULL")
        .select("day", "payment_count", "latest.trial_day", "latest.conversion")
    )


def billing_days(payments: DataFrame, settings: Settings) -> DataFrame:
    """Compute all billing series in one scan, with one row per window day that has a payments row.

    `trial_count` and `payment_count` are null on days with no matching rows. `conversions` lists
    the day's (`trial_day`, `conversion`) pairs. Around a short month there can be two; `latest` is
    the one used in charts.
    """
    before_window = col("day") < settings.window.first
    recent_payments = paid_within(
        payments, DateRange(settings.anchor(2), settings.window.last)
    )
    return (
        _with_conversions(
            _aggregate_daily_counts(recent_payments, before_window), before_window
        )
        .filter(~before_window)
        .withColumn(
            "new_paying_users_rate", percent("new_paying_users", "paying_users")
        )
    )


def _aggregate_daily_counts(payments: DataFrame, before_window: Column) -> DataFrame:
    """Aggregate daily counts. `follow_ups` are charges of users with a trial before the window."""
    has_trials = isnotnull("trial_count")
    # Evaluated after the first aggregation, so each user has at most one row per day.
    has_prior_trial = bool_or(before_window & has_trials & isnotnull("user_id")).over(
        Window.partitionBy("user_id")
    )
    return (
        payments.groupBy("user_id", payment_day())
        .agg(
            _count_ids(is_trial()).alias("trial_count"),
            _count_ids(is_charge()).alias("payment_count"),
        )
        .withColumn("follow_ups", when(has_prior_trial, col("payment_count")))
        .groupBy("day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trial_count", "payment_count", "follow_ups")
            ),
            count(when(has_trials, col("user_id"))).alias("new_paying_users"),
            count("user_id").alias("paying_users"),
        )
    )


def _with_conversions(daily_counts: DataFrame, before_window: Column) -> DataFrame:
    """Add conversion rates, matching each day to earlier trial days with the same day of month."""

    def build_conversion(trials: Column) -> Column:
        rate = round_two_decimals(try_divide(col("follow_ups"), trials["trial_count"]))
        return struct(trials["day"].alias("trial_day"), rate.alias("conversion"))

    trial_day = when(
        before_window & isnotnull("trial_count"), struct("day", "trial_count")
    )
    trial_days = collect_list(trial_day).over(Window.partitionBy(dayofmonth("day")))
    conversions = when(
        isnotnull("follow_ups"), transform("trial_days", build_conversion)
    )
    return (
        daily_counts.withColumn("trial_days", trial_days)
        .withColumn("conversions", conversions)
        .withColumn("latest", array_max("conversions"))
        .drop("trial_days", "follow_ups")
    )


def _count_ids(condition: Column) -> Column:
    """Count non-null payment ids in rows matching `condition`; null if no rows match."""
    return F.sum(when(condition, isnotnull("user_payment_id").cast("int")))
