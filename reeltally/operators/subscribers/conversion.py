"""User-level conversion from the first trial to the first subsequent charge."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lit,
    size,
    struct,
    to_date,
    transform,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import is_charge, is_trial, payment_day
from reeltally.functions.playbacks import watching_day

# The early viewing period covers the first two weeks of a trial.
EARLY_VIEWING_DAYS = 14

# A trial lasts a month, and its charge can come a few days late.
CONVERSION_WINDOW_DAYS = 35


def trial_outcomes(payments: DataFrame) -> DataFrame:
    """Return `trial_day`, `first_charge_day` and `charged_months` for each user with a trial.

    Only charges on or after the first trial date count. Each user's charges are aggregated into a
    set of dates before the shuffle, so its size is bounded by the number of calendar days.
    """
    eligible_charge_days = F.filter("charge_days", lambda day: day >= col("trial_day"))
    return (
        payments.filter("user_id IS NOT NULL AND payment_date IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min(when(is_trial(), payment_day())).alias("trial_day"),
            collect_set(when(is_charge(), payment_day())).alias("charge_days"),
        )
        .filter("trial_day IS NOT NULL")
        .select(
            "user_id",
            "trial_day",
            array_min(eligible_charge_days).alias("first_charge_day"),
            size(array_distinct(transform(eligible_charge_days, month_of))).alias(
                "charged_months"
            ),
        )
    )


def charged_within(days: int) -> Column:
    """Check whether a `trial_outcomes` row was first charged at most `days` after its trial date."""
    return coalesce(datediff("first_charge_day", "trial_day") <= days, lit(False))


def with_early_viewing(trials: DataFrame, activity: DataFrame) -> DataFrame:
    """Add each user's viewing metrics for the first `EARLY_VIEWING_DAYS` days of their trial.

    The new columns are `watch_days`, `views` and `second_week_views`, all 0 if nothing was played.
    """
    daily_user_views = activity.groupBy("user_id", watching_day()).agg(
        count("*").alias("views")
    )
    return (
        trials.join(daily_user_views, "user_id", "left")
        .withColumn("views", when(_is_early_viewing(), col("views")))
        .withColumn(
            "second_week_views", expr("if(datediff(day, trial_day) >= 7, views, 0)")
        )
        .groupBy(*trials.columns)
        .agg(
            count("views").cast("int").alias("watch_days"),
            *sum_columns("views", "second_week_views"),
        )
    )


def first_charge_conversion(payments: DataFrame) -> DataFrame:
    """Compute conversions (total and within a month) and average days to charge per trial date."""
    is_on_time = col("first_charge_day") <= add_months("trial_day", 1)
    return (
        trial_outcomes(payments)
        .groupBy("trial_day")
        .agg(
            count("*").alias("trial_users"),
            count("first_charge_day").alias("converted_users"),
            count_if(is_on_time).alias("on_time_users"),
            (count("first_charge_day") / count("*")).alias("conversion"),
            avg(datediff("first_charge_day", "trial_day")).alias("avg_days_to_charge"),
        )
    )


def conversion_by_watch_days(
    payments: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Compute conversion by the number of active days in the early viewing period."""
    trials = with_early_viewing(
        _trials_with_known_outcome(payments, activity, as_of), activity
    )
    return _conversion_by(trials, "watch_days")


def conversion_by_first_title(
    payments: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Compute conversion by the first title played in the early viewing period (null if none).

    Ties on start time are broken by the lowest title id.
    """
    first_daily_playbacks = (
        activity.filter("title_id IS NOT NULL")
        .groupBy("user_id", watching_day())
        .agg(F.min(struct("play_start", "title_id")).alias("playback"))
    )
    trials = (
        _trials_with_known_outcome(payments, activity, as_of)
        .join(first_daily_playbacks, "user_id", "left")
        .groupBy("user_id", "converted")
        .agg(
            F.min(when(_is_early_viewing(), col("playback")))["title_id"].alias(
                "title_id"
            )
        )
    )
    return _conversion_by(trials, "title_id")


def _trials_with_known_outcome(
    payments: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Return first trials with complete viewing data and a known `converted` outcome.

    Trials that predate the playback data would appear inactive, and those whose conversion window
    is still open at `as_of` would appear unconverted, so both are excluded.
    """
    first_activity_day = activity.agg(to_date(F.min("play_start"))).scalar()
    return (
        trial_outcomes(payments)
        .filter(col("trial_day") >= first_activity_day)
        .filter(date_add("trial_day", CONVERSION_WINDOW_DAYS) < as_of)
        .select(
            "user_id",
            "trial_day",
            charged_within(CONVERSION_WINDOW_DAYS).alias("converted"),
        )
    )


def _is_early_viewing() -> Column:
    return datediff("day", "trial_day").between(0, EARLY_VIEWING_DAYS - 1)


def _conversion_by(trials: DataFrame, group_key: str) -> DataFrame:
    return (
        trials.groupBy(group_key)
        .agg(
            count("*").alias("trial_users"),
            count_if("converted").alias("converted_users"),
        )
        .withColumn("conversion", col("converted_users") / col("trial_users"))
    )
