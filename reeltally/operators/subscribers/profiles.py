"""Subscriber profiles that combine billing and viewing metrics into one row per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, isnotnull, to_date, when

from reeltally.functions.payments import (
    cash_in,
    is_charge,
    is_trial,
    payment_count,
    payment_day,
)
from reeltally.functions.playbacks import (
    has_positive_duration,
    playback_seconds,
    watching_day,
)
from reeltally.settings import DateRange, Settings


def subscriber_profiles(
    users: DataFrame, payments: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute lifetime totals for each user in `users`, ignoring undated payments and playbacks.

    A user is `dormant` if they have a charge but no playback in the reporting window. Each table
    is aggregated to one row per user first, so the joins need no additional shuffle.
    """
    accounts = (
        users.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(to_date(F.min("created_at")).alias("signup_day"))
    )
    return (
        accounts.join(_billing_totals(payments, settings.window), "user_id", "left")
        .join(_viewing_totals(activity, settings.window), "user_id", "left")
        .fillna(
            {
                "payment_count": 0,
                "views": 0,
                "minutes": 0.0,
                "pays": False,
                "watches": False,
            }
        )
        .select(
            "user_id",
            "signup_day",
            "first_trial_day",
            "last_charge_day",
            cash_in(settings.price),
            "views",
            "minutes",
            "last_watch_day",
            expr("pays AND NOT watches").alias("dormant"),
        )
    )


def _billing_totals(payments: DataFrame, window: DateRange) -> DataFrame:
    charge_day = when(is_charge() & isnotnull("user_payment_id"), payment_day())
    return (
        payments.filter("payment_date IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min(when(is_trial(), payment_day())).alias("first_trial_day"),
            F.max(charge_day).alias("last_charge_day"),
            payment_count(),
            bool_or(charge_day.between(*window)).alias("pays"),
        )
    )


def _viewing_totals(activity: DataFrame, window: DateRange) -> DataFrame:
    return (
        activity.filter("play_start IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("*").alias("views"),
            (F.sum(when(has_positive_duration(), playback_seconds())) / 60).alias(
                "minutes"
            ),
            F.max(watching_day()).alias("last_watch_day"),
            bool_or(watching_day().between(*window)).alias("watches"),
        )
    )
