"""Payment deduplication, first payment dates, payment facts and double charge detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from reeltally.functions.dates import month_of
from reeltally.functions.payments import is_charge, payment_day
from reeltally.plans.skew import find_hot_keys, is_in_null_safe, join_lookup

# Sort columns that determine a payment's latest version, in priority order. Nulls sort lowest.
_VERSION_ORDER = ("recorded_at", "payment_date", "is_trial", "partner_id", "user_id")


def latest_version() -> Column:
    """Aggregate to a payment's latest version, as a struct of all columns except its id."""
    return F.max(struct(*_VERSION_ORDER))


def latest_versions(payments: DataFrame) -> DataFrame:
    """Deduplicate payments to the latest row per payment id, dropping rows with a null id.

    Uses an aggregate rather than a window so hot keys are partially aggregated before the shuffle.
    """
    return (
        payments.filter("user_payment_id IS NOT NULL")
        .groupBy("user_payment_id")
        .agg(latest_version().alias("latest"))
        .select("user_payment_id", "latest.*")
    )


def first_payments(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each known user's first payment day, across all payment types.

    The day is null if all of the user's payment dates are null.
    """
    first_days = payments.groupBy("user_id").agg(
        F.min(payment_day()).alias("first_payment_day")
    )
    return first_days.join(users.select("user_id").distinct(), "user_id")


def payment_facts(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrich known users' payments with day, month, cohort and the user's first payment day.

    A payment appears once per sign-up row of its user. Hot keys with too many sign-up rows to pack
    into one lookup row use a regular join, which AQE broadcasts or splits based on runtime sizes.
    """
    sign_ups = users.select("user_id", month_of("created_at").alias("cohort"))
    is_hot_key = is_in_null_safe("user_id", find_hot_keys(users, "user_id"))
    hot_key_payments = (
        payments.filter(is_hot_key).join(sign_ups.filter(is_hot_key), "user_id")
        # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
        .join(broadcast(first_payments(users, payments).filter(is_hot_key)), "user_id")
    )
    on_first_day = coalesce(payment_day() == col("first_payment_day"), lit(False))
    return (
        _join_user_cohorts(payments, sign_ups.filter(~is_hot_key))
        .unionByName(hot_key_payments)
        .select(
            "user_payment_id",
            "user_id",
            "is_trial",
            payment_day().alias("payment_day"),
            month_of("payment_date").alias("payment_month"),
            "cohort",
            "first_payment_day",
            on_first_day.alias("on_first_day"),
        )
    )


def _join_user_cohorts(payments: DataFrame, sign_ups: DataFrame) -> DataFrame:
    """Add `cohort` and `first_payment_day` through a lookup with one row per user.

    Sign-ups are aggregated into per-cohort counts before the join and exploded afterwards, to avoid
    skew from users with many payments.
    """
    sign_up_counts = sign_ups.groupBy("user_id", "cohort").count()
    user_lookup = (
        sign_up_counts.select("user_id", struct("cohort", "count").alias("sign_up"))
        .unionByName(
            payments.select("user_id", payment_day()), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            collect_list("sign_up").alias("sign_ups"),
            F.min("day").alias("first_payment_day"),
        )
    )
    return (
        join_lookup(payments, user_lookup, "user_id", "inner")
        .select("*", inline("sign_ups"))
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .drop("sign_ups", "count", "copy")
    )


def double_charges(payments: DataFrame, price: int) -> DataFrame:
    """Find days on which a user was charged under multiple payment ids, with the excess amount.

    Rows with the same payment id on the same day are duplicates and count as one charge.
    """
    charges = (
        payments.filter(is_charge())
        .dropna(subset=["user_payment_id", "user_id", "payment_date"])
        .groupBy("user_id", payment_day(), "user_payment_id")
        .agg(F.min("payment_date").alias("charged_at"))
    )
    first_charge = F.min(struct("charged_at", "user_payment_id"))
    return (
        charges.groupBy("user_id", "day")
        .agg(
            count("*").alias("charges"),
            first_charge["user_payment_id"].alias("first_payment_id"),
        )
        .filter("charges > 1")
        .withColumn("excess_amount", (col("charges") - 1) * price)
    )
