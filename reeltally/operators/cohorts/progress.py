"""Cohort retention, funnel and payback, with each user assigned to their first sign-up month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    when,
)

from reeltally.functions.dates import month_number, month_of
from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import cash_in, is_charge, is_trial, payment_count
from reeltally.operators.billing.commissions import partner_rates
from reeltally.operators.subscribers.conversion import trial_outcomes
from reeltally.plans.skew import join_lookup


def first_cohorts(users: DataFrame) -> DataFrame:
    """Return each user's earliest sign-up month, ignoring rows with a null user id or date."""
    return (
        users.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id")
        .agg(month_of(F.min("created_at")).alias("cohort"))
    )


def retention_by_age(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Count active and charged users by cohort and calendar months since sign-up.

    The age is negative for payments dated before the sign-up. Ages without payments are omitted.
    """
    month = month_number("payment_date")
    user_months = payments.groupBy("user_id").agg(
        collect_set(month).alias("active_months"),
        collect_set(when(is_charge(), month)).alias("charged_months"),
    )
    members = first_cohorts(users)
    cells = (
        members.join(user_months, "user_id")
        .withColumn("month", explode("active_months"))
        .groupBy("cohort", (col("month") - month_number("cohort")).alias("age"))
        .agg(
            count("*").alias("active_users"),
            count_if(array_contains("charged_months", col("month"))).alias(
                "charged_users"
            ),
        )
    )
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return cells.join(cohort_sizes, "cohort").select(
        "cohort",
        "age",
        "cohort_size",
        "active_users",
        "charged_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def signup_funnel(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Count users per cohort reaching sign-up, trial, first charge and a second charged month."""
    charged_months = col("charged_months")
    return (
        first_cohorts(users)
        .join(trial_outcomes(payments), "user_id", "left")
        .groupBy("cohort")
        .agg(
            count("*").alias("signed_up"),
            count("trial_day").alias("tried"),
            count_if(charged_months >= 1).alias("charged"),
            count_if(charged_months >= 2).alias("renewed"),
        )
    )


def payback(
    users: DataFrame, payments: DataFrame, commissions: DataFrame, price: int
) -> DataFrame:
    """Return each cohort's monthly revenue and commission spend, and whether it has broken even."""
    billed = payments.filter((is_trial() | is_charge()) & isnotnull("payment_date"))
    user_months = (
        join_lookup(billed, partner_rates(commissions), "partner_id")
        .groupBy("user_id", month_of("payment_date").alias("payment_month"))
        .agg(payment_count(), F.sum(when(is_trial(), col("rate_sum"))).alias("spend"))
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("payment_month")
    cumulative_margin = F.sum(col("cash_in") - col("spend")).over(cumulative_window)
    return (
        user_months.join(first_cohorts(users), "user_id")
        .groupBy("cohort", "payment_month")
        .agg(*sum_columns("payment_count", "spend"))
        .select("cohort", "payment_month", cash_in(price), "spend")
        .withColumn("cumulative_margin", cumulative_margin)
        .withColumn("paid_back", col("cumulative_margin") >= 0)
    )
