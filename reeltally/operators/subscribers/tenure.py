"""Monthly subscription metrics: payer movement, tenure, win-back and survival.

Payments are first aggregated into sorted arrays of month numbers per user. The arrays are bounded
by the number of calendar months and built before the shuffle, so high-volume users cause no skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    lag,
    lit,
    posexplode,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from reeltally.functions.dates import month_number, month_from_number
from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import is_charge, is_trial, payment_day
from reeltally.plans.windows import unpartitioned_window


def subscribed_months_by_user(payments: DataFrame) -> DataFrame:
    """Collect each user's `paid_months`, `trial_months` and their union, `months`."""

    def collect_months(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("month"))))

    is_subscribed = is_trial() | is_charge()
    return (
        payments.filter(is_subscribed)
        .filter("user_id IS NOT NULL AND payment_date IS NOT NULL")
        .withColumn("month", month_number("payment_date"))
        .groupBy("user_id")
        .agg(
            collect_months(is_subscribed).alias("months"),
            collect_months(is_charge()).alias("paid_months"),
            collect_months(is_trial()).alias("trial_months"),
        )
    )


def monthly_payer_movement(payments: DataFrame, price: int) -> DataFrame:
    """Compute new, retained, returned and churned paying users per month.

    A month with no payers is included if the previous month had payers. The output ends at the
    last month with payers.
    """
    month = col("month")
    monthly_payers = (
        subscribed_months_by_user(payments.filter(is_charge()))
        .withColumn("month", explode("months"))
        .groupBy("month")
        .agg(
            count("*").alias("paying_users"),
            count_if(month == col("months")[0]).alias("new_users"),
            count_if(array_contains("months", month - 1)).alias("retained_users"),
        )
        .withColumn("last_month", F.max("month").over(unpartitioned_window()))
    )
    opening_counts = monthly_payers.filter("month < last_month").selectExpr(
        "month + 1 AS month", "paying_users AS opening_users"
    )
    return (
        monthly_payers.unionByName(opening_counts, allowMissingColumns=True)
        .groupBy(month_from_number("month").alias("month"))
        .agg(
            *sum_columns("paying_users", "new_users", "retained_users", "opening_users")
        )
        .withColumns(
            {
                "returned_users": expr("paying_users - new_users - retained_users"),
                "churned_users": expr("opening_users - retained_users"),
                "recurring_revenue": col("paying_users") * price,
            }
        )
        .drop("opening_users")
    )


def build_subscription_spells(payments: DataFrame) -> DataFrame:
    """Return each user's runs of consecutive trial or paid months and the gaps between them."""
    month = col("month")
    # Gaps and islands: month number minus array position is constant across consecutive months.
    spells = (
        subscribed_months_by_user(payments)
        .select("*", posexplode("months").alias("position", "month"))
        .groupBy("user_id", (month - col("position")).alias("run"))
        .agg(
            F.min(month).alias("first"),
            F.max(month).alias("last"),
            count_if(array_contains("paid_months", month))
            .cast("int")
            .alias("paid_months"),
            bool_or(array_contains("trial_months", month)).alias("had_trial"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    return spells.select(
        "user_id",
        row_number().over(user_window).alias("spell_number"),
        month_from_number("first").alias("first_month"),
        month_from_number("last").alias("last_month"),
        "paid_months",
        "had_trial",
        (col("first") - lag("last").over(user_window) - 1).alias("gap_months"),
    )


def winback_rates(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute win-back rates for lapsed users by number of full months unsubscribed.

    Only months completed before `as_of` count. A lapse counts toward `lapses` at each length it
    reached, provided the following month was observed, so recent lapses are not treated as
    permanent churn. `returned_share` is the cumulative probability of returning by that length.
    """
    current_month = lit(as_of.replace(day=1))
    next_subscribed_month = get("months", col("position") + 1)
    last_observed_month = coalesce(
        next_subscribed_month, month_number(current_month) - 1
    )
    lapses = (
        subscribed_months_by_user(payments.filter(payment_day() < current_month))
        .select("months", posexplode("months").alias("position", "month"))
        .groupBy((last_observed_month - col("month") - 1).alias("length"))
        .agg(count("*").alias("lapses"), count(next_subscribed_month).alias("returned"))
        .filter("length > 0")
    )
    still_lapsed_share = product(1 - col("return_rate")).over(
        unpartitioned_window().orderBy("months_away")
    )
    return (
        lapses.withColumn("months_away", explode(sequence(lit(1), "length")))
        .groupBy("months_away")
        .agg(
            *sum_columns("lapses"),
            expr("sum(if(months_away = length, returned, 0)) AS returned")
        )
        .withColumn("return_rate", col("returned") / col("lapses"))
        .withColumn("returned_share", 1 - still_lapsed_share)
    )


def first_paid_run_by_user(payments: DataFrame, as_of: date) -> DataFrame:
    """Return the starting month number (`first`) and `length` of each payer's first paid run.

    Only months completed before `as_of` count.
    """
    first_month = col("months")[0]
    run_length = size(
        F.filter("months", lambda month, position: month - position == first_month)
    )
    charges = payments.filter(is_charge() & (payment_day() < lit(as_of.replace(day=1))))
    return subscribed_months_by_user(charges).select(
        "user_id", first_month.alias("first"), run_length.alias("length")
    )


def first_paid_run_histogram(payments: DataFrame, as_of: date) -> DataFrame:
    """Count `churned` and `still_open` payers by the `length` of their first paid run.

    Only months completed before `as_of` count. A run is open if it includes the last such month.
    """
    is_open = col("first") + col("length") == month_number(lit(as_of))
    return (
        first_paid_run_by_user(payments, as_of)
        .groupBy("length")
        .agg(count_if(~is_open).alias("churned"), count_if(is_open).alias("still_open"))
    )


def survival(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of first paid runs.

    An open run is censored before its next renewal, so it is not at risk at its current length.
    """
    is_last_month = col("tenure") == col("length")
    churned = col("churned")
    still_open = col("still_open")
    hazard = coalesce(try_divide("churned", "at_risk"), lit(0.0))
    return (
        first_paid_run_histogram(payments, as_of)
        .withColumn("tenure", explode(sequence(lit(1), "length")))
        .groupBy("tenure")
        .agg(
            F.sum(when(is_last_month, churned).otherwise(churned + still_open)).alias(
                "at_risk"
            ),
            F.sum(when(is_last_month, churned).otherwise(0)).alias("churned"),
            F.sum(when(is_last_month, still_open).otherwise(0)).alias("still_open"),
        )
        .withColumn("hazard", hazard)
        .withColumn(
            "survival",
            product(1 - hazard).over(unpartitioned_window().orderBy("tenure")),
        )
    )
