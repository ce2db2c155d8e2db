"""Partner commissions, acquisition cost and unit economics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import finite_or_null, sum_columns, round_two_decimals
from reeltally.functions.payments import (
    cash_in,
    is_trial,
    payment_count,
    payment_day,
    trial_count,
)


def partner_rates(commissions: DataFrame) -> DataFrame:
    """Return the sum and count of valid commission rates per partner.

    Rates have no effective dates, so every rate of a partner applies to each of its trials.
    Pre-aggregating to a sum and count gives that result without join fan-out on payments. Null and
    non-finite amounts are excluded; zero and negative ones are kept.
    """
    is_valid = (
        col("partner_id").isNotNull() & finite_or_null(col("commission")).isNotNull()
    )
    return (
        commissions.filter(is_valid)
        .groupBy("partner_id")
        .agg(F.sum("commission").alias("rate_sum"), count("*").alias("rate_count"))
    )


def partner_days(payments: DataFrame) -> DataFrame:
    """Count trial rows, trials and charges per day and partner. Also supports streaming input."""
    return (
        payments.filter("payment_date IS NOT NULL")
        .groupBy(payment_day(), "partner_id")
        .agg(count_if(is_trial()).alias("trial_rows"), trial_count(), payment_count())
    )


def aggregate_daily_costs(
    daily_partner_counts: DataFrame, commissions: DataFrame
) -> DataFrame:
    """Roll up `partner_days` by day, adding commission spend and acquisition cost (`cac`).

    Acquisition cost is the mean commission over the day's priced trials, with or without a payment
    id. It is null when no trial has a commission rate.
    """
    return (
        daily_partner_counts.join(partner_rates(commissions), "partner_id", "left")
        .selectExpr(
            "*",
            "if(rate_count IS NULL, trial_rows, 0) AS unpriced_trials",
            "trial_rows * rate_sum AS spend",
            "trial_rows * rate_count AS prices",
        )
        .groupBy("day")
        .agg(
            *sum_columns(
                "trial_count", "payment_count", "trial_rows", "unpriced_trials", "spend"
            ),
            round_two_decimals(try_divide(F.sum("spend"), F.sum("prices"))).alias(
                "cac"
            ),
        )
    )


def daily_acquisition_cost(payments: DataFrame, commissions: DataFrame) -> DataFrame:
    """Compute commission spend and acquisition cost for every day that has a trial."""
    daily_costs = aggregate_daily_costs(
        partner_days(payments.filter(is_trial())), commissions
    )
    return daily_costs.select("day", "trial_rows", "unpriced_trials", "spend", "cac")


def partner_unit_economics(
    payments: DataFrame, commissions: DataFrame, price: int
) -> DataFrame:
    """Compute acquired users, revenue to date, and per-user cost and value for each partner.

    A user and all their charges are attributed to the partner of their first trial. Users whose
    first trial has no partner are grouped under a null partner; users without a trial are excluded.
    """
    acquired_users = (
        payments.filter("user_id IS NOT NULL AND payment_date IS NOT NULL")
        .groupBy("user_id")
        .agg(first_trial().alias("first_trial"), payment_count())
        .filter("first_trial IS NOT NULL")
    )
    partner_totals = acquired_users.groupBy(
        col("first_trial.partner_id").alias("partner_id")
    ).agg(
        count("*").alias("acquired_users"),
        count_if(col("payment_count") > 0).alias("converted_users"),
        *sum_columns("payment_count"),
    )
    revenue_per_user = cash_in(price) / col("acquired_users")
    cost_per_user = col("rate_sum") / col("rate_count")
    return partner_totals.join(partner_rates(commissions), "partner_id", "left").select(
        "partner_id",
        "acquired_users",
        "converted_users",
        cash_in(price),
        revenue_per_user.alias("ltr"),
        cost_per_user.alias("cac"),
        (revenue_per_user - cost_per_user).alias("ltv"),
    )


def commission_audit(
    users: DataFrame, payments: DataFrame, commissions: DataFrame
) -> DataFrame:
    """Report commission paid for trials that acquired no new user, per partner and month.

    Only a known user's first trial row is an acquisition. Later rows, whether additional trials or
    duplicates, are `repeat_trials`, and rows with a null or unknown user id are
    `untraced_trials`. `questionable_spend` is the commission paid for both categories.
    """
    trials = (
        payments.filter(is_trial() & isnotnull("payment_date"))
        .groupBy("user_id", "partner_id", month_of("payment_date").alias("month"))
        .agg(count("*").alias("rows"), F.min("payment_date").alias("earliest"))
    )
    known_users = users.select("user_id", lit(True).alias("is_known")).distinct()
    user_window = Window.partitionBy("user_id").orderBy(
        "earliest", asc_nulls_last("partner_id")
    )
    return (
        trials.join(known_users, "user_id", "left")
        .withColumn("is_first", row_number().over(user_window) == 1)
        .filter("partner_id IS NOT NULL")
        .groupBy("partner_id", "month")
        .agg(
            expr("sum(rows) AS trial_rows"),
            expr("count_if(is_known AND is_first) AS first_trials"),
            expr("sum(if(is_known, 0, rows)) AS untraced_trials"),
        )
        .join(partner_rates(commissions), "partner_id", "left")
        .selectExpr(
            "partner_id",
            "month",
            "trial_rows",
            "first_trials",
            "trial_rows - first_trials - untraced_trials AS repeat_trials",
            "untraced_trials",
            "trial_rows * coalesce(rate_sum, 0) AS spend",
            "(trial_rows - first_trials) * coalesce(rate_sum, 0) AS questionable_spend",
        )
    )


def first_trial() -> Column:
    """Aggregate to the earliest trial, breaking ties by lowest partner id with nulls last."""
    sort_key = struct(
        "payment_date", isnull("partner_id").alias("no_partner"), "partner_id"
    )
    return F.min(when(is_trial(), sort_key))
