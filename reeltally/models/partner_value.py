"""Estimate partner profitability, with confidence intervals to separate it from sampling noise.

Revenue to date favours older partners, and a raw mean ranks the smallest partners at both extremes.
Every user is therefore observed for the same number of months, and each partner's mean is shrunk
towards the overall mean according to its uncertainty (Bühlmann and Straub, 1970).

Payments are aggregated per user in one pass. The remaining steps work on one row per partner.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    sqrt,
    var_pop,
    when,
)

from reeltally.functions.dates import month_number
from reeltally.functions.payments import is_charge
from reeltally.operators.billing.commissions import first_trial, partner_rates
from reeltally.plans.workspace import materialize
from reeltally.settings import Settings

# Variance of the partners' true means: the observed variation in excess of within-partner noise.
_BETWEEN_GROUP_VARIANCE_SQL = """
    greatest(0, try_divide(
        sum(users * pow(mean - overall, 2)) - (count(*) - 1) * max(noise),
        sum(users) - sum(pow(users, 2)) / sum(users)
    ))
"""


def partner_value_intervals(
    payments: DataFrame,
    commissions: DataFrame,
    settings: Settings,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each partner's observed and estimated revenue per user, and LTV confidence interval.

    The `verdict` is 'pays_off' or 'loses' if the `ltv` interval excludes 0, otherwise 'undecided'.
    Partners without a commission, including the null partner, have a null `ltv` and `verdict`.
    Estimates require at least one partner with two users and some variation between users. The
    intervals treat both variance components as known, so they are somewhat too narrow when there
    are few partners.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must be between 0 and 1")
    partner_stats = (
        acquired_users(payments, settings)
        .groupBy("partner_id")
        .agg(
            count("*").alias("users"),
            avg("revenue").alias("mean"),
            var_pop("revenue").alias("variance"),
        )
    )
    cac = col("rate_sum") / col("rate_count")
    ltv = col("estimate") - cac
    margin_of_error = col("std_error") * NormalDist().inv_cdf((1 + confidence) / 2)
    verdict = (
        when(ltv > margin_of_error, "pays_off")
        .when(ltv < -margin_of_error, "loses")
        .when(ltv.isNotNull(), "undecided")
    )
    return (
        with_credibility_estimates(materialize(partner_stats, "partner-revenue"))
        .join(partner_rates(commissions), "partner_id", "left")
        .select(
            "partner_id",
            col("users").alias("acquired_users"),
            col("mean").alias("observed_ltr"),
            "credibility",
            col("estimate").alias("ltr"),
            "std_error",
            cac.alias("cac"),
            ltv.alias("ltv"),
            (ltv - margin_of_error).alias("lower_bound"),
            (ltv + margin_of_error).alias("upper_bound"),
            verdict.alias("verdict"),
        )
    )


def acquired_users(payments: DataFrame, settings: Settings) -> DataFrame:
    """Return each user's first-trial `partner_id` and their `revenue` within the horizon.

    Revenue is the price times the number of charged calendar months after the trial month, so
    duplicate charges add nothing. Users are included only once their full horizon has elapsed.
    """
    trial_month = month_number("trial.payment_date")
    horizon = settings.horizon
    charged_months = collect_set(when(is_charge(), month_number("payment_date")))
    months_in_horizon = F.filter(
        "months", lambda month: (month - trial_month).between(1, horizon)
    )
    revenue = size(months_in_horizon).cast("bigint") * settings.price
    return (
        payments.filter("user_id IS NOT NULL AND payment_date IS NOT NULL")
        .groupBy("user_id")
        .agg(first_trial().alias("trial"), charged_months.alias("months"))
        .filter(trial_month + horizon < month_number(lit(settings.as_of)))
        .select("user_id", "trial.partner_id", revenue.alias("revenue"))
    )


def with_credibility_estimates(groups: DataFrame) -> DataFrame:
    """Add an `estimate` and its `std_error` to materialized rows of `users`, `mean` and `variance`.

    The estimate weights the group mean by `credibility` and the collective mean by the remainder.
    The standard error includes the uncertainty of the collective mean.
    """
    groups = _with_global_aggregates(
        groups,
        noise="try_divide(sum(users * variance), sum(users - 1))",
        overall="sum(users * mean) / sum(users)",
    )
    groups = _with_global_aggregates(
        groups, spread=_BETWEEN_GROUP_VARIANCE_SQL
    ).withColumn("weight", expr("try_divide(1, spread + noise / users)"))
    groups = _with_global_aggregates(
        groups, common="sum(weight * mean) / sum(weight)", weights="sum(weight)"
    )
    credibility = col("spread") * col("weight")
    mse = credibility * col("noise") / col("users") + (1 - credibility) ** 2 / col(
        "weights"
    )
    return groups.withColumns(
        {
            "credibility": credibility,
            "estimate": credibility * col("mean") + (1 - credibility) * col("common"),
            "std_error": sqrt(mse),
        }
    ).drop("noise", "overall", "spread", "weight", "common", "weights")


def _with_global_aggregates(df: DataFrame, **aggregates: str) -> DataFrame:
    """Add SQL aggregates over all rows as constant columns."""
    values = df.selectExpr(*aggregates.values()).first()
    return df.withColumns(
        {name: lit(v).cast("double") for name, v in zip(aggregates, values)}
    )
