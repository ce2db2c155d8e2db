"""Variance decomposition of predicted lifetime revenue by cohort.

Lifetime revenue weights cohorts equally, so a closed beta of thirty users counts as much as a
cohort of a million and can dominate the error. A cohort's lifetime is a ratio of two sums over
accounts. An account's first-order influence on it is its active months minus those expected for
its sign-ups, divided by the cohort size. Variances are sums of products of these influence values
(the delta method), so they can be computed from classes of identical accounts without resampling.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from reeltally.operators.cohorts.intervals import AccountClasses
from reeltally.plans.windows import unpartitioned_window
from reeltally.settings import Settings


def ltr_variance_by_cohort(classes: AccountClasses, settings: Settings) -> DataFrame:
    """Return one row per cohort averaged in lifetime revenue, or all cohorts if there are fewer.

    `std_error` is the standard error of the cohort's `lifetime`. `variance_share` is its share of
    lifetime revenue variance, including covariance from accounts that signed up in several cohorts;
    the shares sum to 1, or are null if total variance is zero. `ltr_without` and `error_without` are
    the leave-one-out lifetime revenue and its standard error, null if there are no other cohorts. A
    single-account cohort has zero standard error.
    """
    window = unpartitioned_window()
    lifetime = col("lifetime")
    num_other_cohorts = count("*").over(window) - 1
    total_variance = F.sum("covariance").over(window)
    variance_without = greatest(
        total_variance - 2 * col("covariance") + col("variance"), lit(0.0)
    )
    revenue_scale = try_divide(lit(settings.price), num_other_cohorts)
    return _cohort_variances(classes.parts.filter("term > 0")).select(
        element_at(lit(classes.cohorts).cast("array<date>"), col("term")).alias(
            "cohort"
        ),
        col("term").alias("cohort_rank"),
        "cohort_size",
        lifetime,
        sqrt("variance").alias("std_error"),
        try_divide("covariance", total_variance).alias("variance_share"),
        ((F.sum(lifetime).over(window) - lifetime) * revenue_scale).alias(
            "ltr_without"
        ),
        (sqrt(variance_without) * revenue_scale).alias("error_without"),
    )


def _cohort_variances(contributions: DataFrame) -> DataFrame:
    """Compute each cohort's lifetime, its `variance` and `covariance` with the sum of lifetimes."""
    cohort_totals = contributions.groupBy("term").agg(
        expr("sum(accounts * denominator) AS cohort_size"),
        expr("sum(accounts * numerator) AS active_months"),
    )
    # Cross-multiply before dividing so an account at the cohort mean has exactly zero influence.
    influence = expr(
        "(numerator * cohort_size - active_months * denominator) / pow(cohort_size, 2)"
    )
    # The broadcast totals and each window partition have at most one row per averaged cohort.
    return (
        contributions.join(broadcast(cohort_totals), "term")
        .withColumn("pull", influence)
        .withColumn(
            "whole_pull", F.sum("pull").over(Window.partitionBy("account_class"))
        )
        .groupBy("term", "cohort_size", expr("active_months / cohort_size AS lifetime"))
        .agg(
            expr("sum(accounts * pull * pull) AS variance"),
            expr("sum(accounts * pull * whole_pull) AS covariance"),
        )
    )
