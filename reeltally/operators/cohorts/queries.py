"""Named queries on sign-up cohorts."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.cohorts import (
    error_sources,
    intervals,
    lifetime,
    progress,
    retention,
)
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def cohort_sizes(spark: SparkSession, source: Location) -> DataFrame:
    """Count sign-ups per month."""
    return retention.cohort_sizes(Tables(spark, source).users)


def cohort_active_users(spark: SparkSession, source: Location) -> DataFrame:
    """Count distinct users with a payments row, per cohort and payment month."""
    tables = Tables(spark, source)
    return retention.active_users(tables.users, tables.payments)


def cohort_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Return the share of each cohort with a payments row in each month."""
    tables = Tables(spark, source)
    return retention.retention(tables.users, tables.payments)


def cohort_lifetime(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return expected active months per sign-up for each cohort."""
    tables = Tables(spark, source)
    return lifetime.cohort_lifetime(tables.users, tables.payments, settings.horizon)


def ltr_point_in_time(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return predicted lifetime revenue as of the end of each month."""
    tables = Tables(spark, source)
    return lifetime.ltr_point_in_time(
        tables.users, tables.payments, settings.price, settings.horizon
    )


def ltr_sensitivity(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return predicted lifetime revenue for each horizon and number of cohorts."""
    tables = Tables(spark, source)
    return lifetime.ltr_sensitivity(tables.users, tables.payments, settings.price)


def ltr_ltv_intervals(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return standard errors and 95% confidence intervals for LTR, LTV and their changes."""
    tables = Tables(spark, source)
    classes = intervals.AccountClasses.of(
        tables.users, tables.payments, tables.commissions, settings
    )
    return intervals.lifetime_intervals(classes, settings)


def ltr_error_sources(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each cohort's contribution to LTR variance, and the leave-one-out LTR."""
    tables = Tables(spark, source)
    classes = intervals.AccountClasses.of(
        tables.users, tables.payments, tables.commissions, settings
    )
    return error_sources.ltr_variance_by_cohort(classes, settings)


def cohort_retention_by_age(spark: SparkSession, source: Location) -> DataFrame:
    """Return retention by calendar months since a user's first sign-up."""
    tables = Tables(spark, source)
    return progress.retention_by_age(tables.users, tables.payments)


def signup_funnel(spark: SparkSession, source: Location) -> DataFrame:
    """Count the users in each cohort who reach a trial, a charge and a renewal."""
    tables = Tables(spark, source)
    return progress.signup_funnel(tables.users, tables.payments)


def cohort_payback(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report when each cohort's cumulative revenue covers the commissions paid for its trials."""
    tables = Tables(spark, source)
    return progress.payback(
        tables.users, tables.payments, tables.commissions, settings.price
    )
