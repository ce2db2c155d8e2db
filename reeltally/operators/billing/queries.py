"""Named queries on trials, charges and commissions."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.billing import attribution, commissions, cover, facts
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def first_payments(spark: SparkSession, source: Location) -> DataFrame:
    """Return each known user's first payment day."""
    tables = Tables(spark, source)
    return facts.first_payments(tables.users, tables.payments)


def payment_facts(spark: SparkSession, source: Location) -> DataFrame:
    """Return known users' payments with their day, month, cohort and first payment day."""
    tables = Tables(spark, source)
    return facts.payment_facts(tables.users, tables.payments)


def double_charges(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find users charged more than once on the same day."""
    return facts.double_charges(Tables(spark, source).payments, settings.price)


def daily_acquisition_cost(spark: SparkSession, source: Location) -> DataFrame:
    """Compute daily commission spend and acquisition cost over the full history."""
    tables = Tables(spark, source)
    return commissions.daily_acquisition_cost(tables.payments, tables.commissions)


def partner_unit_economics(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute acquired users, revenue, and per-user cost and value for each partner."""
    tables = Tables(spark, source)
    return commissions.partner_unit_economics(
        tables.payments, tables.commissions, settings.price
    )


def title_revenue_attribution(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Attribute each month's revenue to the titles its payers watched."""
    tables = Tables(spark, source)
    return attribution.title_revenue(tables.payments, tables.activity, settings.price)


def unpaid_viewing(spark: SparkSession, source: Location) -> DataFrame:
    """Count daily playbacks by users with no active trial or paid period."""
    tables = Tables(spark, source)
    return cover.unpaid_viewing(tables.payments, tables.activity)


def daily_subscriber_base(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count active paid and trial subscribers per day."""
    return cover.subscriber_base(Tables(spark, source).payments, settings.as_of)


def recognized_revenue(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute monthly cash in, recognized revenue and deferred revenue."""
    return cover.recognized_revenue(Tables(spark, source).payments, settings.price)


def commission_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Report commission paid for repeated or untraceable trials, per partner and month."""
    tables = Tables(spark, source)
    return commissions.commission_audit(
        tables.users, tables.payments, tables.commissions
    )
