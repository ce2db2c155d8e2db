"""Named queries on subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.subscribers import conversion, profiles, tenure
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def first_charge_conversion(spark: SparkSession, source: Location) -> DataFrame:
    """Compute conversion from first trial to first charge, including late charges."""
    return conversion.first_charge_conversion(Tables(spark, source).payments)


def trial_engagement_conversion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute conversion by the number of active days in the first two weeks of the trial."""
    tables = Tables(spark, source)
    return conversion.conversion_by_watch_days(
        tables.payments, tables.activity, settings.as_of
    )


def subscriber_movement(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute new, retained, returned and churned payers and recurring revenue per month."""
    return tenure.monthly_payer_movement(Tables(spark, source).payments, settings.price)


def subscription_spells(spark: SparkSession, source: Location) -> DataFrame:
    """Return each user's runs of consecutive subscribed months."""
    return tenure.build_subscription_spells(Tables(spark, source).payments)


def subscriber_survival(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the survival curve of paying subscribers, treating open runs as right-censored."""
    return tenure.survival(Tables(spark, source).payments, settings.as_of)


def subscriber_profiles(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute billing and viewing totals per user, flagging those who pay but do not watch."""
    tables = Tables(spark, source)
    return profiles.subscriber_profiles(
        tables.users, tables.payments, tables.activity, settings
    )


def first_title_conversion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute conversion by the first title a user played during the trial."""
    tables = Tables(spark, source)
    return conversion.conversion_by_first_title(
        tables.payments, tables.activity, settings.as_of
    )


def subscriber_winback(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute win-back rates for lapsed users by number of months unsubscribed."""
    return tenure.winback_rates(Tables(spark, source).payments, settings.as_of)
