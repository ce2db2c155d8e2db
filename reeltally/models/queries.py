"""Named queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import (
    daily_forecast,
    hazards,
    lapse_risk,
    level_shifts,
    partner_value,
    predictions,
    segments,
    subscribers,
    title_effects,
)
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def subscriber_forecast(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Forecast the current user base twelve months ahead."""
    return subscribers.subscriber_forecast(Tables(spark, source).payments, settings)


def retention_curve_fit(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Fit a retention curve and project revenue per payer over two years."""
    return subscribers.retention_curve(Tables(spark, source).payments, settings)


def adjusted_title_completion(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate each title's completion rate, adjusted for user effects."""
    tables = Tables(spark, source)
    return title_effects.adjusted_title_completion(tables.activity, tables.titles)


def churn_prediction(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict which payers in a held-out month will not be charged the following month."""
    tables = Tables(spark, source)
    return predictions.churn_prediction(tables.payments, tables.activity, settings)


def trial_conversion_prediction(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict which trials in a held-out month will convert to paid."""
    tables = Tables(spark, source)
    return predictions.trial_conversion_prediction(
        tables.payments, tables.activity, settings
    )


def user_revenue_prediction(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict each user's revenue over three held-out months."""
    return predictions.user_revenue_prediction(Tables(spark, source).payments, settings)


def viewer_segments(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster viewers into four segments by viewing frequency, duration and timing."""
    return segments.viewer_segments(Tables(spark, source).activity)


def daily_kpi_forecast(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return forecast and actual trials, charges and playbacks for the reporting window."""
    tables = Tables(spark, source)
    return daily_forecast.daily_forecast(tables.payments, tables.activity, settings)


def churn_hazard_ratios(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate churn hazard ratios for views, playback duration and completion at equal tenure."""
    tables = Tables(spark, source)
    return hazards.churn_hazard_ratios(
        tables.payments, tables.activity, tables.titles, settings.as_of
    )


def churn_hazard_drift(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Test whether each hazard ratio is constant over subscriber tenure."""
    tables = Tables(spark, source)
    return lapse_risk.churn_hazard_drift(
        tables.payments, tables.activity, tables.titles, settings.as_of
    )


def subscriber_lapse_risk(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate each active subscriber's churn probability this month and the revenue at risk."""
    tables = Tables(spark, source)
    return lapse_risk.subscriber_lapse_risk(
        tables.payments, tables.activity, tables.titles, settings
    )


def partner_value_intervals(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate each partner's lifetime value with a 95% interval and assess its profitability."""
    tables = Tables(spark, source)
    return partner_value.partner_value_intervals(
        tables.payments, tables.commissions, settings
    )


def partner_level_shifts(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the segments between level shifts in each partner's daily trials and charges."""
    return level_shifts.partner_level_shifts(
        Tables(spark, source).payments, settings.as_of
    )
