"""Named queries for the daily report."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.report import (
    billing_series,
    contributions,
    headline,
    rollup,
    significance,
    viewing_series,
)
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def kpi_report(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the twelve headline KPIs for yesterday and a month earlier, with index and trend."""
    return headline.kpi_report(Tables(spark, source), settings)


def kpi_trials(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count trials started yesterday and on the same day a month earlier."""
    return headline.kpi(Tables(spark, source), settings, "trials")


def kpi_payments(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count charges made yesterday and on the same day a month earlier."""
    return headline.kpi(Tables(spark, source), settings, "payments")


def kpi_conversion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return yesterday's charges per trial for users whose trial began exactly a month earlier."""
    return headline.kpi(Tables(spark, source), settings, "conversion")


def kpi_cash_in(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return gross revenue for yesterday and the same day a month earlier."""
    return headline.kpi(Tables(spark, source), settings, "cash_in")


def kpi_cac(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return customer acquisition cost: the mean partner commission for yesterday's trials."""
    return headline.kpi(Tables(spark, source), settings, "cac")


def kpi_ltr(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return predicted lifetime revenue per sign-up; the previous value uses one fewer cohort."""
    return headline.kpi(Tables(spark, source), settings, "ltr")


def kpi_ltv(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return predicted lifetime value: lifetime revenue minus acquisition cost."""
    return headline.kpi(Tables(spark, source), settings, "ltv")


def kpi_session_minutes(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the mean duration of yesterday's playbacks, in minutes."""
    return headline.kpi(Tables(spark, source), settings, "session_minutes")


def kpi_completion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return yesterday's mean completion rate: the fraction of a title watched per playback."""
    return headline.kpi(Tables(spark, source), settings, "completion")


def kpi_unique_viewers(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count distinct users who started a playback yesterday."""
    return headline.kpi(Tables(spark, source), settings, "unique_viewers")


def kpi_views_per_user(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return yesterday's playbacks per distinct viewer."""
    return headline.kpi(Tables(spark, source), settings, "views_per_user")


def kpi_new_payer_share(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the percentage of yesterday's known payers with no earlier payment record."""
    return headline.kpi(Tables(spark, source), settings, "new_payer_share")


def unit_economics(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return acquisition cost, lifetime value and lifetime revenue for both periods."""
    return headline.unit_economics(Tables(spark, source), settings)


def daily_trials(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return daily trial counts for the last month."""
    return billing_series.daily_trials(Tables(spark, source).payments, settings)


def daily_payments(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return daily charge counts for the last month."""
    return billing_series.daily_payments(Tables(spark, source).payments, settings)


def daily_cash_in(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return daily gross revenue for the last month."""
    return billing_series.daily_cash_in(Tables(spark, source).payments, settings)


def daily_conversion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return charges per trial for the previous month's trial users, by day of the month."""
    return billing_series.daily_conversion(Tables(spark, source).payments, settings)


def daily_new_payer_share(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the percentage of each day's payers who started a trial."""
    return billing_series.daily_new_payer_share(
        Tables(spark, source).payments, settings
    )


def payments_and_conversion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return daily charge counts and conversion rates."""
    return billing_series.payments_and_conversion(
        Tables(spark, source).payments, settings
    )


def daily_session_minutes(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the daily mean playback duration for the last month."""
    return viewing_series.daily_session_minutes(
        Tables(spark, source).activity, settings
    )


def daily_views_per_user(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return daily playbacks, viewers and playbacks per viewer for the last month."""
    return viewing_series.daily_views_per_user(Tables(spark, source).activity, settings)


def daily_completion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the daily mean completion rate for the last month."""
    tables = Tables(spark, source)
    return viewing_series.daily_completion(tables.activity, tables.titles, settings)


def daily_unique_viewers(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count daily distinct viewers of catalog titles for the last month."""
    tables = Tables(spark, source)
    return viewing_series.daily_unique_viewers(tables.activity, tables.titles, settings)


def session_and_completion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the daily mean playback duration and mean completion rate."""
    tables = Tables(spark, source)
    return viewing_series.session_and_completion(
        tables.activity, tables.titles, settings
    )


def kpi_rollup(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Roll up billing and viewing KPIs by week, month and quarter over the full history."""
    tables = Tables(spark, source)
    return rollup.kpi_rollup(tables.payments, tables.activity, settings.price)


def kpi_change_drivers(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Break down each headline KPI's change by partner, cohort, title, genre and device."""
    tables = Tables(spark, source).needing("device", "genre")
    return contributions.change_contributions(tables, settings)


def kpi_significance(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Test each headline KPI's change for statistical significance."""
    return significance.kpi_significance(Tables(spark, source), settings)


def kpi_same_weekday(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compare the headline KPIs with their same-weekday means over the previous four weeks."""
    return headline.kpi_same_weekday(Tables(spark, source), settings)
