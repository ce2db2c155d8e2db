"""Named queries that monitor the data quality of reported metrics."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.monitoring import cleaning, counts
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def late_row_impact(spark: SparkSession, source: Location) -> DataFrame:
    """Measure the share of each day's events that arrived after the next morning's report cutoff."""
    tables = Tables(spark, source).needing("recorded_at")
    return counts.late_row_impact(tables.payments, tables.activity)


def daily_kpi_anomalies(spark: SparkSession, source: Location) -> DataFrame:
    """Flag days whose counts deviate sharply from the preceding four weeks."""
    tables = Tables(spark, source)
    return counts.detect_anomalies(tables.payments, tables.activity)


def late_row_nowcast(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate final counts for recent days, accounting for late-arriving rows."""
    tables = Tables(spark, source).needing("recorded_at")
    return counts.nowcast(tables.payments, tables.activity, settings.as_of)


def kpi_cleaning_impact(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compare each headline KPI before and after cleaning duplicate and invalid rows."""
    return cleaning.cleaning_impact(
        Tables(spark, source).needing("recorded_at"), settings
    )
