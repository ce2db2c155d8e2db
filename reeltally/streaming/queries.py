"""Named queries that run a streaming job over all source files and return its output table.

Each run starts from an empty store in the session's shared directory. To update a table
incrementally across runs, give the job a dedicated store instead.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.report import headline
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sinks.store import Store
from reeltally.sources.tables import Location, Tables
from reeltally.streaming import activation, billing, payers, renewals, viewing
from reeltally.streaming.job import StreamJob


def stream_daily_billing(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return trials, charges, revenue and acquisition cost per day."""
    return _run_from_start(billing.DailyBilling, spark, source, settings)


def stream_trial_conversion(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return trials matched to the same user's charge one month later."""
    return _run_from_start(billing.TrialConversion, spark, source, settings)


def stream_trial_activation(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each trial's time to first playback, using the payment and playback streams."""
    return _run_from_start(activation.TrialActivation, spark, source, settings)


def stream_new_payer_share(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the daily share of first-time payers."""
    return _run_from_start(billing.NewPayerShare, spark, source, settings)


def stream_cohort_retention(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return retention per cohort and payment month."""
    return _run_from_start(billing.CohortRetention, spark, source, settings)


def stream_missed_renewals(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return trials and charges with an overdue renewal, and the reactivation date, if any."""
    return _run_from_start(renewals.MissedRenewals, spark, source, settings)


def stream_daily_engagement(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return playbacks, viewers, playback duration and completion per day."""
    return _run_from_start(viewing.DailyEngagement, spark, source, settings)


def stream_playback_ingest(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return deduplicated playbacks with their `watching_day`."""
    return _run_from_start(viewing.PlaybackIngest, spark, source, settings)


def stream_viewing_sessions(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return viewing sessions, merging those connected by late-arriving playbacks."""
    return _run_from_start(viewing.ViewingSessions, spark, source, settings)


def stream_kpi_report(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the headline KPIs, using streaming summaries in place of the full payment history."""
    tables = Tables(spark, source)
    summaries = payers.refresh_payer_summaries(
        tables, Store.fresh(spark, "payer-summaries")
    )
    return headline.kpi_report(tables, settings, summaries)


def _run_from_start(
    job: type[StreamJob], spark: SparkSession, source: Location, settings: Settings
) -> DataFrame:
    return job(
        Tables(spark, source), Store.fresh(spark, job.table), settings
    ).catch_up()
