"""Named queries that run a job and return its stored output.

Each run writes to an empty store in the session's shared directory. The CLI runs the same jobs
against a persistent target.
"""

from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.jobs import (
    books,
    daily_metrics,
    extract,
    ledger,
    report,
    revisions,
    summaries,
    validation,
)
from reeltally.jobs.accounts import AccountHistory
from reeltally.jobs.arrivals import filter_arrived_before
from reeltally.jobs.history import PayerHistory
from reeltally.jobs.releases import (
    audit_draft,
    release_report,
    read_released_metrics,
    get_releases,
)
from reeltally.operators.cohorts.retention import matrix_as_lists
from reeltally.operators.report import charts, headline, message
from reeltally.operators.report.periods import ComparisonPeriods
from reeltally.operators.report.window import RecentFacts
from reeltally.operators.viewing.sketches import estimate_active_viewers
from reeltally.operators.viewing.turnover import (
    estimate_audience_turnover,
    estimate_genre_turnover,
)
from reeltally.plans.concurrency import run_concurrently
from reeltally.settings import PINNED_SETTINGS, DateRange, Settings
from reeltally.sinks.store import Store
from reeltally.sources.tables import Location, Tables


def daily_report_run(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish the KPIs, message and charts, and return all published metrics."""
    store = Store.fresh(spark, "report")
    report.run_daily_report(Tables(spark, source), store, settings)
    return report.read_report_metrics(store, settings)


def kpi_report_lines(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish only the report message and return its lines."""
    store = Store.fresh(spark, "message")
    lines = message.report_lines(headline.kpi_history(Tables(spark, source), settings))
    report.publish_message(store, settings.as_of, lines)
    return report.read_message_lines(store, settings.as_of).orderBy("ordinal")


def trend_chart_data(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish only the report's eight charts and return their data points."""
    return report.read_chart_points(
        _publish_charts_to_store(spark, source, settings), settings.as_of
    )


def chart_definitions(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish only the report's eight charts and return the definition of each series."""
    return report.read_chart_definitions(
        _publish_charts_to_store(spark, source, settings), settings.as_of
    )


def report_reconciliation(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish the report from a source snapshot and reconcile each KPI with its chart point."""
    store = Store.fresh(spark, "reconciliation")
    return report.run_reconciled_report(Tables(spark, source), store, settings)


def report_rerun(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Publish point-in-time KPIs for the last two runs, then rerun the latest with late data."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "rerun")
    runs = (replace(settings, as_of=settings.as_of - timedelta(days=1)), settings)
    comparison_ranges = ComparisonPeriods(settings, [run.as_of for run in runs]).days
    tables = extract.with_materialized_playbacks(
        tables.needing("recorded_at"), *comparison_ranges
    )
    for run in runs:
        report.publish_kpis(
            store,
            headline.kpi_history(filter_arrived_before(tables, run.midnight), run),
        )
    report.publish_kpis(store, headline.kpi_history(tables, settings))
    return report.read_kpis(store).select(
        "as_of", "metric", *headline.COMPARISON_COLUMNS
    )


def report_releases(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Release, abandon a draft and release again; return the metrics visible after each step."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "releases")

    def read_after_run(run_number: int) -> DataFrame:
        return read_released_metrics(store, settings.as_of).select(
            lit(run_number).alias("after_run"), "*"
        )

    release_report(filter_arrived_before(tables, settings.midnight), store, settings)
    visible_metrics = read_after_run(1)
    tables_two_days_later = filter_arrived_before(
        tables, settings.midnight + timedelta(days=2)
    )
    draft = get_releases(store, settings.as_of).draft()
    report.publish_kpis(draft, headline.kpi_history(tables_two_days_later, settings))
    visible_metrics = visible_metrics.unionByName(read_after_run(2))
    release_report(tables, store, settings)
    return visible_metrics.unionByName(read_after_run(3))


def release_audit(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Release the point-in-time report, then build and audit a draft that includes late data."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "audit")
    release_report(filter_arrived_before(tables, settings.midnight), store, settings)
    draft = get_releases(store, settings.as_of).draft()
    report.run_daily_report(tables, draft, settings)
    return audit_draft(store, draft, settings)


def kpi_revisions(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Release the last two point-in-time reports, restate stale ones and return KPI revisions."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "revisions")
    runs = (replace(settings, as_of=settings.as_of - timedelta(days=1)), settings)
    release_tasks = (
        partial(release_report, filter_arrived_before(tables, run.midnight), store, run)
        for run in runs
    )
    run_concurrently(spark, *release_tasks)
    revisions.restate_stale_reports(tables, store)
    return revisions.kpi_revisions(store)


def kpi_report_backfill(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Backfill KPIs for the 25 run dates ending on `settings.as_of`."""
    store = Store.fresh(spark, "backfill")
    date_range = DateRange(settings.as_of - timedelta(days=24), settings.as_of)
    report.backfill_kpis(Tables(spark, source), store, settings, date_range)
    return report.read_kpis(store).select(
        "as_of", "report_day", "metric", *headline.COMPARISON_COLUMNS
    )


def source_extract(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Write the five extracts and return their column profiles."""
    store = Store.fresh(spark, "extract")
    extract.extract_sources(Tables(spark, source), store, settings.playback_cutoff)
    return extract.profile_extracts(store)


def source_validation(spark: SparkSession, source: Location) -> DataFrame:
    """Quarantine rows that fail validation and return the counts for each check."""
    return validation.validate_sources(
        Tables(spark, source), Store.fresh(spark, "validation")
    )


def daily_metrics_refresh(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the daily metrics table in three incremental batches and return its final state."""
    tables = Tables(spark, source).needing("recorded_at")
    store = Store.fresh(spark, "daily-metrics")
    daily_metrics.refresh_daily_metrics(
        tables.payments,
        tables.activity,
        store,
        settings.price,
        _get_batch_cutoffs(settings),
    )
    return daily_metrics.read_daily_metrics(store)


def payments_merge(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the payments ledger in three incremental batches and return its final state."""
    tables = Tables(spark, source).needing("recorded_at")
    store = Store.fresh(spark, "ledger")
    ledger.merge_payments(tables.payments, store, _get_batch_cutoffs(settings))
    return ledger.read_ledger(store)


def billing_month_close(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Close the books for every month and return the entries and adjustments."""
    tables = Tables(spark, source).needing("recorded_at")
    store = Store.fresh(spark, "books")
    return books.close_books(tables.payments, store, settings)


def cohort_retention_matrix(spark: SparkSession, source: Location) -> DataFrame:
    """Write the retention table in wide format and return its rows as lists."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "matrix")
    return matrix_as_lists(
        summaries.publish_retention_matrix(tables.users, tables.payments, store)
    )


def approx_active_viewers(spark: SparkSession, source: Location) -> DataFrame:
    """Write daily viewer sketches and use them to estimate rolling active viewer counts."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "sketches")
    return estimate_active_viewers(
        summaries.publish_viewer_sketches(tables.activity, store)
    )


def approx_audience_turnover(spark: SparkSession, source: Location) -> DataFrame:
    """Write daily audience sketches and estimate retained, acquired and churned viewers."""
    tables = Tables(spark, source)
    store = Store.fresh(spark, "audience")
    return estimate_audience_turnover(
        summaries.publish_audience_sketches(tables.activity, store)
    )


def approx_genre_turnover(spark: SparkSession, source: Location) -> DataFrame:
    """Write daily genre sketches and distinguish genre switching from acquisition and churn."""
    tables = Tables(spark, source).needing("genre")
    store = Store.fresh(spark, "genres")
    return estimate_genre_turnover(
        summaries.publish_genre_sketches(tables.activity, tables.titles, store)
    )


def payer_history(spark: SparkSession, source: Location) -> DataFrame:
    """Write sign-ups and payment days bucketed by user, and join them without a shuffle."""
    tables = Tables(spark, source)
    history = PayerHistory(Store.fresh(spark, "history"))
    history.refresh(tables.users, tables.payments)
    return history.payer_days()


def account_months(spark: SparkSession, source: Location) -> DataFrame:
    """Write payments and viewing activity bucketed by user, and combine them by month."""
    tables = Tables(spark, source)
    history = AccountHistory(Store.fresh(spark, "accounts"))
    history.refresh(tables.users, tables.payments, tables.activity)
    return history.months()


def _publish_charts_to_store(
    spark: SparkSession, source: Location, settings: Settings
) -> Store:
    tables = Tables(spark, source)
    store = Store.fresh(spark, "charts")
    kpis = headline.kpi_history(tables, settings, charts.CHARTED_KPIS)
    points = charts.chart_points(RecentFacts.of(tables, settings), settings, kpis)
    report.publish_charts(store, settings.as_of, points)
    return store


def _get_batch_cutoffs(settings: Settings) -> list[datetime]:
    """Return cutoffs for three batches: closed months, month to date, and the run date onward."""
    return [
        datetime.combine(day, time())
        for day in (settings.month().first, settings.as_of)
    ]
