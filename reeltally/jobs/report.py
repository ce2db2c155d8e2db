"""Publish the daily report and backfill its history.

The tables are partitioned by run date: `kpis`, `message_lines`, `message` (UTF-8 text), `charts`
(also partitioned by chart), `chart_definitions` and `reconciliation`. Republishing a date
overwrites only that date's partitions.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reeltally.errors import InputError
from reeltally.jobs.extract import snapshot_tables
from reeltally.operators.report.charts import (
    CHARTS,
    chart_definitions,
    chart_points,
    kpi_points,
)
from reeltally.operators.report.headline import METRICS, PayerSummaries, kpi_history
from reeltally.operators.report.message import report_lines, report_message
from reeltally.operators.report.reconciliation import reconcile
from reeltally.operators.report.window import RecentFacts
from reeltally.plans.concurrency import run_concurrently
from reeltally.settings import DateRange, Settings
from reeltally.sinks.store import Store
from reeltally.sources.database import DatabaseSource
from reeltally.sources.tables import Tables

KPI_COLUMNS = (
    "report_day date, ordinal int, metric string, unit string, current_value double,"
    " previous_value double, mom_index double, trend string"
)
_KPI_SCHEMA = f"{KPI_COLUMNS}, as_of date"
_LINE_SCHEMA = "report_day date, ordinal int, line string"
_POINT_SCHEMA = "series string, day date, value double, chart string"
_DEFINITION_SCHEMA = (
    "chart string, series string, ordinal int, title string, mark string, axis string,"
    " stacked_on string, points bigint, min_value double, max_value double"
)


def run_daily_report(
    tables: Tables,
    store: Store,
    settings: Settings,
    labels: Mapping[str, str] | None = None,
    summaries: PayerSummaries | None = None,
) -> None:
    """Publish the KPIs, message and chart points for one run date.

    Building the KPI query plan opens all five tables, so invalid input fails the run before
    anything is published. Playbacks are scanned once and payments twice, for recent rows and for
    the history. A database can change between scans, so it is snapshotted first with one read per
    table. The message and charts read their KPIs from the stored table.
    """
    if isinstance(tables.source, DatabaseSource):
        tables = snapshot_tables(tables, settings.playback_cutoff)
    recent_facts = RecentFacts.of(tables, settings).stored()
    publish_kpis(
        store, kpi_history(tables, settings, summaries=summaries, recent=recent_facts)
    )
    kpis = read_kpis(store, settings.as_of)
    run_concurrently(
        store.spark,
        lambda: publish_message(store, settings.as_of, report_lines(kpis, labels)),
        lambda: publish_charts(
            store, settings.as_of, chart_points(recent_facts, settings, kpis)
        ),
    )


def run_reconciled_report(
    tables: Tables, store: Store, settings: Settings
) -> DataFrame:
    """Run the report on a snapshot of any source, then publish and return its reconciliation."""
    run_daily_report(snapshot_tables(tables, settings.playback_cutoff), store, settings)
    reconciliation = reconcile(read_report_metrics(store, settings))
    return store.replace_and_read(
        f"reconciliation/as_of={settings.as_of}", reconciliation
    )


def backfill_kpis(
    tables: Tables,
    store: Store,
    settings: Settings,
    date_range: DateRange,
    dates_per_pass: int = 92,
) -> list[date]:
    """Publish KPIs for the run dates missing from the store, and return those dates.

    Each pass over the inputs processes up to `dates_per_pass` run dates. Completed passes are
    persisted, so an interrupted backfill resumes where it left off.
    """
    if date_range.length < 1:
        raise InputError(
            f"the first run date {date_range.first} is after the last, {date_range.last}"
        )
    complete_runs = (
        read_kpis(store).groupBy("as_of").count().filter(col("count") == len(METRICS))
    )
    published_dates = {row.as_of for row in complete_runs.collect()}
    missing_dates = [day for day in date_range.days() if day not in published_dates]
    for start in range(0, len(missing_dates), dates_per_pass):
        batch_dates = missing_dates[start : start + dates_per_pass]
        publish_kpis(store, kpi_history(tables, settings, run_dates=batch_dates))
    return missing_dates


def publish_kpis(store: Store, kpis: DataFrame) -> None:
    """Write the output of `kpi_history`, partitioned by run date."""
    store.replace_partitions("kpis", kpis, ["as_of"])


def publish_message(store: Store, as_of: date, lines: DataFrame) -> None:
    """Write a run's message both as a table of lines and as a single text file."""
    store.replace_partitions(
        "message_lines", lines.withColumn("as_of", lit(as_of)), ["as_of"]
    )
    message = report_message(read_message_lines(store, as_of)).select(
        "message", lit(as_of).alias("as_of")
    )
    store.replace_partitions("message", message, ["as_of"], file_format="text")


def publish_charts(store: Store, as_of: date, points: DataFrame) -> None:
    """Write a run's chart points, partitioned by chart, and the chart definitions."""
    store.rebuild_partitions(
        f"charts/as_of={as_of}", points, [f"chart={name}" for name in CHARTS]
    )
    definitions = chart_definitions(read_chart_points(store, as_of))
    store.replace(f"chart_definitions/as_of={as_of}", definitions)


def read_kpis(store: Store, as_of: date | None = None) -> DataFrame:
    """Read the published KPIs for one run date, or for all dates if `as_of` is omitted."""
    return store.read("kpis", _KPI_SCHEMA, [f"as_of={as_of}"] if as_of else None)


def read_message_lines(store: Store, as_of: date) -> DataFrame:
    """Read the published message lines for a run date."""
    return store.read(f"message_lines/as_of={as_of}", _LINE_SCHEMA)


def read_chart_points(store: Store, as_of: date) -> DataFrame:
    """Read the published chart points for a run date."""
    points = store.read(f"charts/as_of={as_of}", _POINT_SCHEMA)
    return points.select("chart", "series", "day", "value")


def read_chart_definitions(store: Store, as_of: date) -> DataFrame:
    """Read the published chart definitions for a run date."""
    return store.read(f"chart_definitions/as_of={as_of}", _DEFINITION_SCHEMA)


def read_report_metrics(store: Store, settings: Settings) -> DataFrame:
    """Read all published metrics for a run: a 'kpi' section plus one section per chart."""
    return (
        kpi_points(read_kpis(store, settings.as_of), settings, "kpi")
        .unionByName(read_chart_points(store, settings.as_of))
        .select(lit(settings.as_of).alias("as_of"), "*")
        .withColumnRenamed("chart", "section")
    )
