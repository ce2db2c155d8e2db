"""Release the daily report atomically and report the changes between releases.

Each run date has its own sequence of releases under `releases/as_of=<date>`. A release contains the
`jobs.report` tables, and that module's read functions accept the store returned by `Releases.open`.
A draft can be audited first, so that consumers keep the last valid report if the source is broken.
"""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from reeltally.errors import AuditError
from reeltally.jobs.report import (
    run_daily_report,
    read_chart_definitions,
    read_kpis,
    read_message_lines,
    read_report_metrics,
)
from reeltally.operators.report.audit import (
    AuditThresholds,
    audit_report_values,
    build_findings,
)
from reeltally.operators.report.charts import SERIES
from reeltally.operators.report.headline import METRICS, PayerSummaries
from reeltally.settings import Settings
from reeltally.sinks.releases import Release, Releases
from reeltally.sinks.store import Store
from reeltally.sources.tables import Tables

_METRIC_KEY_COLUMNS = ["section", "series", "day"]
_MAX_REPORTED_FAILURES = 5


def get_releases(store: Store, as_of: date) -> Releases:
    """Return the releases for a run date."""
    return Releases(store, f"releases/as_of={as_of}")


def list_run_dates(store: Store) -> list[date]:
    """List the run dates that have a release or a draft, in ascending order."""
    partitions = store.folders("releases", "as_of=*")
    return [
        date.fromisoformat(partition.removeprefix("as_of=")) for partition in partitions
    ]


def get_latest_released_date(store: Store, until: date = date.max) -> date | None:
    """Return the latest run date on or before `until` that has a release, ignoring drafts."""
    run_dates = reversed(list_run_dates(store))
    return next(
        (
            day
            for day in run_dates
            if day <= until and get_releases(store, day).numbers()
        ),
        None,
    )


def release_report(
    tables: Tables,
    store: Store,
    settings: Settings,
    labels: Mapping[str, str] | None = None,
    summaries: PayerSummaries | None = None,
    limits: AuditThresholds | None = None,
) -> Release:
    """Write the daily report to a draft, then release its KPIs, message and charts atomically.

    If `limits` is given, the draft is audited and the findings are written to its `audit` table. If
    any check fails, an `AuditError` describing the failures is raised and nothing is released.
    """
    releases = get_releases(store, settings.as_of)
    draft = releases.draft()
    run_daily_report(tables, draft, settings, labels, summaries)
    if limits:
        findings = draft.replace_and_read(
            "audit", audit_draft(store, draft, settings, limits)
        )
        _raise_on_audit_failure(findings, draft)
    return releases.release(
        draft, {name: str(value) for name, value in asdict(settings).items()}
    )


def read_release_settings(release: Release) -> Settings:
    """Parse the settings that `release_report` recorded in a release's metadata."""
    metadata = release.notes
    cutoff = release.notes["playback_cutoff"]
    return Settings(
        as_of=date.fromisoformat(metadata["as_of"]),
        playback_cutoff=None if cutoff == "None" else datetime.fromisoformat(cutoff),
        **{name: int(metadata[name]) for name in ("price", "cohorts", "horizon")},
    )


def audit_draft(
    store: Store,
    draft: Store,
    settings: Settings,
    limits: AuditThresholds = AuditThresholds(),
) -> DataFrame:
    """Check a draft for completeness and run `audit_report_values` against the latest release.

    A run date's first draft is compared with an earlier date's release on their overlapping days.
    """
    draft_metrics = read_report_metrics(draft, settings)
    baseline_metrics = draft_metrics.limit(0)
    if baseline_date := get_latest_released_date(store, settings.as_of):
        baseline_metrics = read_report_metrics(
            get_releases(store, baseline_date).open(), Settings(baseline_date)
        )
    return _check_completeness(draft, settings.as_of).unionByName(
        audit_report_values(draft_metrics, baseline_metrics, settings.window, limits)
    )


def read_released_metrics(
    store: Store, as_of: date, release_number: int | None = None
) -> DataFrame:
    """Read a release's metrics (latest by default), with previous values in `replaced_value`."""
    metrics = _compare_with_previous_release(store, as_of, release_number).filter(
        "is_released"
    )
    return metrics.select(
        "release_number", *_METRIC_KEY_COLUMNS, "value", "replaced_value"
    )


def get_restatements(
    store: Store, as_of: date, release_number: int | None = None
) -> DataFrame:
    """Return the metrics 'added', 'restated' or 'withdrawn' in a release, with their `change`."""
    status = (
        when(~col("was_released"), "added")
        .when(~col("is_released"), "withdrawn")
        # Allow for floating-point error: averages of the same rows can vary with summation order.
        .when(expr("abs(value - replaced_value) <= 1e-12 * abs(value)"), None)
        .when(expr("NOT value <=> replaced_value"), "restated")
    )
    return (
        _compare_with_previous_release(store, as_of, release_number)
        .withColumns({"change": col("value") - col("replaced_value"), "status": status})
        .filter("status IS NOT NULL")
        .drop("is_released", "was_released")
    )


def _check_completeness(draft: Store, as_of: date) -> DataFrame:
    """Check row counts of the fixed-size tables. Chart definitions derive from stored charts."""
    message = draft.spark.range(
        int(draft.exists(f"message/as_of={as_of}")), numPartitions=1
    )
    expectations = {
        "kpis": (read_kpis(draft, as_of), len(METRICS)),
        "message_lines": (read_message_lines(draft, as_of), len(METRICS)),
        "message": (message, 1),
        "chart_definitions": (read_chart_definitions(draft, as_of), len(SERIES)),
    }
    row_counts = (
        df.selectExpr(
            f"'{name}' AS subject", "count(*) AS found", f"{expected_count} AS expected"
        )
        for name, (df, expected_count) in expectations.items()
    )
    row_counts = reduce(DataFrame.union, row_counts).withColumn(
        "day", lit(None).cast("date")
    )
    return build_findings(row_counts, "complete", col("found") == col("expected"))


def _raise_on_audit_failure(findings: DataFrame, draft: Store) -> None:
    failures = (
        findings.filter("NOT passed")
        .orderBy(desc("day"), "check_name", "subject")
        .collect()
    )
    if failures:
        details = "; ".join(
            f"{row.subject} of {row.day or 'the run'} is not {row.check_name}"
            f" ({row.found} against {row.expected})"
            for row in failures[:_MAX_REPORTED_FAILURES]
        )
        raise AuditError(
            f"not released, {len(failures)} failed in {draft.path('audit')}: {details}"
        )


def _compare_with_previous_release(
    store: Store, as_of: date, release_number: int | None
) -> DataFrame:
    """Return each metric's value in a release alongside its value in the previous release."""
    releases = get_releases(store, as_of)
    release_number = releases.manifest(release_number).number

    def read_metrics(number: int) -> DataFrame:
        metrics = read_report_metrics(releases.open(number), Settings(as_of))
        return metrics.withColumn("is_own", lit(number == release_number))

    combined_metrics = read_metrics(release_number)
    if release_number > 1:
        combined_metrics = combined_metrics.unionByName(
            read_metrics(release_number - 1)
        )
    comparison = combined_metrics.groupBy(*_METRIC_KEY_COLUMNS).agg(
        expr("max(value) FILTER (WHERE is_own) AS value"),
        expr("max(value) FILTER (WHERE NOT is_own) AS replaced_value"),
        expr("bool_or(is_own) AS is_released"),
        expr("bool_or(NOT is_own) AS was_released"),
    )
    return comparison.select(lit(release_number).alias("release_number"), "*")
