"""Query released KPIs across run dates: latest values, point-in-time values and staleness.

Late-arriving rows change days that a report has already covered. A single pass over the inputs
recomputes the KPIs for any number of released run dates, and only dates whose values have changed
are restated. The releases themselves are read in a single scan, limited to the files listed in
their manifests.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    regexp_extract,
    struct,
)

from reeltally.jobs.releases import (
    release_report,
    get_releases,
    list_run_dates,
    read_release_settings,
)
from reeltally.jobs.report import KPI_COLUMNS
from reeltally.operators.report.audit import AuditThresholds
from reeltally.operators.report.headline import METRIC_NAMES, kpi_history
from reeltally.settings import DateRange
from reeltally.sinks.releases import Release
from reeltally.sinks.store import Store
from reeltally.sources.tables import Tables

ALL_RUNS = DateRange(date.min, date.max)

# Lifetime revenue and value change with payments on any date, so they cannot indicate late data.
DATED_KPIS = tuple(name for name in METRIC_NAMES if name not in ("ltr", "ltv"))

_VALUE_COLUMNS = ("current_value", "previous_value")
_RELEASE_SCHEMA = pa.schema(
    {
        "as_of": pa.date32(),
        "release_number": pa.int32(),
        "released_at": pa.timestamp("us", "UTC"),
        "draft": pa.string(),
    }
)


def read_released_kpis(
    store: Store, runs: DateRange = ALL_RUNS, seen_at: datetime | None = None
) -> DataFrame:
    """Read the KPIs of each run date's latest release, with `release_number` and `released_at`.

    Pass `seen_at` for a point-in-time read; a naive datetime is interpreted in the system time
    zone. Run dates with no release at that time return no rows.
    """
    releases = _list_releases(store, runs)
    if seen_at:
        releases = [
            (day, release)
            for day, release in releases
            if release.moment <= seen_at.astimezone(UTC)
        ]
    return _read_kpis_for_releases(store, list(dict(releases).items()))


def kpi_revisions(store: Store, runs: DateRange = ALL_RUNS) -> DataFrame:
    """Summarize how each KPI changed between the first and latest release of each run date.

    `restatements` counts the releases that changed the current or previous value. `change` is the
    difference in the report day's value, and `trend_flipped` is true if the first and latest
    releases have different trends.
    """
    values = struct(*_VALUE_COLUMNS)
    release_number = col("release_number")
    prior_values = lag(values).over(
        Window.partitionBy("as_of", "metric").orderBy(release_number)
    )
    first = min_by("current_value", release_number)
    latest = max_by("current_value", release_number)
    return (
        _read_kpis_for_releases(store, _list_releases(store, runs))
        .withColumn(
            "is_restated", (release_number > 1) & ~values.eqNullSafe(prior_values)
        )
        .groupBy("as_of", "metric")
        .agg(
            count("*").alias("releases"),
            count_if("is_restated").alias("restatements"),
            first.alias("first_value"),
            latest.alias("latest_value"),
            (latest - first).alias("change"),
            (min_by("trend", release_number) != max_by("trend", release_number)).alias(
                "trend_flipped"
            ),
        )
    )


def find_stale_kpis(
    tables: Tables,
    store: Store,
    runs: DateRange = ALL_RUNS,
    names: Collection[str] = DATED_KPIS,
) -> DataFrame:
    """Find the KPIs in `names` whose latest release differs from their recomputed values.

    Returns `as_of`, `metric`, `released_current_value`, `released_previous_value` and the two
    recomputed values. Each run date is recomputed with the settings of its release. Dates rolled
    back to an earlier release are skipped, because those values were chosen deliberately.
    """
    if unknown := set(names) - set(METRIC_NAMES):
        raise ValueError(
            f"expected some of the KPIs {METRIC_NAMES}, got {sorted(unknown)}"
        )
    latest = dict(_list_releases(store, runs))
    releases_to_check = [
        (day, release) for day, release in latest.items() if not release.is_reinstated
    ]
    dates_by_settings = defaultdict(list)
    for day, release in releases_to_check:
        dates_by_settings[
            replace(read_release_settings(release), as_of=max(latest))
        ].append(day)

    released_df = _read_kpis_for_releases(store, releases_to_check).select(
        "as_of", "metric", *_VALUE_COLUMNS
    )
    recomputed_df = released_df.limit(0)
    for settings, dates in dates_by_settings.items():
        recomputed_df = recomputed_df.union(
            kpi_history(tables, settings, run_dates=dates).select(recomputed_df.columns)
        )
    rename_map = {name: f"released_{name}" for name in _VALUE_COLUMNS}
    is_unchanged = " AND ".join(
        f"{name} <=> {released_name}" for name, released_name in rename_map.items()
    )
    return (
        released_df.withColumnsRenamed(rename_map)
        .join(recomputed_df, ["as_of", "metric"])
        .filter(col("metric").isin(*names) & ~expr(is_unchanged))
    )


def restate_stale_reports(
    tables: Tables,
    store: Store,
    runs: DateRange = ALL_RUNS,
    labels: Mapping[str, str] | None = None,
    limits: AuditThresholds | None = None,
) -> dict[date, Release]:
    """Restate each run date that has stale KPIs, oldest first, and return the new releases.

    A restated date is no longer stale, so a rerun after an interruption or a failed audit resumes
    where the last run stopped. Changes to chart points alone do not make a date stale.
    """
    stale_dates = (
        find_stale_kpis(tables, store, runs).select("as_of").distinct().collect()
    )
    new_releases = {}
    for (day,) in sorted(stale_dates):
        settings = read_release_settings(get_releases(store, day).manifest())
        new_releases[day] = release_report(
            tables, store, settings, labels, limits=limits
        )
    return new_releases


def _list_releases(store: Store, runs: DateRange) -> list[tuple[date, Release]]:
    """List all releases in the date range, ordered by run date and release number."""
    days = (day for day in list_run_dates(store) if runs.first <= day <= runs.last)
    return [
        (day, release)
        for day in days
        for release in get_releases(store, day).manifests()
    ]


def _read_kpis_for_releases(
    store: Store, releases: Sequence[tuple[date, Release]]
) -> DataFrame:
    """Read the KPI rows of each release. A shared draft is read once and joined to its releases."""
    paths = {
        path
        for day, release in releases
        for path in get_releases(store, day).paths(release, "kpis")
    }
    release_rows = [
        (day, release.number, release.moment, release.draft)
        for day, release in releases
    ]
    release_table = pa.Table.from_struct_array(
        pa.array(release_rows, pa.struct(_RELEASE_SCHEMA))
    )
    draft = regexp_extract("_metadata.file_path", "([^/]+)/kpis/[^/]+/[^/]+$", 1)
    kpis_df = (
        store.spark.read.schema(KPI_COLUMNS)
        .parquet(*sorted(paths))
        .withColumn("draft", draft)
    )
    return (
        store.spark.createDataFrame(release_table).join(kpis_df, "draft").drop("draft")
    )
