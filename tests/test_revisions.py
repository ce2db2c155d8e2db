"""Test that late-arriving rows restate only affected run dates and old releases stay readable."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from reeltally import Settings, Store, Tables
from reeltally.cli import main
from reeltally.jobs import report
from reeltally.jobs.releases import release_report, get_releases, read_release_settings
from reeltally.jobs.revisions import (
    kpi_revisions,
    read_released_kpis,
    restate_stale_reports,
    find_stale_kpis,
)
from reeltally.settings import PINNED_SETTINGS, DateRange
from tests.datasets import make_worked_example, write_tables
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    assert_matches_definition,
    assert_same_rows,
)

SATURDAY = date(2024, 11, 9)
SUNDAY = date(2024, 11, 10)


def create_kpi_draft(
    store: Store, as_of: date, trials: int | str, trend: str = "up"
) -> Store:
    """Create a draft containing one synthetic KPI row."""
    draft = get_releases(store, as_of).draft()
    kpi_df = store.spark.sql(
        f"SELECT DATE '{as_of}' AS as_of, 'trials' AS metric, double({trials}) AS current_value,"
        f" 5D AS previous_value, '{trend}' AS trend"
    )
    report.publish_kpis(draft, kpi_df)
    return draft


def test_point_in_time_read_returns_latest_release_per_run_date(store):
    def collect_kpis(**options) -> list[tuple]:
        df = read_released_kpis(store, **options).select(
            "as_of", "release_number", "current_value"
        )
        return sorted(df.collect())

    saturday = get_releases(store, SATURDAY)
    sunday = get_releases(store, SUNDAY)
    first = saturday.release(create_kpi_draft(store, SATURDAY, 6))
    second = sunday.release(create_kpi_draft(store, SUNDAY, 7))
    saturday.release(create_kpi_draft(store, SATURDAY, 8))
    for draft_date in (SUNDAY, date(2024, 11, 11)):
        create_kpi_draft(store, draft_date, 9)

    assert collect_kpis() == [(SATURDAY, 2, 8.0), (SUNDAY, 1, 7.0)]
    assert collect_kpis(runs=DateRange(SUNDAY, date.max)) == [(SUNDAY, 1, 7.0)]
    assert collect_kpis(seen_at=second.moment) == [(SATURDAY, 1, 6.0), (SUNDAY, 1, 7.0)]
    assert collect_kpis(seen_at=first.moment - timedelta(microseconds=1)) == []


def test_revisions_count_the_releases_that_changed_a_value(store):
    saturday = get_releases(store, SATURDAY)
    sunday = get_releases(store, SUNDAY)
    for trials, trend in ((4, "down"), (4, "down"), (7, "up")):
        saturday.release(create_kpi_draft(store, SATURDAY, trials, trend))
    for trials, trend in (("NULL", "down"), (9, "up")):
        sunday.release(create_kpi_draft(store, SUNDAY, trials, trend))
    sunday.reinstate(1)

    assert_same_rows(
        kpi_revisions(store).collect(),
        [
            (SATURDAY, "trials", 3, 1, 4.0, 7.0, 3.0, True),
            (SUNDAY, "trials", 3, 2, None, None, None, False),
        ],
    )


def test_late_charge_restates_only_its_run_date_with_original_settings(
    spark, example, tmp_path, store, capsys
):
    # The charge is dated the 9th. It also changes lifetime revenue, which every run date reports.
    rows = make_worked_example()
    rows["payments"].append((30, 12, "2024-11-09", 0, 1))
    late_folder = write_tables(tmp_path / "late", **rows)
    tables = Tables(spark, late_folder)
    sunday_settings = replace(PINNED_SETTINGS, price=100)
    for settings in (Settings(SATURDAY), sunday_settings):
        assert (
            read_release_settings(
                release_report(Tables(spark, example), store, settings)
            )
            == settings
        )

    with pytest.raises(SimulatedCrash):
        restate_stale_reports(tables, CrashingStore(store, 0))
    assert_same_rows(
        find_stale_kpis(tables, store).collect(),
        [
            (SUNDAY, "payments", 4.0, 1.0, 5.0, 1.0),
            (SUNDAY, "cash_in", 400.0, 100.0, 500.0, 100.0),
            (SUNDAY, "conversion", 0.67, 0.5, 1.0, 0.5),
            (SUNDAY, "new_payer_share", 50.0, 75.0, 40.0, 75.0),
        ],
    )
    cli_args = [
        "2024-11-01",
        "2024-11-30",
        "--source",
        str(late_folder),
        "--target",
        store.root,
    ]
    assert main(["restate", *cli_args]) == 0

    releases = get_releases(store, SUNDAY)
    assert capsys.readouterr().out.startswith("2024-11-10: release 2\n+")
    assert_matches_definition(
        report.read_report_metrics(releases.open(), sunday_settings),
        "daily_report_run",
        late_folder,
        sunday_settings,
    )
    assert main(["released", *cli_args]) == 0
    assert "|cash_in|currency|500.0|100.0|" in capsys.readouterr().out.replace(" ", "")
    assert restate_stale_reports(tables, store, DateRange(SUNDAY, SUNDAY)) == {}
    releases.reinstate(1)
    assert restate_stale_reports(tables, store, DateRange(SUNDAY, SUNDAY)) == {}


def test_store_without_releases_has_nothing_to_restate(spark, example, store):
    assert restate_stale_reports(Tables(spark, example), store) == {}
    assert kpi_revisions(store).collect() == []
    with pytest.raises(ValueError, match="revenue"):
        find_stale_kpis(Tables(spark, example), store, names=["revenue"])
