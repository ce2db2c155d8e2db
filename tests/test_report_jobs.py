"""Test publishing, rerunning and resuming the daily report and KPI backfill."""

import re
from dataclasses import replace
from datetime import date

import pytest

from reeltally import FrameSource, SchemaError, Tables
from reeltally.jobs import report
from reeltally.operators.report.charts import CHARTS
from reeltally.settings import PINNED_SETTINGS, DateRange
from reeltally.sources.schemas import SCHEMAS
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    assert_matches_definition,
    list_data_files,
    record_writes,
)


def test_run_writes_message_and_one_partition_per_chart(spark, example, store):
    report.run_daily_report(
        Tables(spark, example), store, PINNED_SETTINGS, {"trials": "Пробные"}
    )

    [message_file] = list_data_files(store.path("message/as_of=2024-11-10"))
    lines = message_file.read_text(encoding="utf-8").splitlines()
    assert len(lines) == 13
    assert lines[:2] == ["2024-11-09", "Пробные(count): 2 (3) MoM index: 📉🔻 66.67%"]
    assert lines[-1].startswith("new_payer_share(percent): 50.0 (75.0)")
    assert len(CHARTS) == 8
    for chart in CHARTS:
        assert (
            spark.read.parquet(
                store.path(f"charts/as_of=2024-11-10/chart={chart}")
            ).count()
            > 0
        )


def test_run_scans_activity_once_and_payments_twice(spark, example, store, monkeypatch):
    plans = record_writes(monkeypatch)

    report.run_daily_report(Tables(spark, example), store, PINNED_SETTINGS)

    scanned_tables = re.findall(r"FileScan.*/(\w+)\.parquet\]", "\n".join(plans))
    assert (scanned_tables.count("activity"), scanned_tables.count("payments")) == (
        1,
        2,
    )


def test_kpis_reconcile_with_charts_unless_definitions_differ(spark, example, store):
    rows = report.run_reconciled_report(
        Tables(spark, example), store, PINNED_SETTINGS
    ).collect()

    assert len(rows) == 24
    assert {
        (row.metric, row.day.month, *row[2:4]) for row in rows if row.status != "agrees"
    } == {
        ("conversion", 11, 0.67, 0.5),
        ("unique_viewers", 11, 3.0, 2.0),
        ("new_payer_share", 11, 50.0, 40.0),
    }


def test_rerun_after_crash_overwrites_only_its_run_date(spark, example, empty, store):
    previous_day_settings = replace(PINNED_SETTINGS, as_of=date(2024, 11, 9))
    report.run_daily_report(Tables(spark, example), store, previous_day_settings)
    previous_day_files = list_data_files(store.root)
    report.run_daily_report(Tables(spark, example), store, PINNED_SETTINGS)

    with pytest.raises(SimulatedCrash):
        report.run_daily_report(
            Tables(spark, empty), CrashingStore(store, writes=2), PINNED_SETTINGS
        )
    report.run_daily_report(Tables(spark, empty), store, PINNED_SETTINGS)

    assert_matches_definition(
        report.read_report_metrics(store, PINNED_SETTINGS), "daily_report_run", empty
    )
    assert previous_day_files <= list_data_files(store.root)


def test_missing_column_fails_run_before_any_write(spark, example, store):
    frames = {
        table: getattr(Tables(spark, example), table).drop("duration")
        for table in SCHEMAS
    }

    with pytest.raises(SchemaError, match="titles.duration is missing"):
        report.run_daily_report(
            Tables(spark, FrameSource(**frames)), store, PINNED_SETTINGS
        )

    assert not list_data_files(store.root)


def test_resumed_backfill_computes_only_missing_dates(spark, messy, store):
    tables = Tables(spark, messy)
    run_dates = DateRange(date(2024, 10, 17), date(2024, 11, 10))
    prefilled_date = date(2024, 11, 1)
    report.backfill_kpis(
        tables, store, PINNED_SETTINGS, DateRange(prefilled_date, prefilled_date)
    )
    crashing_store = CrashingStore(store, writes=1)
    with pytest.raises(SimulatedCrash):
        report.backfill_kpis(
            tables, crashing_store, PINNED_SETTINGS, run_dates, dates_per_pass=10
        )
    existing_files = list_data_files(store.root)

    added_dates = report.backfill_kpis(tables, store, PINNED_SETTINGS, run_dates)

    assert added_dates == [
        day for day in run_dates.days()[10:] if day != prefilled_date
    ]
    assert existing_files <= list_data_files(store.root)
    history = report.read_kpis(store).select(
        "as_of",
        "report_day",
        "metric",
        "current_value",
        "previous_value",
        "mom_index",
        "trend",
    )
    assert_matches_definition(history, "kpi_report_backfill", messy)
    assert report.backfill_kpis(tables, store, PINNED_SETTINGS, run_dates) == []


def test_backfill_rejects_reversed_date_range(spark, example, store):
    reversed_range = DateRange(date(2024, 11, 2), date(2024, 11, 1))

    with pytest.raises(ValueError, match="after the last"):
        report.backfill_kpis(
            Tables(spark, example), store, PINNED_SETTINGS, reversed_range
        )
