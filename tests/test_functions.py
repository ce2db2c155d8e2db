"""Tests for settings and column expressions."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reeltally import Settings
from reeltally.functions.dates import (
    month_number,
    month_from_number,
    seconds_between,
    wall_clock,
)
from reeltally.functions.numbers import round_two_decimals
from reeltally.operators.report.periods import ComparisonPeriods
from reeltally.settings import DateRange, parse_day, to_date_ranges
from tests.datasets import at


@pytest.mark.parametrize(
    ("as_of", "anchors"),
    [
        ("2024-03-01", ["2024-02-29", "2024-01-31", "2023-12-31"]),
        ("2024-03-31", ["2024-03-30", "2024-02-28", "2024-01-30"]),
        ("2025-01-01", ["2024-12-31", "2024-11-30", "2024-10-31"]),
        ("2025-03-30", ["2025-03-29", "2025-02-27", "2025-01-29"]),
    ],
)
def test_anchor_subtracts_months_then_one_day(as_of, anchors):
    assert [
        str(Settings(parse_day(as_of)).anchor(months_back)) for months_back in range(3)
    ] == anchors


def test_comparison_periods_match_anchors_for_full_year(spark):
    year = DateRange(date(2024, 1, 1), date(2024, 12, 31))
    periods = ComparisonPeriods(Settings(), year.days()).table(spark).collect()

    assert len(periods) == 2 * 366
    for row in periods:
        settings = Settings(row.as_of)
        months_back = 0 if row.is_current else 1
        assert (row.day, row.trial_day) == (
            settings.anchor(months_back),
            settings.anchor(months_back + 1),
        )


def test_merges_consecutive_days_into_date_ranges():
    days = [date(2024, 3, 1), date(2024, 2, 29), date(2024, 3, 3), date(2024, 3, 1)]

    assert to_date_ranges(days) == [(days[1], days[0]), (days[2], days[2])]


@pytest.mark.parametrize(
    "text", ["20241110", "2024-1-5", "2024-02-30", "2024-11-10 ", "today", ""]
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


@pytest.mark.parametrize(
    "wrong",
    [
        {"price": 0},
        {"cohorts": 0},
        {"horizon": -1},
        {"playback_cutoff": datetime.now(UTC)},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_run_date_defaults_to_today():
    assert Settings().as_of == date.today()


def test_rounding_matches_numpy_on_ties(spark):
    rounded = (
        spark.range(-4000, 4000).select(round_two_decimals(col("id") / 1600)).collect()
    )

    assert [row[0] for row in rounded] == list(
        np.round(np.arange(-4000, 4000) / 1600, 2)
    )
    assert "-0.0" not in {str(row[0]) for row in rounded}


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2024-03-10 01:45", "2024-03-10 02:30"),
        ("2024-11-03 00:30", "2024-11-03 02:30:00.000001"),
        ("2024-01-02 00:00", "2024-01-01 23:59:59.5"),
        ("0001-01-01 00:00", "9999-12-31 23:59:59"),
    ],
)
def test_seconds_between_uses_wall_clock_time(spark, start, end):
    seconds = seconds_between(wall_clock(at(start)), wall_clock(at(end)))

    assert (
        spark.range(1).select(seconds).first()[0]
        == (at(end) - at(start)).total_seconds()
    )


@pytest.mark.parametrize(
    "day", [date(1969, 12, 31), date(1970, 1, 1), date(2024, 2, 29)]
)
def test_month_number_round_trips_to_month_start(spark, day):
    month = month_from_number(month_number(lit(day)))

    assert spark.range(1).select(month).first()[0] == day.replace(day=1)
