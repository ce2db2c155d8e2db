"""Check the headline KPIs and report message against a hand-computed example."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from reeltally import FrameSource, Settings, Tables
from reeltally.jobs.queries import cohort_retention_matrix
from reeltally.operators.cohorts import queries as cohorts
from reeltally.operators.report import headline, queries
from reeltally.operators.report.message import report_lines
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import make_worked_example, write_tables

EXPECTED = [
    ("trials", 2.0, 3.0, 66.67, "down"),
    ("payments", 4.0, 1.0, 400.0, "up"),
    ("conversion", 0.67, 0.5, 134.0, "up"),
    ("cash_in", 1196.0, 299.0, 400.0, "up"),
    ("cac", 100.0, 70.0, 142.86, "up"),
    ("ltr", 90.61, 99.67, 90.91, "down"),
    ("ltv", -9.39, 29.67, -31.65, "down"),
    ("session_minutes", 55.0, 55.0, 100.0, "down"),
    ("completion", 1.12, 0.58, 193.1, "up"),
    ("unique_viewers", 3.0, 2.0, 150.0, "up"),
    ("views_per_user", 1.33, 1.0, 133.0, "up"),
    ("new_payer_share", 50.0, 75.0, 66.67, "down"),
]


def test_kpi_report_matches_worked_example(spark, example):
    rows = queries.kpi_report(spark, example).collect()

    assert [(row.metric, *row[4:]) for row in rows] == EXPECTED
    assert [row[:2] for row in rows] == [
        (date(2024, 11, 9), ordinal) for ordinal in range(1, 13)
    ]


def test_single_kpi_reads_only_required_tables(spark, example):
    payments_source = FrameSource(payments=Tables(spark, example).payments)

    assert queries.kpi_trials(spark, payments_source).collect() == EXPECTED[:1]


def test_rejects_unknown_kpi(spark, example):
    with pytest.raises(ValueError, match="profit"):
        headline.kpi(Tables(spark, example), PINNED_SETTINGS, "profit")


def test_headline_and_chart_define_viewers_and_new_payers_differently(spark, example):
    report_day_filter = "day = '2024-11-09'"

    assert (
        queries.daily_unique_viewers(spark, example)
        .filter(report_day_filter)
        .first()[-1]
        == 2
    )
    assert (
        queries.daily_new_payer_share(spark, example)
        .filter(report_day_filter)
        .first()[-1]
        == 40.0
    )


def test_conversion_pairs_one_trial_day_with_both_window_boundaries(spark, example):
    assert sorted(queries.daily_conversion(spark, example).collect()) == [
        (date(2024, 9, 9), date(2024, 10, 9), 0.5),
        (date(2024, 9, 9), date(2024, 11, 9), 0.5),
    ]


def test_empty_days_give_zero_totals_and_null_means(spark, example):
    report = queries.kpi_report(spark, example, Settings(date(2024, 11, 20))).collect()

    non_null = {
        row.metric: row.current_value for row in report if row.current_value is not None
    }
    assert non_null == {
        "trials": 0,
        "payments": 0,
        "cash_in": 0,
        "unique_viewers": 0,
        "ltr": 90.61,
    }
    assert [row.trend for row in report] == ["down"] * 12


def test_increase_from_zero_trends_up_with_null_mom_index(spark, tmp_path):
    rows = make_worked_example()
    rows["payments"].remove((19, 9, "2024-10-09", 0, 1))
    rows["payments"].append((19, 9, "2024-10-10", 0, 1))

    result_df = queries.kpi_conversion(spark, write_tables(tmp_path, **rows))

    assert result_df.collect() == [("conversion", 0.67, 0.0, None, "up")]


def test_lifetime_revenue_is_null_with_too_few_cohorts(spark, example):
    result_df = queries.kpi_ltr(spark, example, replace(PINNED_SETTINGS, cohorts=12))

    assert result_df.collect() == [("ltr", None, 90.61, None, "down")]


def test_lifetime_uses_month_position_instead_of_calendar_offset(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        users=[(1, "2024-01-05"), (2, "2024-02-05")],
        payments=[(1, 1, "2024-01-05", 1), (2, 1, "2024-09-05", 0)],
    )

    assert sorted(cohorts.cohort_lifetime(spark, folder).collect()) == [
        (date(2024, 1, 1), 1, 1.0),
        (date(2024, 2, 1), 2, 0.0),
    ]
    assert sorted(cohort_retention_matrix(spark, folder).collect()) == [
        (date(2024, 1, 1), ["2024-01_ret", "2024-09_ret"], [1.0, 1.0]),
        (date(2024, 2, 1), ["2024-01_ret", "2024-09_ret"], [None, None]),
    ]


def test_matrix_without_payment_months_has_empty_lists(spark, tmp_path):
    folder = write_tables(tmp_path, users=[(1, "2024-01-05")])

    assert cohort_retention_matrix(spark, folder).collect() == [
        (date(2024, 1, 1), [], [])
    ]


@pytest.mark.parametrize(
    ("cutoff", "viewers"),
    [(datetime(2024, 9, 16), 0), (datetime(2024, 9, 15, 23, 59, 59), 1)],
)
def test_playback_cutoff_is_exclusive(spark, example, cutoff, viewers):
    settings = Settings(date(2024, 9, 17), playback_cutoff=cutoff)

    assert (
        queries.kpi_unique_viewers(spark, example, settings).first().current_value
        == viewers
    )


def test_report_lines_format_numbers_without_scientific_notation(spark):
    report_df = spark.createDataFrame(
        [
            (None, 1, "cash_in", "currency", 2.99e13, 0.0, None, "up"),
            (None, 2, "ltv", "currency", -9.39, 1.0e7, 0.0, "down"),
            (None, 3, "completion", "ratio", None, 0.5, None, "down"),
        ],
        "report_day date, ordinal int, metric string, unit string, current_value double,"
        " previous_value double, mom_index double, trend string",
    )

    assert [
        row.line for row in report_lines(report_df, {"ltv": "Ценность"}).collect()
    ] == [
        "cash_in(currency): 29900000000000 (0) MoM index: 📈✅ n/a",
        "Ценность(currency): -9.39 (10000000.0) MoM index: 📉🔻 0.0%",
        "completion(ratio): n/a (0.5) MoM index: 📉🔻 n/a",
    ]
