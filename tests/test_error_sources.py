"""Check per-cohort lifetime revenue error against hand-computed values and the bootstrap."""

from dataclasses import replace
from datetime import date
from math import sqrt

import pytest

from reeltally.operators.cohorts.queries import ltr_error_sources, ltr_ltv_intervals
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import write_tables
from tests.support import assert_same_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def two_cohorts(tmp_path):
    """User 1 is in both cohorts and pays for three months. No other user is retained."""
    return write_tables(
        tmp_path,
        users=[
            (1, "2024-01-05"),
            (2, "2024-01-06"),
            (1, "2024-02-05"),
            (3, "2024-02-06"),
        ]
        + [(None, "2024-02-07")] * 2,
        payments=[(month, 1, f"2024-0{month}-05", 0) for month in (1, 2, 3)],
    )


def test_user_in_two_cohorts_adds_covariance(spark, two_cohorts):
    actual = ltr_error_sources(
        spark, two_cohorts, replace(PINNED_SETTINGS, price=100)
    ).collect()

    # Influence values are 1/2 and -1/2 for January, and 3/16 and three of -1/16 for February. In
    # units of 1/256, the variances are 128 and 12, and user 1 adds a covariance of 24 to each.
    assert_same_rows(
        actual,
        [
            (
                JANUARY,
                1,
                2,
                1.0,
                sqrt(128 / 256),
                152 / 188,
                25.0,
                100 * sqrt(12 / 256),
            ),
            (
                FEBRUARY,
                2,
                4,
                0.25,
                sqrt(12 / 256),
                36 / 188,
                100.0,
                100 * sqrt(128 / 256),
            ),
        ],
    )


def test_single_cohort_has_full_error_share_and_null_leave_one_out_values(
    spark, two_cohorts
):
    actual = ltr_error_sources(
        spark, two_cohorts, replace(PINNED_SETTINGS, cohorts=1)
    ).collect()

    assert_same_rows(actual, [(JANUARY, 1, 2, 1.0, sqrt(0.5), 1.0, None, None)])


def test_excluding_latest_cohort_matches_previous_period_bootstrap(spark, large_sample):
    latest_cohort = (
        ltr_error_sources(spark, large_sample).filter("cohort_rank = 11").first()
    )
    intervals_df = ltr_ltv_intervals(spark, large_sample)

    previous = intervals_df.filter("metric = 'ltr' AND period = 'previous'").first()

    assert latest_cohort.ltr_without == pytest.approx(previous.estimate)
    assert latest_cohort.error_without == pytest.approx(previous.std_error, rel=0.05)
