"""Test credibility-weighted shrinkage of partner values. All partners are synthetic."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reeltally import Tables
from reeltally.models.partner_value import acquired_users, with_credibility_estimates
from reeltally.models.queries import partner_value_intervals
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import write_tables


def make_subscription_rows(user: int, partner: int | None, months: int) -> list[tuple]:
    charges = [(None, user, f"2024-{2 + n:02}-05", 0) for n in range(months)]
    return [(None, user, "2024-01-05", 1, partner), *charges]


def test_acquired_users_have_equal_length_observation_windows(spark, tmp_path):
    payments = (
        make_subscription_rows(1, 7, months=9)
        + make_subscription_rows(2, None, months=1) * 2
    )
    payments += [(None, 2, "2024-01-20", 0), (None, 2, "2024-03-01", 1, 7)]
    payments += [(None, 3, "2024-04-30", 1, 7), (None, 4, "2024-05-01", 1, 7)]
    payments += [(None, 5, "2024-02-05", 0, 7), (None, None, "2024-01-05", 1, 7)]
    tables = Tables(spark, write_tables(tmp_path, payments=payments))

    actual = acquired_users(tables.payments, PINNED_SETTINGS).collect()

    assert sorted(actual) == [(1, 7, 6 * 299), (2, None, 299), (3, 7, 0)]


def test_estimates_and_verdicts_match_hand_computed_values(spark, tmp_path):
    # Means of 1, 3 and 5 months with a within-partner variance of 2 give a between-partner
    # variance of 3, so credibility is 3/4.
    subscriptions = [(1, 0), (1, 2), (2, 2), (2, 4), (3, 4), (3, 6)]
    payments = [
        row
        for user, args in enumerate(subscriptions)
        for row in make_subscription_rows(user, *args)
    ]
    commissions = [(1, 1, 4.0), (2, 2, 2.0), (3, 3, 1.0), (4, 3, 3.0)]
    folder = write_tables(tmp_path, payments=payments, commissions=commissions)

    actual = sorted(
        partner_value_intervals(
            spark, folder, replace(PINNED_SETTINGS, price=1)
        ).collect()
    )

    assert [row.credibility for row in actual] == pytest.approx([0.75] * 3)
    assert [row.ltr for row in actual] == pytest.approx([1.5, 3, 4.5])
    assert [row.ltv for row in actual] == pytest.approx([-2.5, 1, 2.5])
    assert [row.std_error for row in actual] == pytest.approx(
        [math.sqrt(3 / 4 + 1 / 12)] * 3
    )
    assert [row.verdict for row in actual] == ["loses", "undecided", "pays_off"]


def test_estimates_are_null_with_one_user_per_partner(spark, tmp_path):
    payments = make_subscription_rows(1, 1, months=1) + make_subscription_rows(
        2, 2, months=3
    )
    folder = write_tables(tmp_path, payments=payments, commissions=[(1, 1, 4.0)])

    actual = partner_value_intervals(spark, folder).select(
        "observed_ltr", "ltr", "verdict"
    )

    assert sorted(actual.collect()) == [(299.0, None, None), (897.0, None, None)]


def test_estimates_beat_sample_means_and_intervals_have_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    true_means = rng.normal(3, 0.4, 2000)
    user_counts = rng.choice([1, 3, 10, 200], 2000)
    samples = [rng.normal(mean, 2, size) for mean, size in zip(true_means, user_counts)]
    means, variances = (
        np.array([*map(statistic, samples)]) for statistic in (np.mean, np.var)
    )
    groups = pa.table(
        {
            "truth": true_means,
            "users": user_counts,
            "mean": means,
            "variance": variances,
        }
    )

    estimates = with_credibility_estimates(spark.createDataFrame(groups)).toPandas()

    abs_errors = (estimates.estimate - estimates.truth).abs()
    assert (abs_errors**2).mean() < ((means - true_means) ** 2).mean() / 5
    assert (abs_errors < 1.96 * estimates.std_error).mean() == pytest.approx(
        0.95, abs=0.025
    )
