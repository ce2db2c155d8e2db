"""Test bootstrap intervals against a reference loop and an account-level bootstrap."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit

from reeltally import Tables
from reeltally.functions.draws import poisson
from reeltally.operators.cohorts import intervals
from reeltally.operators.cohorts.queries import ltr_ltv_intervals
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import generate_messy_rows, write_tables
from tests.support import assert_same_rows, run_sql

METRIC_PERIODS = [
    (metric, period)
    for metric in ("ltr", "ltv")
    for period in ("current", "previous", "change")
]


def compute_metric_values(lifetimes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Compute `METRIC_PERIODS` values from 11 lifetimes and 2 costs, one column per resample."""
    ltr = np.stack([lifetimes.mean(axis=0), lifetimes[:-1].mean(axis=0)]) * 299
    return np.stack(
        [row for pair in (ltr, ltr - costs) for row in (*pair, pair[0] - pair[1])]
    )


def summarize_resamples(values: np.ndarray) -> list[tuple]:
    """Return estimates (column 0) with standard errors and 95% intervals from the other columns."""
    std_errors = np.nanstd(values[:, 1:], axis=1, ddof=1)
    bounds = np.nanquantile(values[:, 1:], [0.025, 0.975], axis=1)
    return [
        (*key, *map(float, stats))
        for key, *stats in zip(METRIC_PERIODS, values[:, 0], std_errors, *bounds)
    ]


def bootstrap_accounts(folder, resamples: int) -> list[tuple]:
    """Compute reference intervals from the raw rows by resampling accounts with replacement."""
    users = run_sql(
        folder, "SELECT user_id, date_trunc('month', created_at) FROM users"
    )
    payments = run_sql(
        folder,
        "SELECT user_id, date_trunc('month', payment_date), payment_date::DATE, is_trial,"
        " partner_id FROM payments",
    )
    commissions = run_sql(
        folder,
        "SELECT partner_id, commission FROM commissions WHERE isfinite(commission)",
    )
    sign_ups = defaultdict(Counter)
    paid_months = defaultdict(set)
    trials = defaultdict(list)
    for row_index, (user, cohort) in enumerate(users):
        sign_ups[f"sign-up {row_index}" if user is None else user].update(
            [cohort] if cohort else []
        )
    for row_index, (user, month, day, is_trial, partner) in enumerate(payments):
        account = f"payment {row_index}" if user is None else user
        paid_months[account] |= {month} - {None}
        if is_trial == 1 and partner is not None and day in PINNED_SETTINGS.window:
            trials[account] += [
                (day, cost) for partner_id, cost in commissions if partner_id == partner
            ]
    accounts = list({*sign_ups, *paid_months})
    cohorts = sorted(
        {cohort for cohort_counts in sign_ups.values() for cohort in cohort_counts}
    )
    months = sorted(
        {
            month
            for account in accounts
            if sign_ups[account]
            for month in paid_months[account]
        }
    )

    numerators, denominators = np.zeros((2, 13, len(accounts)))
    for column, account in enumerate(accounts):
        for rank, cohort in enumerate(cohorts[:11]):
            if sign_up_count := sign_ups[account][cohort]:
                numerators[rank, column] = len(
                    paid_months[account] & set(months[rank + 1 : rank + 7])
                )
                denominators[rank, column] = sign_up_count
        for day, cost in trials[account]:
            numerators[11 + (day == PINNED_SETTINGS.anchor(1)), column] += cost
            denominators[11 + (day == PINNED_SETTINGS.anchor(1)), column] += 1
    uniform_probs = np.full(len(accounts), 1 / len(accounts))
    weights = (
        np.random.default_rng(0)
        .multinomial(len(accounts), uniform_probs, resamples + 1)
        .T
    )
    weights[:, 0] = 1
    with np.errstate(invalid="ignore"):
        ratios = (numerators @ weights) / (denominators @ weights)
    return summarize_resamples(
        compute_metric_values(np.nan_to_num(ratios[:11]), ratios[11:])
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_std_errors_and_bounds_match_account_level_bootstrap(spark, request, data):
    folder = request.getfixturevalue(data)

    actual = ltr_ltv_intervals(spark, folder).collect()

    assert [row[:2] for row in actual] == METRIC_PERIODS
    for row, (_, _, estimate, std_error, lower, upper) in zip(
        actual, bootstrap_accounts(folder, 5000)
    ):
        assert row.estimate == pytest.approx(estimate, rel=1e-9)
        assert row.std_error == pytest.approx(std_error, rel=0.08)
        assert row[-2:] == pytest.approx((lower, upper), abs=0.3 * std_error)


def test_intervals_match_reference_loop_with_same_weights(spark, messy):
    tables = Tables(spark, messy)
    classes = intervals.AccountClasses.of(
        tables.users, tables.payments, tables.commissions, PINNED_SETTINGS
    )
    terms = [*range(1, 12), intervals.CURRENT_COST, intervals.PREVIOUS_COST]
    numerators, denominators = np.zeros((2, 13, 51))
    for row in classes.weighted(50, seed=3).collect():
        numerators[terms.index(row.term), row.resample] += row.weight * row.numerator
        denominators[terms.index(row.term), row.resample] += (
            row.weight * row.denominator
        )
    ratios = numerators / np.where(denominators, denominators, np.nan)

    actual = intervals.lifetime_intervals(
        classes, PINNED_SETTINGS, resamples=50, seed=3
    ).collect()

    assert_same_rows(
        actual,
        summarize_resamples(
            compute_metric_values(np.nan_to_num(ratios[:11]), ratios[11:])
        ),
    )


def test_intervals_are_independent_of_row_order(spark, messy, tmp_path):
    reversed_folder = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in generate_messy_rows().items()}
    )
    assert_same_rows(
        *(
            ltr_ltv_intervals(spark, folder).collect()
            for folder in (messy, reversed_folder)
        )
    )


def test_values_are_null_for_empty_input_or_too_few_cohorts(spark, example, empty):
    nulls = (None,) * 4
    assert_same_rows(
        ltr_ltv_intervals(spark, empty).collect(),
        [key + nulls for key in METRIC_PERIODS],
    )

    actual = ltr_ltv_intervals(
        spark, example, replace(PINNED_SETTINGS, cohorts=12)
    ).collect()

    assert [row[2:] == nulls for row in actual] == [True, False, True] * 2
    assert actual[4].estimate == pytest.approx(10 / 3 / 11 * 299 - 70)


def test_poisson_moments_are_correct_within_and_beyond_lookup_table(spark):
    means = explode(lit([1, 16, 17, 10**10])).alias("mean")
    samples_df = (
        spark.range(40_000)
        .select("id", means)
        .withColumn("n", poisson(col("mean"), "id"))
    )

    moments = (
        samples_df.groupBy("mean")
        .agg(avg("n"), F.variance("n"), F.skewness("n"))
        .collect()
    )

    for mean, sample_mean, variance, skewness in moments:
        assert sample_mean == pytest.approx(mean, abs=0.02 * mean**0.5)
        assert variance == pytest.approx(mean, rel=0.04)
        assert skewness == pytest.approx(mean**-0.5, abs=0.06)
