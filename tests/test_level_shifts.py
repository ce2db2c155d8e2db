"""Test that pruned change point search finds the same minimum cost as exhaustive search."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.models.level_shifts import find_change_points
from reeltally.models.queries import partner_level_shifts
from reeltally.settings import PINNED_SETTINGS, DateRange
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql

RUNS = st.lists(st.tuples(st.integers(0, 9), st.integers(1, 9)), min_size=1, max_size=8)


def compute_segmentation_cost(
    values: np.ndarray, change_points: list[int], penalty: float
) -> float:
    return sum(
        seg.var() * len(seg) for seg in np.split(values, change_points)
    ) + penalty * len(change_points)


def enumerate_segmentations(start: int, end: int, min_size: int):
    yield []
    for change_point in range(start + min_size, end - min_size + 1):
        yield from (
            [change_point, *rest]
            for rest in enumerate_segmentations(change_point, end, min_size)
        )


def compute_optimal_cost(values: np.ndarray, penalty: float) -> float:
    """Compute the minimum segmentation cost by dynamic programming, without pruning."""
    prefix_sums = np.append(0, np.cumsum(values))
    prefix_squares = np.append(0, np.cumsum(values**2))
    min_costs = np.append(-penalty, np.full(len(values), np.inf))
    for end in range(14, len(values) + 1):
        starts = np.arange(end - 13)
        sse = (
            prefix_squares[end]
            - prefix_squares[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
        )
        min_costs[end] = (min_costs[starts] + sse).min() + penalty
    return min(min_costs[-1], compute_segmentation_cost(values, [], penalty))


@given(RUNS, st.integers(2, 4), st.sampled_from([0.01, 1.0, 8.0, 40.0]))
@settings(deadline=None, database=None)
def test_pruned_search_matches_exhaustive_search_on_short_series(
    runs, min_size, penalty
):
    values = np.repeat(*zip(*runs, (runs[0][0], min_size)))[: 7 * min_size].astype(
        float
    )
    candidates = list(enumerate_segmentations(0, len(values), min_size))

    change_points = find_change_points(values, penalty, min_size)

    assert change_points in candidates
    min_cost = min(
        compute_segmentation_cost(values, candidate, penalty)
        for candidate in candidates
    )
    assert compute_segmentation_cost(values, change_points, penalty) == pytest.approx(
        min_cost
    )


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_segments_cover_each_partner_series_at_minimum_cost(spark, request, data):
    folder = request.getfixturevalue(data)
    series = defaultdict(Counter)
    segments = defaultdict(list)
    for metric, partner, day in run_sql(
        folder,
        "SELECT if(is_trial = 1, 'trials', 'payments'), partner_id, payment_date::DATE"
        " FROM payments"
        " WHERE user_payment_id IS NOT NULL AND is_trial IN (0, 1) AND payment_date < '2024-11-10'",
    ):
        series[metric, partner][day] += 1

    for row in partner_level_shifts(spark, folder).orderBy("first_day").collect():
        segments[row.metric, row.partner_id].append(row)

    assert segments.keys() == series.keys()
    for key, rows in segments.items():
        days = DateRange(min(series[key]), PINNED_SETTINGS.anchor(0)).days()
        values = np.array([series[key][day] for day in days], float)
        penalty = (
            math.log(len(days)) * (np.diff(values) ** 2).sum() / max(len(days) - 1, 1)
        )
        change_points = [days.index(row.first_day) for row in rows[1:]]
        assert [day for row in rows for day in DateRange(*row[2:4]).days()] == days
        assert not change_points or min(map(len, np.split(values, change_points))) >= 14
        assert [row.level for row in rows] == pytest.approx(
            list(map(np.mean, np.split(values, change_points)))
        )
        assert compute_segmentation_cost(
            values, change_points, penalty
        ) == pytest.approx(compute_optimal_cost(values, penalty))
        assert all(
            row.series_cost
            == pytest.approx(compute_segmentation_cost(values, change_points, penalty))
            for row in rows
        )


def test_detects_sustained_shift_and_ignores_single_day_outlier(spark, tmp_path):
    start, end = date(2024, 10, 1), date(2024, 11, 9)
    series = {1: [1] * 20 + [4] * 20, 2: [1] * 20 + [9] + [1] * 19, None: [2] * 40}
    payments = [
        (1, 1, str(start + timedelta(days=offset)), 1, partner)
        for partner, counts in series.items()
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]

    actual = partner_level_shifts(
        spark, write_tables(tmp_path, payments=payments)
    ).collect()

    penalty = math.log(40) * 9 / 39
    assert_same_rows(
        actual,
        [
            ("trials", 1, start, date(2024, 10, 20), 1.0, None, penalty),
            ("trials", 1, date(2024, 10, 21), end, 4.0, 3.0, penalty),
            ("trials", 2, start, end, 1.2, None, 62.4),
            ("trials", None, start, end, 2.0, None, 0.0),
        ],
    )


def test_search_scales_to_outlier_date_two_thousand_years_early():
    values = np.r_[1, np.zeros(740_000), np.full(100, 5.0)]
    assert find_change_points(values, 1.0, 14) == [740_001]
