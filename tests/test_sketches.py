"""Test that sketch estimates stay within their error bounds of the exact results."""

import math
from datetime import date

import pytest

from reeltally import Tables
from reeltally.definitions import load_sql_definition
from reeltally.jobs.queries import approx_active_viewers
from reeltally.jobs.summaries import publish_viewer_sketches
from reeltally.operators.viewing import queries, sketches
from reeltally.settings import DateRange
from tests.support import run_sql_definition, run_sql

PLAYBACKS_SQL = f"({load_sql_definition('dated_playbacks')})"


@pytest.fixture(params=["large_sample", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def within(estimate: int, exact: int, rel_tolerance: float) -> bool:
    return abs(estimate - exact) <= max(2, rel_tolerance * exact)


def test_approx_active_viewers_within_tolerance(spark, folder):
    exact = {
        day: metrics[:3]
        for day, *metrics in run_sql_definition(folder, "rolling_active_viewers")
    }
    views_by_day = dict(
        run_sql(folder, f"SELECT day, count(user_id) FROM {PLAYBACKS_SQL} GROUP BY day")
    )
    rows = approx_active_viewers(spark, folder).collect()

    assert sorted(row.day for row in rows) == sorted(exact)
    for day, day_views, *estimates in rows:
        assert day_views == views_by_day[day]
        assert all(
            within(*pair, 0.05) for pair in zip(estimates, exact[day], strict=True)
        )


def test_daily_sketches_estimate_viewers_for_arbitrary_date_range(spark, large_sample):
    date_range = DateRange(date(2024, 8, 3), date(2024, 10, 17))
    daily_sketches = sketches.daily_viewer_sketches(
        Tables(spark, large_sample).activity
    )
    date_filter = f"day BETWEEN '{date_range.first}' AND '{date_range.last}'"
    [(exact,)] = run_sql(
        large_sample,
        f"SELECT count(DISTINCT user_id) FROM {PLAYBACKS_SQL} WHERE {date_filter}",
    )

    assert within(
        sketches.estimate_viewers_in_range(daily_sketches, date_range).first().viewers,
        exact,
        0.05,
    )


def test_incremental_refresh_preserves_older_sketches(spark, example, store):
    activity = Tables(spark, example).activity
    publish_viewer_sketches(activity, store)

    refreshed_df = publish_viewer_sketches(
        activity.union(activity), store, since=date(2024, 10, 20)
    )

    assert sorted(refreshed_df.select("day", "views").collect()) == [
        (date(2024, 9, 16), 1),
        (date(2024, 10, 9), 4),
        (date(2024, 11, 9), 8),
    ]


def test_approx_title_audience_within_tolerance(spark, folder):
    exact = sorted(run_sql_definition(folder, "exact_title_audience"))
    rows = sorted(queries.approx_title_audience(spark, folder).collect())

    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    pairs = [(row.viewers, exact_row[3]) for row, exact_row in zip(rows, exact)]
    assert all(
        estimate >= 1 and within(estimate, exact_count, 0.10)
        for estimate, exact_count in pairs
    )
    assert sum(within(*pair, 0.05) for pair in pairs) >= 0.99 * len(pairs)


def test_approx_duration_percentiles_within_rank_error(spark, folder):
    durations = dict(run_sql_definition(folder, "sorted_playback_lengths"))
    rows = queries.approx_session_percentiles(spark, folder).collect()

    assert sorted(row.day for row in rows) == sorted(durations)
    for day, count, *estimates in rows:
        assert count == len(durations[day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = durations[day][
                max(math.floor((quantile - 0.005) * count) - 1, 0)
            ]
            upper_bound = durations[day][
                min(math.ceil((quantile + 0.005) * count), count - 1)
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_approx_heavy_viewers_within_tolerance(spark, folder):
    exact = {
        row[:2]: row[2:] for row in run_sql_definition(folder, "monthly_user_views")
    }
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_viewers(spark, folder).collect()
    }

    def get_heavy_hitters(min_share: float) -> set:
        return {
            key for key, (views, total) in exact.items() if views >= min_share * total
        }

    assert get_heavy_hitters(0.01) <= set(estimates) <= get_heavy_hitters(0.005)
    for key, (views, month_views) in estimates.items():
        assert month_views == exact[key][1]
        assert abs(views - exact[key][0]) <= 0.005 * month_views
