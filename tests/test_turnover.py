"""Test that turnover is exact for small audiences and within error bounds for large ones."""

from datetime import date

import pytest

from reeltally.jobs.queries import approx_audience_turnover, approx_genre_turnover
from reeltally.jobs.summaries import publish_audience_sketches, publish_genre_sketches
from reeltally.operators.viewing.turnover import (
    estimate_audience_turnover,
    estimate_genre_turnover,
    estimate_turnover_between,
)
from reeltally.settings import DateRange
from tests.support import assert_matches_definition, list_data_files


def make_synthetic_audience(
    spark, day: str, start_user_id: int, end_user_id: int, title: int = 1
):
    return spark.range(start_user_id, end_user_id).selectExpr(
        "id AS user_id",
        f"{title}L AS title_id",
        f"TIMESTAMP_NTZ '{day} 20:00' AS play_start",
    )


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_audience_turnover_is_exact_within_sketch_capacity(spark, request, data):
    source_dir = request.getfixturevalue(data)
    assert_matches_definition(
        approx_audience_turnover(spark, source_dir),
        "exact_audience_turnover",
        source_dir,
    )


def test_error_and_sketch_size_are_bounded_for_large_audiences(spark, store):
    activity = (
        make_synthetic_audience(spark, "2024-02-28", 0, 1_000_000)
        .union(make_synthetic_audience(spark, "2024-02-29", 500_000, 1_500_000))
        .union(make_synthetic_audience(spark, "2024-03-30", 990_000, 1_010_000))
        .union(make_synthetic_audience(spark, "2024-03-31", 1_200_000, 2_000_000))
    )
    sketches = publish_audience_sketches(activity, store)

    estimates = {
        row[:2]: row[2:] for row in estimate_audience_turnover(sketches).collect()
    }

    assert sketches.filter("length(sketch) > 524288").isEmpty()
    for period, comparison_start, views, exact in [
        (
            ("day", date(2024, 3, 30)),
            date(2024, 2, 28),
            20_000,
            (10_000, 10_000, 990_000),
        ),
        (
            ("day", date(2024, 3, 31)),
            date(2024, 2, 29),
            800_000,
            (300_000, 500_000, 700_000),
        ),
        (("week", date(2024, 2, 26)), date(2024, 2, 19), 2_000_000, (0, 1_500_000, 0)),
        (
            ("month", date(2024, 3, 1)),
            date(2024, 2, 1),
            820_000,
            (320_000, 500_000, 1_180_000),
        ),
    ]:
        assert estimates[period][:2] == (comparison_start, views)
        assert estimates[period][2:] == pytest.approx(exact, abs=0.02 * sum(exact))


def test_compares_arbitrary_ranges_and_refresh_preserves_earlier_months(spark, store):
    january_df = make_synthetic_audience(spark, "2024-01-10", 0, 10)
    publish_audience_sketches(
        january_df.union(make_synthetic_audience(spark, "2024-03-05", 0, 99)), store
    )
    january_files = list_data_files(store.path("audience_sketches/month=2024-01-01"))

    february_df = make_synthetic_audience(spark, "2024-02-20", 7, 12)
    sketches = publish_audience_sketches(february_df, store, since=date(2024, 2, 25))

    current_range = DateRange(date(2024, 2, 1), date(2024, 4, 30))
    previous_range = DateRange(date.min, date(2024, 1, 31))
    no_data_range = DateRange(date(2030, 1, 1), date(2030, 1, 2))
    assert estimate_turnover_between(
        sketches, current_range, previous_range
    ).collect() == [(5, 3, 2, 7)]
    assert estimate_turnover_between(
        sketches, no_data_range, previous_range
    ).collect() == [(0, 0, 0, 10)]
    assert estimate_turnover_between(
        sketches, no_data_range, no_data_range
    ).collect() == [(0, 0, 0, 0)]
    assert january_files and january_files <= list_data_files(store.root)


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_genre_turnover_is_exact_within_sketch_capacity(spark, request, data):
    source_dir = request.getfixturevalue(data)
    assert_matches_definition(
        approx_genre_turnover(spark, source_dir), "exact_genre_turnover", source_dir
    )


@pytest.mark.parametrize("scale", [1, 100_000])
def test_distinguishes_genre_switching_from_acquisition_and_churn(spark, store, scale):
    titles = spark.sql(
        "FROM VALUES (1L, 'drama'), (2L, ' Comedy') AS titles(title_id, genre)"
    )
    activity = (
        make_synthetic_audience(spark, "2024-01-05", 0, 8 * scale)
        .union(
            make_synthetic_audience(spark, "2024-01-31", 8 * scale, 9 * scale, title=77)
        )
        .union(make_synthetic_audience(spark, "2024-02-01", 0, 4 * scale))
        .union(
            make_synthetic_audience(spark, "2024-02-29", 5 * scale, 11 * scale, title=2)
        )
        .union(make_synthetic_audience(spark, "2024-04-01", 0, scale))
    )

    estimates = estimate_genre_turnover(
        publish_genre_sketches(activity, titles, store)
    ).collect()

    # Values: views, then retained, switched-in, acquired, switched-out and churned viewers.
    expected = {
        (1, "drama"): (8, 0, 0, 8, 0, 0),
        (1, "unknown"): (1, 0, 0, 1, 0, 0),
        (2, "drama"): (4, 4, 0, 0, 3, 1),
        (2, "comedy"): (6, 0, 4, 2, 0, 0),
        (2, "unknown"): (0, 0, 0, 0, 1, 0),
        (4, "drama"): (1, 0, 0, 1, 0, 0),
    }
    assert {(row.month.month, row.genre): row[2:] for row in estimates} == {
        key: pytest.approx([count * scale for count in counts], abs=0.02 * 11 * scale)
        for key, counts in expected.items()
    }
