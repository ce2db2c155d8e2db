"""Test sessionization and peak concurrency with edge cases and a brute-force reference."""

from datetime import date, datetime, time

import pytest

from reeltally.operators.viewing import queries
from reeltally.plans import skew
from tests.datasets import at, generate_messy_rows, write_tables


@pytest.mark.parametrize("hot_key_rows", [1, 10**6], ids=["by slots", "directly"])
def test_sessions_split_only_when_gap_exceeds_30_minutes(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    activity = [
        (1, 1, "2024-10-01 20:00", "2024-10-01 23:45"),
        (
            1,
            2,
            "2024-10-01 20:10",
            "2024-10-01 20:20",
        ),  # contained in the first playback
        (1, 1, "2024-10-02 00:15", None),  # exactly 30 minutes after the latest end
        (1, None, "2024-10-02 00:45:00.000001", "2024-10-01 00:00"),
        (1, None, "2024-10-02 00:45:00.000001", None),
        (None, 1, "2024-10-01 20:00", "2024-10-01 21:00"),
        (1, 1, None, "2024-10-01 21:00"),
    ]

    sessions = queries.viewing_sessions(
        spark, write_tables(tmp_path, activity=activity)
    )

    second_session_start = at("2024-10-02 00:45:00.000001")
    assert sorted(sessions.collect()) == [
        (1, at("2024-10-01 20:00"), at("2024-10-02 00:15"), 3, 2, 255.0),
        (1, second_session_start, second_session_start, 2, 0, 0.0),
    ]


def test_peak_concurrency_across_day_boundaries(spark, tmp_path):
    activity = [
        (1, 1, "2024-10-01 10:00", "2024-10-04 08:00"),
        (
            2,
            1,
            "2024-10-01 23:00",
            "2024-10-02 00:00",
        ),  # ends at midnight (end is exclusive)
        (3, 1, "2024-10-02 09:00:10", "2024-10-02 09:00:20"),  # sub-minute peak
        (
            4,
            1,
            "2024-10-04 08:00",
            "2024-10-04 09:00",
        ),  # starts as the first playback ends
    ]

    peaks = queries.peak_concurrent_playbacks(
        spark, write_tables(tmp_path, activity=activity)
    )

    assert sorted(peaks.collect()) == [
        (date(2024, 10, 1), 2, at("2024-10-01 23:00")),
        (date(2024, 10, 2), 2, at("2024-10-02 09:00:10")),
        (date(2024, 10, 4), 1, at("2024-10-04 00:00")),
    ]


def test_peak_concurrency_matches_brute_force(spark, messy, as_if_large):
    intervals = [
        row[2:4]
        for row in generate_messy_rows()["activity"]
        if row[2] and row[3] and row[2] < row[3]
    ]
    starts = {start for start, _ in intervals}
    expected = {}
    for timestamp in sorted(
        starts | {datetime.combine(start, time()) for start in starts}
    ):
        active_count = sum(start <= timestamp < end for start, end in intervals)
        if active_count > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = (active_count, timestamp)

    peaks = queries.peak_concurrent_playbacks(spark, messy).collect()

    assert {row.day: row[1:] for row in peaks} == expected
