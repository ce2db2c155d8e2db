"""Trials are matched to their first playback regardless of stream arrival order."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reeltally.plans.asof import with_next_event
from reeltally.streaming.activation import TrialActivation
from tests.datasets import at, generate_messy_rows
from tests.support import (
    LandingZone,
    CrashingStore,
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    record_reads,
    crash_before_commit,
)


@pytest.fixture
def landings(spark, tmp_path) -> list[LandingZone]:
    return [
        LandingZone(spark, tmp_path / "source", table)
        for table in ("payments", "activity")
    ]


def test_matches_batch_result_after_out_of_order_arrivals_and_crashes(
    messy, landings, store
):
    (payments, playbacks), rows = landings, generate_messy_rows()
    tables = payments.tables
    playbacks.add(rows["activity"][0::3])
    assert TrialActivation(tables, store).catch_up().collect() == []

    payments.add(rows["payments"][0::3])
    for attempt_store in (CrashingStore(store, writes=2), store):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            crash_before_commit(TrialActivation)(tables, attempt_store).catch_up()
    for offset in (1, 2):
        playbacks.add(rows["activity"][offset::3])
        payments.add(rows["payments"][offset::3])

    assert_matches_definition(
        TrialActivation(tables, store).catch_up(), "stream_trial_activation", messy
    )


def test_late_rows_update_trials_and_read_only_affected_partitions(
    landings, store, monkeypatch
):
    payments, playbacks = landings
    job = TrialActivation(payments.tables, store)

    def compute_minutes_to_play() -> dict:
        return {row.user_id: row.minutes_to_play for row in job.catch_up().collect()}

    # A one-month window from 31 January ends on 29 February at the same time. 7 July is a Sunday.
    payments.add([(1, 1, "2024-01-31 12:00", 1), (2, 2, "2024-07-07 23:00", 1)])
    playbacks.add(
        [
            (1, 1, "2024-02-29 12:00"),
            (1, 1, "2024-01-31 11:59"),
            (3, 1, "2024-08-07 22:00"),
        ]
    )
    assert compute_minutes_to_play() == {1: None, 2: None}
    january_files = list_data_files(store.path("trial_activation/week=2024-01-29"))
    reads = record_reads(monkeypatch)

    payments.add([(3, 3, "2024-07-07 23:00", 1)])
    playbacks.add([(2, 1, "2024-08-07 22:59")])
    assert compute_minutes_to_play() == {1: None, 2: 31 * 1440 - 1, 3: 31 * 1440 - 60}
    playbacks.add([(2, 1, "2024-07-07 23:00"), (3, 1, "2024-08-07 22:30")])
    assert compute_minutes_to_play() == {1: None, 2: 0, 3: 31 * 1440 - 60}

    assert january_files and january_files <= list_data_files(store.root)
    assert reads and not [
        path for path in reads if "2024-01" in path or "2024-02" in path
    ]


def test_with_next_event_matches_brute_force_without_a_join(spark):
    rng = random.Random(0)

    def generate_events(count: int) -> list[tuple]:
        timestamps = (
            at("2024-03-09") + timedelta(minutes=10 * rng.randrange(400))
            for _ in range(count)
        )
        return [(rng.choice([1, 1, 1, 2, rng.randrange(50)]), ts) for ts in timestamps]

    lookups = generate_events(300)
    events = generate_events(200)

    result_df = with_next_event(
        spark.createDataFrame(lookups, "id long, asked timestamp_ntz"),
        "asked",
        spark.createDataFrame(events, "id long, event timestamp_ntz"),
        "id",
    )

    expected = [
        (
            key,
            ts,
            min(
                (e for event_key, e in events if event_key == key and e >= ts),
                default=None,
            ),
        )
        for key, ts in lookups
    ]
    assert_same_rows(result_df.collect(), expected)
    assert "Join" not in get_physical_plan(result_df)
