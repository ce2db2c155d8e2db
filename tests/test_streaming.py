"""Test that streaming jobs match batch results despite out-of-order data and restarts."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from reeltally import Tables
from reeltally.errors import InputError
from reeltally.operators.report.headline import kpi_report
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.streaming import billing, payers, renewals, viewing
from tests.datasets import at, generate_messy_rows, make_worked_example, write_table
from tests.support import (
    LandingZone,
    SimulatedCrash,
    CrashingStore,
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    record_reads,
    crash_before_commit,
)

JOBS = {
    "stream_daily_billing": billing.DailyBilling,
    "stream_trial_conversion": billing.TrialConversion,
    "stream_new_payer_share": billing.NewPayerShare,
    "stream_cohort_retention": billing.CohortRetention,
    "stream_missed_renewals": renewals.MissedRenewals,
    "stream_daily_engagement": viewing.DailyEngagement,
    "stream_playback_ingest": viewing.PlaybackIngest,
    "stream_viewing_sessions": viewing.ViewingSessions,
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_after_out_of_order_data_and_crashes(
    spark, messy, tmp_path, store, name
):
    job_class = JOBS[name]
    static_tables = generate_messy_rows()
    rows = static_tables.pop(job_class.follows)
    landing = LandingZone(
        spark, tmp_path / "source", job_class.follows, **static_tables
    )
    assert job_class(landing.tables, store, PINNED_SETTINGS).catch_up().collect() == []

    landing.add(rows[0::3])
    job_class(landing.tables, store, PINNED_SETTINGS).catch_up()
    landing.add(rows[1::3])
    for target_store in (CrashingStore(store, writes=1), store):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            crash_before_commit(job_class)(
                landing.tables, target_store, PINNED_SETTINGS
            ).catch_up()
    landing.add([(None,)])
    landing.add(rows[2::3])

    assert_matches_definition(
        job_class(landing.tables, store, PINNED_SETTINGS).catch_up(), name, messy
    )


def test_late_playback_merges_sessions_across_day_partitions(spark, tmp_path, store):
    landing = LandingZone(spark, tmp_path / "source", "activity")
    job = viewing.ViewingSessions(landing.tables, store)
    landing.add(
        [
            (1, 1, "2024-09-01 10:00", "2024-09-01 11:00"),
            (1, 1, "2024-10-06 22:00", "2024-10-06 23:00"),
            (1, 1, "2024-10-07 01:00", "2024-10-07 02:00"),
            (2, 1, "2024-07-01 10:00", "2024-08-20 10:00"),
        ]
    )
    assert job.catch_up().count() == 4
    unaffected_files = list_data_files(
        store.path("viewing_sessions/start_day=2024-09-01")
    )

    landing.add(
        [(1, 1, "2024-10-06 23:30", "2024-10-07 00:30"), (2, 1, "2024-08-01 10:00")]
    )

    assert sorted(job.catch_up().collect()) == [
        (1, at("2024-09-01 10:00"), at("2024-09-01 11:00"), 1),
        (1, at("2024-10-06 22:00"), at("2024-10-07 02:00"), 3),
        (2, at("2024-07-01 10:00"), at("2024-08-20 10:00"), 2),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(store.root)


def test_reads_new_file_with_old_modification_time(spark, tmp_path, store):
    landing = LandingZone(spark, tmp_path / "source", "payments", commissions=[])
    job = billing.DailyBilling(landing.tables, store)
    landing.add([(1, 1, "2024-01-05", 1)])
    job.catch_up()

    os.utime(landing.add([(2, 2, "2024-01-05", 1)]), (10**9, 10**9))

    assert job.catch_up().first().trial_count == 2


def test_late_arriving_earlier_payment_updates_first_payment_day(
    spark, tmp_path, store
):
    landing = LandingZone(spark, tmp_path / "source", "payments", users=[(1, None)])
    job = billing.NewPayerShare(landing.tables, store)
    landing.add([(2, 1, "2024-01-05", 0)])
    assert job.catch_up().collect() == [(date(2024, 1, 5), 1, 1, 100.0)]

    landing.add([(1, 1, "2023-12-05", 1)])

    assert sorted(job.catch_up().collect()) == [
        (date(2023, 12, 5), 1, 1, 100.0),
        (date(2024, 1, 5), 1, 0, 0.0),
    ]


def test_late_and_duplicate_signups_match_earlier_payments(spark, tmp_path, store):
    static_tables = make_worked_example()
    payments = static_tables.pop("payments")
    users = static_tables.pop("users")
    landing = LandingZone(spark, tmp_path / "source", "payments", **static_tables)
    landing.add(payments)

    def compute_payer_kpis(signups):
        write_table(landing.folder / "users.parquet", "users", signups)
        tables = Tables(spark, landing.folder)
        rows = kpi_report(
            tables, PINNED_SETTINGS, payers.refresh_payer_summaries(tables, store)
        ).collect()
        return [
            row.current_value
            for row in rows
            if row.metric in ("ltr", "new_payer_share")
        ]

    assert compute_payer_kpis([user for user in users if user[0] < 14]) == [None, 0.0]
    assert compute_payer_kpis(users) == [90.61, 50.0]
    # Adding user 1 doubles the June cohort size. The user pays in two of the next six months.
    assert compute_payer_kpis([*users, (1, "2024-06-01")]) == [
        round((10 / 3 + 1) / 11 * 299, 2),
        50.0,
    ]


def test_single_new_payment_reads_one_user_day_bucket(
    spark, tmp_path, store, monkeypatch
):
    static_tables = make_worked_example()
    payments = static_tables.pop("payments")
    landing = LandingZone(spark, tmp_path / "source", "payments", **static_tables)
    landing.add(payments)
    payers.refresh_payer_summaries(landing.tables, store)
    read_paths = record_reads(monkeypatch)

    landing.add([(30, 2, "2024-11-09", 0, 1)])
    shares = payers.refresh_payer_summaries(landing.tables, store).new_payer_shares

    assert shares.filter("day = '2024-11-09'").first().new_payer_share == 40.0
    buckets_read = {
        path.rpartition("/")[2]
        for path in read_paths
        if path.startswith("payer_settled_days")
    }
    assert len(buckets_read) == 1


def test_reads_only_new_user_files_even_after_crash(
    spark, tmp_path, store, monkeypatch
):
    def simulate_crash(*args):
        raise SimulatedCrash("stopped for the test")

    static_tables = make_worked_example()
    payments = static_tables.pop("payments")
    users = static_tables.pop("users")
    landing = LandingZone(spark, tmp_path / "source", "payments", **static_tables)
    landing.add(payments)
    write_table(landing.folder / "users/export=1/all.parquet", "users", users)
    payers.refresh_payer_summaries(landing.tables, store)

    # The signup record for the unmatched 9 November payer arrives late.
    write_table(
        landing.folder / "users/export=2/late [1].parquet",
        "users",
        [(99, "2024-11-09")],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(payers, "add_to_totals", simulate_crash)
        payers.refresh_payer_summaries(landing.tables, store)
    read_paths = record_reads(monkeypatch)

    for expected_bucket_count in (1, 0):
        shares = payers.refresh_payer_summaries(landing.tables, store).new_payer_shares
        assert shares.filter("day = '2024-11-09'").first().new_payer_share == 60.0
        assert (
            len({path.rpartition("/")[2] for path in read_paths})
            == expected_bucket_count
        )
        read_paths.clear()


def test_renewal_alert_fires_without_new_rows_and_clears_on_late_payment(
    spark, tmp_path, store
):
    landing = LandingZone(spark, tmp_path / "source", "payments")

    def collect_alerts(day: int) -> list:
        job = renewals.MissedRenewals(
            landing.tables, store, Settings(date(2024, 3, day))
        )
        return job.catch_up().collect()

    landing.add([(1, 1, "2024-01-31", 1)])
    assert collect_alerts(5) == []
    assert collect_alerts(6) == [(1, date(2024, 1, 31), date(2024, 2, 29), True, None)]
    landing.add([(2, 1, "2024-03-05", 0)])
    assert collect_alerts(6) == []
    with pytest.raises(InputError, match="5 days of grace, not 3"):
        renewals.MissedRenewals(landing.tables, store, grace_days=3).catch_up()


def test_streaming_ingest_partitions_by_day_and_quarantines_undated_rows(
    spark, tmp_path, store
):
    landing = LandingZone(spark, tmp_path / "source", "activity")
    job = viewing.PlaybackIngest(landing.tables, store)
    undated_row = (1, 1, None, None, "tv/1", None)
    query = job.start(every="1 second")
    try:
        for device in ("tv/1", "web/2"):
            landing.add([(None, 1, "2024-10-01 23:59", None, device), undated_row])
            query.processAllAvailable()
    finally:
        query.stop()

    assert job.result().collect() == [
        (None, 1, at("2024-10-01 23:59"), None, date(2024, 10, 1))
    ]
    assert store.folders("playbacks", "watching_day=*") == ["watching_day=2024-10-01"]
    quarantined_df = spark.read.parquet(store.path("playbacks_quarantine")).drop(
        "batch"
    )
    assert_same_rows(quarantined_df.collect(), [undated_row] * 2)
