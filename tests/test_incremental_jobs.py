"""Incremental jobs produce the same tables regardless of batch boundaries or crashes."""

from datetime import datetime

import pytest

from reeltally import Tables
from reeltally.jobs import daily_metrics, ledger
from reeltally.jobs.arrivals import Batch, apply_new_batches, filter_arrived_before
from tests.datasets import write_tables
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    count_table_scans,
    run_sql,
)

SEPTEMBER, OCTOBER, NOVEMBER = (datetime(2024, month, 1) for month in (9, 10, 11))


def refresh(tables, store, cuts):
    daily_metrics.refresh_daily_metrics(
        tables.payments, tables.activity, store, 299, cuts
    )
    return daily_metrics.read_daily_metrics(store)


def merge(tables, store, cuts):
    ledger.merge_payments(tables.payments, store, cuts)
    return ledger.read_ledger(store)


JOBS = {"daily_metrics_refresh": refresh, "payments_merge": merge}


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_at_each_batch_write(spark, messy, store, name):
    tables = Tables(spark, messy)
    cutoffs = [OCTOBER, NOVEMBER]
    for writes in (3, 1, 2):
        with pytest.raises(SimulatedCrash):
            JOBS[name](tables, CrashingStore(store, writes), cutoffs)

    assert_matches_definition(JOBS[name](tables, store, cutoffs), name, messy)


@pytest.mark.parametrize("name", JOBS)
def test_reruns_ingest_new_rows_and_are_idempotent(spark, messy, store, name):
    tables = Tables(spark, messy)
    JOBS[name](
        filter_arrived_before(tables, datetime(2024, 11, 12)), store, [SEPTEMBER]
    )

    # Close the open batch at a cutoff earlier than the latest arrival it already processed.
    assert_matches_definition(JOBS[name](tables, store, [OCTOBER]), name, messy)
    assert_matches_definition(
        JOBS[name](tables, store, [SEPTEMBER, OCTOBER]), name, messy
    )


@pytest.mark.parametrize("name", JOBS)
def test_cutoff_after_latest_arrival_does_not_lose_rows(spark, messy, store, name):
    tables = Tables(spark, messy)
    JOBS[name](filter_arrived_before(tables, OCTOBER), store, [NOVEMBER])

    assert_matches_definition(JOBS[name](tables, store, [NOVEMBER]), name, messy)


@pytest.mark.parametrize("name", JOBS)
def test_ingests_late_rows_despite_null_backdated_or_future_arrival_times(
    spark, tmp_path, store, name
):
    def write_source(*arrivals):
        payments = [
            (n, n, "2024-09-05", 0, 1, arrived_at)
            for n, arrived_at in enumerate(arrivals)
        ]
        activity = [
            (n % 3, 1, "2024-09-05", None, None, arrived_at)
            for n, arrived_at in enumerate(arrivals)
        ]
        return write_tables(
            tmp_path / str(len(arrivals)), payments=payments, activity=activity
        )

    arrivals, cutoffs = ["2024-09-05", "2024-10-05", "2099-01-01"], [OCTOBER, NOVEMBER]
    JOBS[name](Tables(spark, write_source(*arrivals)), store, cutoffs)

    for new_arrivals in ([None], ["2024-09-30", "2024-10-30"], []):
        arrivals += new_arrivals
        folder = write_source(*arrivals)
        assert_matches_definition(
            JOBS[name](Tables(spark, folder), store, cutoffs), name, folder
        )


def test_refresh_scans_each_source_once_per_subsequent_batch(spark, tmp_path, store):
    # Every batch contains duplicates and rows with a null user, start time or end time.
    arrivals = ["2024-09-05", OCTOBER, NOVEMBER, None] * 2
    starts = [(1, "2024-09-05"), (None, "2024-09-05"), (2, None)]
    activity = [
        (user, 1, start, end, None, arrived_at)
        for arrived_at in arrivals
        for user, start in starts
        for end in ("2024-09-05 00:30", None)
    ]
    payments = [
        (user, user, day, 0, 1, arrived_at)
        for arrived_at in arrivals
        for user, day in starts
    ]
    folder = write_tables(tmp_path / "source", payments=payments, activity=activity)

    def refresh_and_verify(source):
        daily_df = refresh(Tables(spark, source), store, [OCTOBER, NOVEMBER])
        assert_matches_definition(daily_df, "daily_metrics_refresh", folder)

    scans = count_table_scans(spark, folder, refresh_and_verify)

    # One scan counts the arrivals, and the first batch reads its playbacks twice.
    assert (scans["activity"], scans["payments"]) == (5, 4)


def test_resumes_from_first_incomplete_batch(spark, empty, store):
    tables = [Tables(spark, empty).payments]

    def crash_on_second_batch(batch):
        if batch.number == 1:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        apply_new_batches(
            store, "job", [OCTOBER, NOVEMBER], tables, crash_on_second_batch
        )
    applied_batches = []
    apply_new_batches(store, "job", [NOVEMBER, OCTOBER], tables, applied_batches.append)

    assert applied_batches == [Batch(1, OCTOBER, NOVEMBER), Batch(2, NOVEMBER, None)]


def test_merge_writes_only_batch_ids_and_quarantines_null_ids(spark, tmp_path, store):
    payments = [
        (1, 1, "2024-09-05", 1, 1, "2024-09-05"),
        (2**26, 2, "2024-09-05", 1, 1, "2024-09-05"),
        (2**26, 2, "2024-09-05", 0, None, "2024-10-05"),
        (None, 3, "2024-09-05", 1, 1, None),
        (None, 3, "2024-10-01", 1, 1, "2024-10-01"),
        (None, 4, "2024-10-05", 1, 1, "2024-10-05"),
    ]
    folder = write_tables(tmp_path / "source", payments=payments)
    merge(
        filter_arrived_before(Tables(spark, folder), datetime(2024, 10, 2)),
        store,
        [OCTOBER],
    )
    first_batch_files = list_data_files(store.path("ledger/batches=0-0"))

    assert_matches_definition(
        merge(Tables(spark, folder), store, []), "payments_merge", folder
    )
    assert (
        first_batch_files
        and list_data_files(store.path("ledger/batches=0-0")) == first_batch_files
    )
    assert spark.read.parquet(store.path("ledger/batches=1-1")).count() == 1
    assert_same_rows(
        spark.read.parquet(store.path("ledger_quarantine")).drop("batch").collect(),
        run_sql(folder, "SELECT * FROM payments WHERE user_payment_id IS NULL"),
    )
