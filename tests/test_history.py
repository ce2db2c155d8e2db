"""The bucketed payer history joins without a shuffle and matches results from the raw tables."""

from datetime import date

import pytest

from reeltally import Store, Tables
from reeltally.errors import InputError
from reeltally.jobs.history import PayerHistory
from reeltally.operators.billing.facts import first_payments
from reeltally.operators.report.headline import kpi_report
from reeltally.settings import PINNED_SETTINGS
from reeltally.sinks.user_tables import UserTable
from tests.datasets import make_worked_example, write_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def history(spark, messy, tmp_path_factory) -> PayerHistory:
    """Return a payer history that is on disk but not in the catalog, as in a new Spark session."""
    tables = Tables(spark, messy)
    root = tmp_path_factory.mktemp("history")
    PayerHistory(Store(spark, root, user_buckets=4)).refresh(
        tables.users, tables.payments
    )
    for table in spark.sql("SHOW TABLES LIKE 'reeltally_history_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return PayerHistory(Store(spark, root))


def test_join_and_first_payment_days_require_no_shuffle(spark, history, messy):
    tables = Tables(spark, messy)
    payer_days_df = history.payer_days()

    assert_matches_definition(payer_days_df, "payer_history", messy)
    assert "SortMergeJoin" in get_physical_plan(
        payer_days_df
    ) and "Exchange" not in get_physical_plan(payer_days_df)
    assert_same_rows(
        payer_days_df.select("user_id", "first_payment_day").distinct().collect(),
        first_payments(tables.users, tables.payments).dropna().collect(),
    )


def test_user_id_filter_prunes_to_one_bucket(history):
    plan = get_physical_plan(history.payer_days().filter("user_id = 7"))
    assert plan.count("SelectedBucketsCount: 1 out of 4") == 2


def test_report_from_history_avoids_shuffle_on_user_id(spark, history, messy):
    summaries = history.summaries()

    for summary_df in (summaries.active_cells, summaries.new_payer_shares):
        assert "hashpartitioning(user_id" not in get_physical_plan(summary_df)
    assert_matches_definition(
        kpi_report(Tables(spark, messy), PINNED_SETTINGS, summaries),
        "kpi_report",
        messy,
    )


def test_refresh_rewrites_only_recent_partitions_and_recovers_from_crash(
    spark, example, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise SimulatedCrash("stopped for the test")

    # Delete October's payments and add a late-arriving sign-up for the unmatched user.
    rows = make_worked_example()
    rows["payments"] = [
        row for row in rows["payments"] if not row[2].startswith("2024-10")
    ]
    rows["users"].append((99, None))
    updated_dir = write_tables(tmp_path / "changed", **rows)
    before = Tables(spark, example)
    after = Tables(spark, updated_dir)
    store = Store(spark, tmp_path / "store", user_buckets=2)
    history = PayerHistory(store)
    history.refresh(before.users, before.payments, since=date(2024, 11, 1))
    september_files = list_data_files(
        store.path("history_days/payment_month=2024-09-01")
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(UserTable, "rebuild", simulate_crash)
        history.refresh(after.users, after.payments, since=date(2024, 10, 20))
    with pytest.raises(InputError, match="needs a finished refresh"):
        history.payer_days()
    history.refresh(after.users, after.payments, since=date(2024, 11, 1))

    assert_matches_definition(history.payer_days(), "payer_history", updated_dir)
    assert september_files and september_files <= list_data_files(store.root)


def test_store_persists_bucket_count_and_rejects_mismatch(spark, tmp_path):
    assert Store(spark, tmp_path, user_buckets=5).user_buckets == 5
    assert Store(spark, tmp_path).user_buckets == 5
    with pytest.raises(InputError, match="5 user buckets, not 6"):
        assert Store(spark, tmp_path, user_buckets=6).user_buckets
