"""Test the shuffle-free join of payments and viewing by user, and the monthly account status."""

from datetime import date

import pytest

from reeltally import Store, Tables
from reeltally.cli import main
from reeltally.errors import InputError
from reeltally.jobs.accounts import AccountHistory
from reeltally.jobs.history import PayerHistory
from tests.datasets import make_worked_example, write_tables
from tests.support import assert_matches_definition, list_data_files, get_physical_plan


def refresh_history(store: Store, folder, since: date = date.min) -> AccountHistory:
    tables = Tables(store.spark, folder)
    history = AccountHistory(store)
    history.refresh(tables.users, tables.payments, tables.activity, since)
    return history


def test_bucketed_join_avoids_shuffle_and_user_filter_prunes_buckets(
    spark, messy, tmp_path
):
    months_df = refresh_history(Store(spark, tmp_path, user_buckets=4), messy).months()

    assert_matches_definition(months_df, "account_months", messy)
    assert get_physical_plan(months_df).count(
        "SortMergeJoin"
    ) == 2 and "Exchange" not in get_physical_plan(months_df)
    assert (
        get_physical_plan(months_df.filter("user_id = 7")).count(
            "SelectedBucketsCount: 1 out of 4"
        )
        == 3
    )


def test_account_command_prints_expected_monthly_history(spark, tmp_path, capsys):
    flags_by_month = {1: 1, 2: 0, 3: 0, 4: 0, 6: 0, 8: 2, 9: 2}
    source = write_tables(
        tmp_path / "source",
        users=[(1, "2024-01-20"), (1, "2024-06-01"), (2, "2024-01-01")],
        payments=[
            (month, 1, f"2024-0{month}-20", flag)
            for month, flag in flags_by_month.items()
        ],
        activity=[
            (1, 1, "2024-02-01 10:00", "2024-02-01 10:30"),
            (1, 1, "2024-02-01 12:00", "2024-02-01 11:00"),  # ends before it starts
            (1, 1, "2024-02-29 23:30", "2024-03-01 00:30"),  # attributed to February
            (1, 1, "2024-07-10 10:00", None),
            (1, 1, "2024-08-10 10:00", "2024-08-10 10:15"),
            (2, 1, "2024-03-10 10:00", "2024-03-10 10:15"),
        ],
    )
    path_args = ["--source", str(source), "--target", str(tmp_path / "store")]

    assert main(["accounts", "--user-buckets", "2", *path_args]) == 0
    assert main(["account", "1", *path_args]) == 0

    assert capsys.readouterr().out.replace(" ", "").split()[3:-1] == [
        "|1|2024-01-01|2024-01-01|1|0|0|0|0.0|trial|0|",
        "|1|2024-02-01|2024-01-01|0|1|2|3|90.0|paying|0|",
        "|1|2024-03-01|2024-01-01|0|1|0|0|0.0|idle|1|",
        "|1|2024-04-01|2024-01-01|0|1|0|0|0.0|idle|2|",
        "|1|2024-06-01|2024-01-01|0|1|0|0|0.0|idle|1|",
        "|1|2024-07-01|2024-01-01|0|0|1|1|0.0|ending|0|",
        "|1|2024-08-01|2024-01-01|0|0|1|1|15.0|unpaid|0|",
    ]


def test_viewing_is_backfilled_into_payer_history_then_refreshed_by_month(
    spark, example, tmp_path
):
    store = Store(spark, tmp_path / "store", user_buckets=2)
    tables = Tables(spark, example)
    PayerHistory(store).refresh(tables.users, tables.payments)
    with pytest.raises(InputError, match="viewing history .* needs a finished refresh"):
        AccountHistory(store).months()
    refresh_history(store, example, since=date(2024, 11, 1))
    september_files = list_data_files(
        store.path("history_viewing/watching_month=2024-09-01")
    )
    # Remove October's playbacks from the source.
    rows = make_worked_example()
    rows["activity"] = [
        row for row in rows["activity"] if not row[2].startswith("2024-10")
    ]
    updated_source = write_tables(tmp_path / "changed", **rows)

    history = refresh_history(store, updated_source, since=date(2024, 10, 20))

    assert_matches_definition(history.months(), "account_months", updated_source)
    assert september_files and september_files <= list_data_files(store.root)
