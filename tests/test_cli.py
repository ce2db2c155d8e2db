"""The command line, run inside the test session."""

import pytest

from reeltally.cli import main
from reeltally.jobs import daily_metrics, ledger, report
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import write_table
from tests.support import assert_matches_definition, list_data_files


@pytest.fixture(autouse=True)
def environment(example, store, monkeypatch):
    monkeypatch.setenv("REELTALLY_SOURCE", str(example))
    monkeypatch.setenv("REELTALLY_TARGET", store.root)


def test_report_prints_the_published_message(tmp_path, capsys):
    labels = tmp_path / "labels.json"
    labels.write_text('{"cash_in": "Revenue"}')

    assert (
        main(
            [
                "report",
                "--as-of",
                "2024-11-10",
                "--price",
                "100",
                "--labels",
                str(labels),
            ]
        )
        == 0
    )

    assert (
        "Revenue(currency): 400 (100) MoM index: 📈✅ 400.0%" in capsys.readouterr().out
    )


@pytest.mark.parametrize("option", ["--incremental", "--without-late-rows"])
def test_report_options_change_nothing_when_no_row_is_late(example, store, option):
    assert main(["report", "--as-of", "2024-11-10", option]) == 0

    assert_matches_definition(
        report.read_report_metrics(store, PINNED_SETTINGS), "daily_report_run", example
    )


def test_a_report_is_released_from_the_stored_history_reinstated_and_listed(capsys):
    assert main(["history", "--user-buckets", "2"]) == 0
    for arguments in (["release", "--from-history"], ["release", "--reinstate", "1"]):
        assert main([*arguments, "--as-of", "2024-11-10"]) == 0
    assert capsys.readouterr().out.count("ltr(currency): 90.61 (99.67)") == 2

    assert main(["releases", "--as-of", "2024-11-10"]) == 0

    first, second = (line.split() for line in capsys.readouterr().out.splitlines())
    assert (first[0], second[0], first[2]) == ("1", "2", second[2])


def test_turnover_compares_two_ranges_of_the_stored_sketches(capsys):
    assert main(["sketches"]) == 0

    assert (
        main(
            "turnover --period 2024-11-01 2024-11-30 --earlier 2024-09-01 2024-09-30".split()
        )
        == 0
    )

    assert capsys.readouterr().out.replace(" ", "").splitlines()[3] == "|4|1|2|0|"


def test_backfill_takes_the_first_and_last_run_date(store):
    assert main(["backfill", "2024-11-08", "2024-11-10"]) == 0

    assert report.read_kpis(store).count() == 36


def test_running_tables_share_one_target(example, store):
    for command in ("refresh", "merge"):
        assert main([command, "--as-of", "2024-11-10"]) == 0

    daily = daily_metrics.read_daily_metrics(store)
    assert_matches_definition(daily, "daily_metrics_refresh", example)
    assert_matches_definition(ledger.read_ledger(store), "payments_merge", example)


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["extract"], "titles"),
        (["validate"], "quarantine/payments"),
        (["close", "--since", "2024-11-01"], "month_close/close_month=2024-11-01"),
        (["matrix"], "retention_matrix"),
        (["sketches", "--since", "2024-11-01"], "viewer_sketches/month=2024-11-01"),
        (["genres", "--since", "2024-11-01"], "genre_sketches/month=2024-11-01"),
        (["stream", "daily_billing"], "daily_billing"),
        (["query", "cohort_sizes"], "queries/cohort_sizes"),
    ],
)
def test_commands_write_to_the_target(store, arguments, table):
    assert main(arguments) == 0

    assert list_data_files(store.path(table))


@pytest.mark.parametrize(
    "arguments",
    [
        ["--as-of", "10.11.2024"],
        ["--price", "0"],
        ["--table", "orders=x"],
        ["--table", "users"],
    ],
)
def test_bad_arguments_end_the_run_before_it_starts(store, arguments):
    with pytest.raises(SystemExit) as raised:
        main(["report", *arguments])

    assert raised.value.code == 2
    assert not list_data_files(store.root)


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("accounts", "users.user_id is missing"),
        ("nowhere", "the users table is neither at"),
    ],
)
def test_a_broken_input_is_reported_with_a_failing_status(
    tmp_path, capsys, name, complaint
):
    write_table(tmp_path / "accounts.parquet", "titles", [])

    status = main(
        ["query", "cohort_sizes", "--source", str(tmp_path), "--table", f"users={name}"]
    )

    assert status == 1
    assert complaint in capsys.readouterr().err
