"""Test that releases commit atomically, remain readable and report their restatements."""

from dataclasses import replace
from datetime import date
from functools import partial
from itertools import count

import pytest

from reeltally import Tables
from reeltally.errors import InputError
from reeltally.filesystem import FileSystem
from reeltally.jobs import report
from reeltally.jobs.releases import (
    release_report,
    read_released_metrics,
    get_releases,
    get_restatements,
)
from reeltally.plans.concurrency import run_concurrently
from reeltally.settings import PINNED_SETTINGS
from reeltally.sinks.releases import Releases
from tests.datasets import make_worked_example, write_tables
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    assert_matches_definition,
    list_data_files,
)


def create_draft(releases: Releases, value: int):
    draft = releases.draft()
    draft.replace("numbers", draft.spark.range(value, value + 1, numPartitions=1))
    return draft


def read_release_value(releases: Releases, number: int | None = None) -> int:
    return releases.open(number).read("numbers", "id bigint").first().id


def test_crash_at_any_write_preserves_last_committed_release(
    spark, example, tmp_path, store
):
    # A late trial arrives for the report day, and October's playbacks are deleted.
    rows = make_worked_example()
    rows["payments"] += [(30, 15, "2024-11-09", 1, 1), (31, 15, "2024-11-01", 1, 1)]
    rows["activity"] = [
        row for row in rows["activity"] if not row[2].startswith("2024-10")
    ]
    corrected = write_tables(tmp_path / "corrected", **rows)
    releases = get_releases(store, PINNED_SETTINGS.as_of)
    first = release_report(Tables(spark, example), store, PINNED_SETTINGS)

    for writes in count():
        try:
            second = release_report(
                Tables(spark, corrected), CrashingStore(store, writes), PINNED_SETTINGS
            )
            break
        except SimulatedCrash:
            assert releases.manifest() == first
            releases.open()

    assert (writes, second.number) == (5, 2)
    for number, folder in ((1, example), (2, corrected)):
        release_store = releases.open(number)
        assert_matches_definition(
            report.read_report_metrics(release_store, PINNED_SETTINGS),
            "daily_report_run",
            folder,
        )
        lines = report.read_message_lines(release_store, PINNED_SETTINGS.as_of)
        assert_matches_definition(lines, "kpi_report_lines", folder)
    changes = {
        tuple(row[1:4]): tuple(row[4:])
        for row in get_restatements(store, PINNED_SETTINGS.as_of).collect()
    }
    assert changes["kpi", "trials", date(2024, 11, 9)] == (3.0, 2.0, 1.0, "restated")
    assert changes["kpi", "completion", date(2024, 10, 9)] == (
        None,
        0.58,
        None,
        "restated",
    )
    assert changes["trials", "trial_count", date(2024, 11, 1)] == (
        1.0,
        None,
        None,
        "added",
    )
    assert (
        changes["unique_viewers", "unique_viewers", date(2024, 10, 9)][-1]
        == "withdrawn"
    )
    assert ("kpi", "payments", date(2024, 11, 9)) not in changes


def test_releases_are_isolated_by_run_date(spark, example, store):
    other_releases = get_releases(store, date(2024, 11, 9))
    other_manifest = other_releases.release(create_draft(other_releases, 7))

    release = release_report(
        Tables(spark, example), store, replace(PINNED_SETTINGS, price=100)
    )

    assert (release.number, release.notes["price"]) == (1, "100")
    assert (other_releases.manifest(), read_release_value(other_releases)) == (
        other_manifest,
        7,
    )
    assert {
        row.replaced_value
        for row in read_released_metrics(store, PINNED_SETTINGS.as_of).collect()
    } == {None}
    with pytest.raises(InputError, match="has no release"):
        read_released_metrics(store, date(2024, 11, 11))


@pytest.mark.parametrize("step", ["write_text", "rename"])
def test_crash_during_commit_publishes_nothing(store, monkeypatch, step):
    def simulate_crash(*args):
        raise SimulatedCrash("stopped for the test")

    releases = Releases(store, "series")
    releases.release(create_draft(releases, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, step, simulate_crash)
        releases.release(create_draft(releases, 2))

    assert (releases.numbers(), read_release_value(releases)) == ([1], 1)
    assert releases.release(create_draft(releases, 3)).number == 2
    assert read_release_value(releases) == 3


def test_concurrent_writers_get_unique_release_numbers(spark, store):
    releases = Releases(store, "series")
    drafts = [create_draft(releases, value) for value in range(11)]

    committed = run_concurrently(
        spark, *(partial(releases.release, draft) for draft in drafts)
    )

    assert releases.numbers() == list(range(1, 12))
    assert [releases.open(release.number).root for release in committed] == [
        draft.root for draft in drafts
    ]


def test_reinstate_copies_no_data_and_keeps_superseded_release_readable(store):
    releases = Releases(store, "series")
    for value in (1, 2):
        releases.release(create_draft(releases, value))
    files = list_data_files(store.root)

    assert releases.reinstate(1).notes == {"reinstates": "1"}

    assert [read_release_value(releases, number) for number in (1, 2, 3, None)] == [
        1,
        2,
        1,
        1,
    ]
    assert list_data_files(store.root) == files


def test_releases_reject_writes_invalid_drafts_and_corrupted_files(spark, store):
    releases = Releases(store, "series")
    releases.release(create_draft(releases, 1))

    with pytest.raises(InputError, match="cannot be changed"):
        releases.open().replace("numbers", spark.range(1))
    with pytest.raises(InputError, match="is no draft"):
        releases.release(store)
    with pytest.raises(InputError, match="nothing was written"):
        releases.release(releases.draft())
    # Truncate the data file to simulate corruption.
    list_data_files(store.root).pop().write_bytes(b"")
    with pytest.raises(InputError, match="release 1 is damaged"):
        releases.open()
