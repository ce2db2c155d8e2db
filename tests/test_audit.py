"""The audit blocks drafts built from bad source data, so readers keep the last valid release."""

from dataclasses import replace
from datetime import date

import pytest

from reeltally import Tables
from reeltally.cli import main
from reeltally.errors import AuditError, InputError
from reeltally.jobs import report
from reeltally.jobs.releases import (
    audit_draft,
    get_latest_released_date,
    release_report,
    get_releases,
)
from reeltally.operators.report.audit import AuditThresholds, audit_report_values
from reeltally.operators.report.headline import kpi_history
from reeltally.settings import PINNED_SETTINGS, DateRange
from tests.datasets import make_worked_example, write_tables
from tests.support import assert_same_rows


def day(day_of_month: int) -> date:
    return date(2024, 11, day_of_month)


def test_audit_checks_match_hand_computed_results(spark):
    def make_metrics_df(*rows):
        dated_rows = [
            (section, series, day(n), float(value))
            for section, series, n, value in rows
        ]
        return spark.createDataFrame(
            dated_rows, "section string, series string, day date, value double"
        )

    draft_df = make_metrics_df(
        *(
            ("trials", "trial_count", n, value)
            for n, value in [(2, 99), (3, 98), (5, 19)]
        ),
        *(("payments_and_conversion", "payment_count", n, 10) for n in (2, 3, 4)),
        ("payments_and_conversion", "payment_count", 5, 2),
        ("kpi", "trials", 5, 19),
        ("kpi", "payments", 5, 3),
        ("kpi", "unique_viewers", 5, 8),
    )
    released_df = make_metrics_df(
        *(("trials", "trial_count", n, 100) for n in (1, 2, 3, 4))
    )

    assert_same_rows(
        audit_report_values(draft_df, released_df, DateRange(day(2), day(5))).collect(),
        [
            ("charted", "trials", day(5), 19.0, 19.0, True),
            ("charted", "payments", day(5), 3.0, 2.0, False),
            ("loaded", "trial_count", day(5), 19.0, 98.0, False),
            ("loaded", "payment_count", day(5), 2.0, 10.0, True),
            ("loaded", "unique_viewers", day(5), 0.0, 0.0, True),
            ("kept", "trial_count", day(2), 99.0, 100.0, True),
            ("kept", "trial_count", day(3), 98.0, 100.0, False),
            ("kept", "trial_count", day(4), 0.0, 100.0, False),
        ],
    )


def test_source_data_loss_blocks_next_release(spark, example, tmp_path, store, capsys):
    rows = make_worked_example()
    rows["activity"] = [
        row for row in rows["activity"] if not row[2].startswith("2024-11")
    ]
    broken_dir = write_tables(tmp_path / "broken", **rows)
    next_settings = replace(PINNED_SETTINGS, as_of=day(11))
    valid_release = release_report(
        Tables(spark, example), store, PINNED_SETTINGS, limits=AuditThresholds()
    )
    assert any(path.startswith("audit/") for path in valid_release.files)

    with pytest.raises(
        AuditError, match=r"unique_viewers of 2024-11-09 is not kept \(0.0 against"
    ):
        release_report(
            Tables(spark, broken_dir), store, next_settings, limits=AuditThresholds()
        )

    assert get_latest_released_date(store) == day(10)
    path_args = ["--source", str(broken_dir), "--target", store.root]
    assert main(["release", "--as-of", "2024-11-11", "--unaudited", *path_args]) == 0
    assert "release 1" in capsys.readouterr().out
    assert [get_latest_released_date(store, day(n)) for n in (9, 10, 12)] == [
        None,
        day(10),
        day(11),
    ]


def test_partial_draft_fails_completeness_check(spark, example, store):
    draft = get_releases(store, PINNED_SETTINGS.as_of).draft()
    report.publish_kpis(draft, kpi_history(Tables(spark, example), PINNED_SETTINGS))

    failed_checks = (
        audit_draft(store, draft, PINNED_SETTINGS).filter("NOT passed").collect()
    )

    missing = {"message_lines": 12.0, "message": 1.0, "chart_definitions": 11.0}
    assert_same_rows(
        failed_checks,
        [("complete", t, None, 0.0, n, False) for t, n in missing.items()],
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(InputError, match="shares from 0 to 1"):
        AuditThresholds(max_loss=5)
