"""Test standard errors of KPI changes against a user-level bootstrap."""

import numpy as np
import pytest

from reeltally.operators.report.queries import kpi_significance
from tests.datasets import write_tables
from tests.support import run_sql_definition


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_values_match_report_within_rounding_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    reported = {row[2]: row[4:6] for row in run_sql_definition(folder, "kpi_report")}

    rows = kpi_significance(spark, folder).collect()

    assert sorted(row.metric for row in rows) == sorted(reported)
    for row in rows:
        rounding_steps = 2 if row.metric == "ltv" else 1
        assert row[1:3] == pytest.approx(
            reported[row.metric], abs=0.00501 * rounding_steps
        )
        if row.metric in ("ltr", "ltv"):
            assert row.standard_error is None
        else:
            assert row.standard_error > 0


def test_std_errors_match_user_level_bootstrap(spark, large_sample):
    user_totals = np.array(
        run_sql_definition(large_sample, "viewer_period_totals"), dtype=float
    )
    totals = (
        np.random.default_rng(0).poisson(size=(4000, len(user_totals))) @ user_totals
    ).T

    std_errors = dict(
        kpi_significance(spark, large_sample)["metric", "standard_error"].collect()
    )

    minutes_change = totals[0] / totals[1] - totals[2] / totals[3]
    assert std_errors["session_minutes"] == pytest.approx(
        minutes_change.std(), rel=0.05
    )
    assert std_errors["unique_viewers"] == pytest.approx(totals[4].std(), rel=0.05)


@pytest.mark.parametrize(
    ("users", "expected"), [(range(25), (5, 5, True)), ([1] * 25, (25, 1, False))]
)
def test_increase_is_significant_only_when_driven_by_many_users(
    spark, tmp_path, users, expected
):
    folder = write_tables(
        tmp_path, payments=[(1, user, "2024-11-09", 1) for user in users]
    )

    trials, *other_kpis = kpi_significance(spark, folder).collect()

    assert trials == ("trials", 25, 0, 25, *expected)
    assert [(row.standard_error, row.is_significant) for row in other_kpis] == [
        (None, False)
    ] * 11
