"""Contributions sum to each KPI's change and are attributed to the correct dimension member."""

from collections import defaultdict

import pytest

from reeltally.operators.report.queries import kpi_change_drivers
from tests.datasets import write_tables
from tests.support import run_sql_definition


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_contributions_sum_to_each_kpi_change(spark, request, data):
    folder = request.getfixturevalue(data)
    changes = {
        row[2]: row[4] - row[5] for row in run_sql_definition(folder, "kpi_report")
    }
    grouped_rows = defaultdict(list)
    for row in kpi_change_drivers(spark, folder).collect():
        grouped_rows[row.metric, row.dimension].append(row)
        assert row.volume_effect + row.rate_effect == pytest.approx(row.contribution)

    assert {metric for metric, _ in grouped_rows} == set(changes)
    for (metric, _), rows in grouped_rows.items():
        # Each reported change uses two values rounded to the cent, or four for lifetime value.
        tolerance = 0.02 if metric == "ltv" else 0.01
        assert sum(row.contribution for row in rows) == pytest.approx(
            changes[metric], abs=tolerance
        )
        magnitudes = [
            abs(row.contribution) for row in sorted(rows, key=lambda row: row.place)
        ]
        assert magnitudes == sorted(magnitudes, reverse=True)
        assert len({row.member for row in rows}) == len(rows)


def test_separates_volume_and_rate_effects(spark, tmp_path):
    partners = {"2024-10-09": [1, 1, 1, 2], "2024-11-09": [1, 2, 2, 2]}
    folder = write_tables(
        tmp_path,
        commissions=[(1, 1, 100.0), (2, 2, 200.0)],
        payments=[
            (1, 1, day, 1, partner) for day in partners for partner in partners[day]
        ],
        activity=[
            (1, 1, "2024-10-09 10:00", "2024-10-09 11:00", "tv/1"),
            (1, 1, "2024-10-09 12:00", "2024-10-09 12:30", "web/1"),
            (1, 1, "2024-11-09 10:00", "2024-11-09 10:20", "tv/2"),
            (2, 1, "2024-11-09 12:00", "2024-11-09 12:30", "web/1"),
        ],
    )

    rows = {row[:3]: row[3:8] for row in kpi_change_drivers(spark, folder).collect()}

    # Tuple fields: current value, previous value, contribution, volume effect, rate effect.
    assert rows["trials", "partner", "2"] == (3, 1, 2, 2, 0)
    assert rows["cac", "partner", "2"] == (200, 200, 25, 25, 0)
    assert rows["session_minutes", "device", "tv"] == (20, 60, -20, 0, -20)
    assert rows["session_minutes", "device", "web"] == (30, 30, 0, 0, 0)
    assert rows["unique_viewers", "device", "tv"] == (1, 0.5, 0.5, 0.5, 0)


def test_cohort_age_compares_new_users_month_over_month(spark, example):
    rows = kpi_change_drivers(spark, example).filter("metric = 'trials'").collect()

    assert {
        row[1:3]: row.contribution for row in rows if row.dimension != "partner"
    } == {
        ("cohort", "2024-10"): -3,
        ("cohort", "2024-11"): 2,
        ("cohort_age", "0"): -1,
    }


def test_empty_input_returns_no_rows(spark, empty):
    assert kpi_change_drivers(spark, empty).collect() == []
