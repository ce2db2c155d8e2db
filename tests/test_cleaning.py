"""Cleaning changes KPIs only for the four data quality issues it handles. Uses synthetic rows."""

from reeltally.operators.monitoring.queries import kpi_cleaning_impact
from tests.datasets import write_tables

DAY = "2024-11-09"
VALID_ROWS = {
    "users": [(1, DAY), (2, DAY), (2, "2024-01-01"), (None, DAY)],
    "payments": [(1, 1, DAY, 1, 1), (None, 2, DAY, 1, 2), (3, 1, DAY, 0, 1, DAY)],
    "commissions": [(1, 1, 100.0), (2, 2, 20.0)],
    "titles": [(1, 60.0), (1, 120.0)],
    "activity": [(1, 1, f"{DAY} 10:00", f"{DAY} 11:00")],
}


def get_changed_metrics(spark, folder, **bad_rows) -> dict[str, tuple]:
    write_tables(
        folder,
        **{table: rows + bad_rows.get(table, []) for table, rows in VALID_ROWS.items()},
    )
    rows = (
        kpi_cleaning_impact(spark, folder)
        .filter("NOT reported_value <=> clean_value")
        .collect()
    )
    return {row.metric: (row.reported_value, row.clean_value) for row in rows}


def test_cleaning_ignores_null_ids_and_duplicate_user_and_title_keys(spark, tmp_path):
    assert get_changed_metrics(spark, tmp_path) == {}


def test_cleaning_removes_duplicate_playback_and_negative_commission(spark, tmp_path):
    changed = get_changed_metrics(
        spark, tmp_path, activity=VALID_ROWS["activity"], commissions=[(3, 1, -30.0)]
    )
    assert changed == {"views_per_user": (2, 1), "cac": (30, 60)}


def test_cleaning_removes_resent_payment_and_overlong_playback(spark, tmp_path):
    resent_payment = (3, 1, DAY, 0, 1, "2024-11-12")
    long_playback = (1, 9, f"{DAY} 12:00", f"{DAY} 19:00")
    changed = get_changed_metrics(
        spark, tmp_path, payments=[resent_payment], activity=[long_playback]
    )
    assert changed == {
        "payments": (2, 1),
        "cash_in": (598, 299),
        "session_minutes": (240, 60),
    }
