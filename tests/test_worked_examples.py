"""Test queries against hand-calculated results. All users and titles are synthetic."""

from datetime import date

import pytest

from reeltally import Settings, Tables
from reeltally.jobs.books import close_books
from reeltally.registry import QUERIES
from reeltally.settings import PINNED_SETTINGS, shift_months
from tests.datasets import at, write_tables
from tests.support import assert_same_rows, list_data_files


def day(month: int, day_of_month: int = 1) -> date:
    return date(2024, month, day_of_month)


SEP, OCT, NOV = day(9, 9), day(10, 9), day(11, 9)
TITLE = "LTR = LTV + CAC"
MONTHS = range(1, 12)
COHORT_SIZES = dict.fromkeys(MONTHS, 1) | {9: 2, 10: 3, 11: 2}

# Every user has a trial in their first month. Users 1, 9 and 11 pay later.
ACTIVE_USER_COUNTS = {(month, month): size for month, size in COHORT_SIZES.items()}
ACTIVE_USER_COUNTS |= dict.fromkeys(
    [(1, 2), (1, 7), (1, 8), (9, 10), (9, 11), (10, 11)], 1
)
COHORT_GRID = [
    (cohort, month, ACTIVE_USER_COUNTS.get((cohort, month), 0))
    for cohort in MONTHS
    for month in MONTHS
]
CUMULATIVE_LIFETIMES = [0, 1, 1, 1, 1, 1, 2, 2, 2, 2.5, 10 / 3]

# Expected rows for `make_worked_example`, keyed by query name with a filter for large results.
WORKED_EXAMPLE_CASES = {
    "daily_trials": [(OCT, 3), (NOV, 2)],
    "daily_payments": [(OCT, 1), (NOV, 4)],
    "daily_cash_in": [(OCT, 299), (NOV, 1196)],
    "daily_conversion": [(SEP, OCT, 0.5), (SEP, NOV, 0.5)],
    "daily_new_payer_share": [(OCT, 3, 4, 75.0), (NOV, 2, 5, 40.0)],
    "daily_session_minutes": [(OCT, 55.0), (NOV, 55.0)],
    "daily_completion": [(OCT, 7 / 12), (NOV, 1.125)],
    "daily_unique_viewers": [(OCT, 2), (NOV, 2)],
    "daily_views_per_user": [(OCT, 2, 2, 1.0), (NOV, 4, 3, 1.33)],
    "payments_and_conversion": [(OCT, 1, SEP, 0.5), (NOV, 4, SEP, 0.5)],
    "session_and_completion": [(OCT, 55.0, 7 / 12), (NOV, 55.0, 1.125)],
    "unit_economics": [
        ("current", 100.0, -9.39, 90.61),
        ("previous", 70.0, 29.67, 99.67),
    ],
    "watched_titles": [(1, 60.0), (2, 120.0)],
    "first_payments: user_id IN (1, 9, 15, 99)": [(1, day(1, 5)), (9, SEP), (15, NOV)],
    "cohort_active_users": [
        (day(cohort), day(month), users) for cohort, month, users in COHORT_GRID
    ],
    "cohort_retention": [
        (day(cohort), day(month), users / COHORT_SIZES[cohort])
        for cohort, month, users in COHORT_GRID
    ],
    "ltr_point_in_time": [
        (day(month), month, total / month, total / month * 299)
        for month, total in zip(MONTHS, CUMULATIVE_LIFETIMES)
    ],
    "payment_facts: user_id IN (9, 99)": [
        (9, 9, 1, SEP, day(9), day(9), SEP, True),
        (19, 9, 0, OCT, day(10), day(9), SEP, False),
        (20, 9, 0, NOV, day(11), day(9), SEP, False),
    ],
    "engagement_cube: month = 'ALL' AND device_kind = 'ALL'": [
        ("ALL", "drama", "ALL", 3, 2, 75.0),
        ("ALL", "comedy", "ALL", 2, 2, 55.0),
        ("ALL", "unknown", "ALL", 2, 2, 22.5),
        ("ALL", "ALL", "ALL", 7, 3, 305 / 6),
    ],
    "kpi_rollup: grain = 'quarter'": [
        ("quarter", day(1), 3, 1, 299, 3, 0, 0, None),
        ("quarter", day(4), 3, 0, 0, 3, 0, 0, None),
        ("quarter", day(7), 4, 2, 598, 5, 1, 1, 30.0),
        ("quarter", day(10), 5, 5, 1495, 7, 6, 3, 55.0),
    ],
    "title_drop_off: title_id = 1 AND tenth IN (5, 6, 10)": [
        (1, 5, 2, 0, 2, 1.0),
        (1, 6, 2, 1, 1, 0.5),
        (1, 10, 2, 0, 1, 0.5),
    ],
    "playback_facts": [
        (9, 1, at("2024-10-09 10:00"), OCT, 30.0, 60.0, 0.5),
        (11, 2, at("2024-10-09 23:30"), OCT, 80.0, 120.0, 2 / 3),
        (9, 1, at("2024-11-09 10:00"), NOV, 120.0, 60.0, 2.0),
        (9, 2, at("2024-11-09 12:00"), NOV, 30.0, 120.0, 0.25),
        (11, 1, at("2024-11-09 13:00"), NOV, None, 60.0, None),
    ],
    "daily_acquisition_cost": [
        *((day(month, 5), 1, 0, 100.0, 100.0) for month in range(1, 9)),
        (SEP, 2, 0, 210.0, 70.0),
        (OCT, 3, 1, 210.0, 70.0),
        (NOV, 2, 0, 200.0, 100.0),
    ],
    "ltr_sensitivity: horizon IN (1, 6, 7) AND cohorts IN (1, 10)": [
        (1, 1, 1.0, 299.0),
        (6, 1, 2.0, 598.0),
        (7, 1, 3.0, 897.0),
        (1, 10, 11 / 60, 11 / 60 * 299),
        (6, 10, 1 / 3, 299 / 3),
        (7, 10, 13 / 30, 13 / 30 * 299),
    ],
    "cohort_retention_by_age: month(cohort) IN (1, 9, 10)": [
        (day(1), 0, 1, 1, 0, 1.0),
        *((day(1), age, 1, 1, 1, 1.0) for age in (1, 6, 7)),
        (day(9), 0, 2, 2, 0, 1.0),
        (day(9), 1, 2, 1, 1, 0.5),
        (day(9), 2, 2, 1, 1, 0.5),
        (day(10), 0, 3, 3, 0, 1.0),
        (day(10), 1, 3, 1, 1, 1 / 3),
    ],
    "signup_funnel": [
        (day(1), 1, 1, 1, 1),
        *((day(month), 1, 1, 0, 0) for month in range(2, 9)),
        (day(9), 2, 2, 1, 1),
        (day(10), 3, 3, 1, 0),
        (day(11), 2, 2, 0, 0),
    ],
    "cohort_payback: month(cohort) >= 9": [
        (day(9), day(9), 0, 210.0, -210.0, False),
        (day(9), day(10), 299, 0.0, 89.0, True),
        (day(9), day(11), 299, 0.0, 388.0, True),
        (day(10), day(10), 0, 210.0, -210.0, False),
        (day(10), day(11), 598, 0.0, 388.0, True),
        (day(11), day(11), 0, 200.0, -200.0, False),
    ],
    "double_charges": [(11, NOV, 2, 21, 299)],
    "partner_unit_economics": [
        (1, 12, 3, 2093, 2093 / 12, 100.0, 893 / 12),
        (2, 2, 0, 0, 0.0, 55.0, -55.0),
        (3, 1, 0, 0, 0.0, None, None),
    ],
    "title_revenue_attribution": [
        *((day(month), None, 299.0) for month in (2, 7, 8)),
        (day(10), 1, 299.0),
        (day(11), 1, 239.2),
        (day(11), 2, 59.8),
        (day(11), None, 897.0),
    ],
    "subscriber_profiles: user_id IN (9, 11, 15, 99)": [
        (9, SEP, SEP, NOV, 598, 4, 210.0, NOV, False),
        (11, OCT, OCT, NOV, 598, 2, 80.0, NOV, False),
        (15, NOV, NOV, None, 0, 0, 0.0, None, False),
    ],
    "title_performance": [
        (1, "One", 3, 2, 150.0, 1.25),
        (2, "Two", 2, 2, 110.0, 11 / 24),
        (3, "Three", 1, 1, 30.0, 1 / 3),
    ],
    "weekly_viewer_retention": [
        *((day(9, 16), week, 1, 1, 1.0) for week in (0, 3, 7)),
        *((day(10, 7), week, 1, 1, 1.0) for week in (0, 4)),
        (day(11, 4), 0, 1, 1, 1.0),
    ],
    "chart_definitions: chart = 'unit_economics' AND stacked_on = 'cac'": [
        (
            "unit_economics",
            "ltv",
            4,
            TITLE,
            "stacked_bar",
            "left",
            "cac",
            2,
            -9.39,
            29.67,
        )
    ],
}

# A trial starting on 31 January covers 28 February but not the 29th.
MONTH_END_ROWS = {
    "payments": [(1, 1, "2024-01-31", 1)],
    "titles": [(1, 60.0), (2, 60.0)],
    "activity": [
        (1, 2, "2024-02-28"),
        *[(1, 2, "2024-02-29")] * 2,
        (2, 1, "2024-02-29"),
    ],
}

# In March, a January charge is corrected to a trial and a February charge arrives late.
CORRECTIONS = [
    (1, 1, "2024-01-10", 0, 1, "2024-01-10"),
    (2, 2, "2024-01-11", 0, 1, None),
    (1, 1, "2024-01-10", 1, 1, "2024-03-02"),
    (3, 3, "2024-02-28", 0, 1, "2024-03-01"),
]

CUSTOM_INPUT_CASES = {
    "unpaid_viewing": (
        MONTH_END_ROWS,
        [(day(2, 28), 1, 0, 0, 0.0), (day(2, 29), 3, 3, 2, 1.0)],
    ),
    "top_titles_daily": (
        MONTH_END_ROWS,
        [
            (day(2, 28), 1, 2, 1, 1, None),
            (day(2, 29), 1, 2, 1, 2, 1),
            (day(2, 29), 2, 1, 1, 1, None),
        ],
    ),
    "subscriber_forecast": (
        {
            "payments": [
                *((1, user_id, "2024-09-05", 1) for user_id in (1, 2)),
                (3, 1, "2024-10-05", 0),
                (4, 3, "2024-10-05", 1),
            ]
        },
        [
            (shift_months(day(11), months_ahead), 0.0, 1.5, 1.5, 448.5)
            for months_ahead in range(12)
        ],
    ),
    "late_row_nowcast": (
        {
            "payments": [
                *(
                    (1, 1, "2024-08-01", 1, 1, arrival_date)
                    for arrival_date in ("2024-08-01", "2024-08-04")
                ),
                *(
                    (2, 2, "2024-11-09", 1, 1, arrival_date)
                    for arrival_date in ("2024-11-09", "2024-11-12")
                ),
            ]
        },
        [("trials", NOV, 1, 0.5, 2.0)],
    ),
    "kpi_same_weekday: metric = 'trials'": (
        {
            "payments": [
                (1, 1, f"2024-{month_day}", 1)
                for month_day in "11-09 11-02 10-12 10-09 10-09".split()
            ]
        },
        [("trials", 1.0, 50.0, 0.5, 200.0)],
    ),
    "first_title_conversion": (
        {
            "payments": [
                (1, 1, "2024-03-01", 1),
                (2, 2, "2024-03-01", 1),
                (3, 1, "2024-04-01", 0),
            ],
            "activity": [
                (1, 7, "2024-03-01"),
                (1, 5, "2024-03-03"),
                (2, 7, "2024-03-04"),
            ],
        },
        [(7, 2, 1, 0.5)],
    ),
    "first_charge_conversion": (
        {
            "payments": [
                *((None, user_id, "2024-01-31", 1) for user_id in (1, 2, 3)),
                (1, 1, "2024-02-29", 0),
                (2, 2, "2024-03-01", 0),
                (3, 3, "2024-01-30", 0),
            ]
        },
        [(day(1, 31), 3, 2, 1, 2 / 3, 29.5)],
    ),
    # User 3's trial predates the first playback; user 4's is too recent for a full 35-day window.
    "trial_engagement_conversion": (
        {
            "payments": [
                *((1, user_id, "2024-03-01", 1) for user_id in (1, 2)),
                (2, 3, "2024-02-29", 1),
                (3, 4, "2024-10-06", 1),
                (4, 5, "2024-10-05", 1),
                (5, 1, "2024-04-05", 0),
                (6, 2, "2024-04-06", 0),
                (7, 5, "2024-11-09", 0),
            ],
            "activity": [
                (1, 1, f"2024-03-{day_of_month:02}") for day_of_month in (1, 1, 14, 15)
            ],
        },
        [(0, 2, 1, 0.5), (2, 1, 1, 1.0)],
    ),
    "subscriber_profiles": (
        {
            "users": [(1, None)],
            "payments": [(1, 1, "2024-10-09", 0)],
            "activity": [(1, 1, "2024-10-08 23:00", "2024-10-09 01:00")],
        },
        [(1, None, None, OCT, 299, 1, 120.0, day(10, 8), True)],
    ),
    # The first seven counts have a mean of 2 and a standard deviation of 1.
    "daily_kpi_anomalies: day >= '2024-03-07'": (
        {
            "activity": [
                (1, 1, f"2024-03-{day_of_month:02}")
                for day_of_month, views in enumerate(
                    [1, 3, 1, 3, 1, 3, 2, 0, 6], start=1
                )
                for _ in range(views)
            ]
        },
        [
            ("views", day(3, 7), 2, None, None, False),
            ("views", day(3, 9), 6, 2.0, 4.0, True),
        ],
    ),
    "billing_month_close": (
        {"payments": CORRECTIONS},
        [
            (day(1), day(1), 0, 2, 598, 598, False),
            (day(3), day(1), 1, -1, -299, 299, True),
            (day(3), day(2), 0, 1, 299, 299, True),
        ],
    ),
}


def collect_query_rows(spark, folder, case: str) -> list:
    query_name, _, condition = case.partition(":")
    return QUERIES[query_name](spark, folder).filter(condition or "TRUE").collect()


@pytest.mark.parametrize("case", WORKED_EXAMPLE_CASES)
def test_query_returns_expected_rows_for_worked_example(spark, example, case):
    assert_same_rows(
        collect_query_rows(spark, example, case), WORKED_EXAMPLE_CASES[case]
    )


@pytest.mark.parametrize("case", CUSTOM_INPUT_CASES)
def test_query_returns_expected_rows_for_custom_input(spark, tmp_path, case):
    tables, expected = CUSTOM_INPUT_CASES[case]
    assert_same_rows(
        collect_query_rows(spark, write_tables(tmp_path, **tables), case), expected
    )


def test_month_close_is_idempotent_and_preserves_earlier_partitions(
    spark, tmp_path, store
):
    payments = Tables(
        spark, write_tables(tmp_path / "source", payments=CORRECTIONS)
    ).payments
    entries = close_books(payments, store, PINNED_SETTINGS).collect()
    january_files = list_data_files(store.path("month_close/close_month=2024-01-01"))

    assert_same_rows(
        close_books(payments, store, PINNED_SETTINGS, since=day(3, 15)).collect(),
        entries,
    )
    assert january_files and january_files <= list_data_files(store.root)


@pytest.mark.parametrize("since, adjusted_in", [(day(11), day(11)), (None, day(10))])
def test_late_arriving_row_for_closed_month_creates_adjustment(
    spark, tmp_path, store, since, adjusted_in
):
    def run_month_close(
        rows: list[tuple], as_of: date, since: date | None = None
    ) -> list:
        payments = Tables(
            spark, write_tables(tmp_path / str(as_of), payments=rows)
        ).payments
        return sorted(close_books(payments, store, Settings(as_of), since).collect())

    on_time_rows = [(1, 1, "2024-09-05", 0, 1, "2024-09-05")]
    [closed_entry] = run_month_close(on_time_rows, day(10, 2))
    september_files = list_data_files(store.root)

    late_rows = [
        (2, 2, "2024-09-06", 0, 1, None),
        (3, 3, "2024-09-07", 0, 1, "2024-11-03"),
    ]
    entries = run_month_close(on_time_rows + late_rows, day(12, 2), since)

    assert entries[0] == closed_entry and september_files <= list_data_files(store.root)
    assert (entries[1].close_month, entries[1].is_adjustment) == (adjusted_in, True)
    assert (
        sum(entry.cash_change for entry in entries) == entries[-1].cash_to_date == 897
    )
    assert run_month_close(on_time_rows + late_rows, day(12, 3)) == entries
