"""Test subscription metrics against hand-calculated results for three subscribers."""

from datetime import date

import pytest

from reeltally import Settings
from reeltally.operators.billing import queries as billing
from reeltally.operators.subscribers import queries as subscribers
from tests.datasets import write_tables

JUNE_SETTINGS = Settings(date(2024, 6, 10), price=290)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write data where user 1 returns after a two-month lapse, 2 is trial-only and 3 is new."""
    payments = [
        (1, 1, "2023-12-31", 1, 1),
        (2, 1, "2024-01-31", 0, 1),
        (3, 1, "2024-04-01", 0, 1),
        (4, 2, "2024-01-15", 1, 1),
        (5, 2, "2024-01-20", 1, 1),
        (6, 3, "2024-05-01", 0, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("subscriptions"),
        payments=payments,
        users=[(2, "2024-01-15")],
        commissions=[(1, 1, 100.0)],
    )


def test_movement_includes_month_when_all_subscribers_churned(spark, folder):
    # Columns: month; paying, new, retained, reactivated and churned users; recurring revenue.
    assert sorted(
        subscribers.subscriber_movement(spark, folder, JUNE_SETTINGS).collect()
    ) == [
        (date(2024, 1, 1), 1, 1, 0, 0, 0, 290),
        (date(2024, 2, 1), 0, 0, 0, 0, 1, 0),
        (date(2024, 4, 1), 1, 0, 0, 1, 0, 290),
        (date(2024, 5, 1), 1, 1, 0, 0, 1, 290),
    ]


def test_subscription_spells_split_on_inactive_months(spark, folder):
    spells = subscribers.subscription_spells(spark, folder).filter("user_id = 1")

    assert sorted(spells.collect()) == [
        (1, 1, date(2023, 12, 1), date(2024, 1, 1), 1, True, None),
        (1, 2, date(2024, 4, 1), date(2024, 4, 1), 1, False, 2),
    ]


def test_survival_excludes_censored_spell_from_risk_set(spark, folder):
    survival = subscribers.subscriber_survival(spark, folder, JUNE_SETTINGS)

    assert survival.collect() == [(1, 1, 1, 1, 1.0, 0.0)]


def test_winback_counts_only_lapses_with_observed_follow_up_month(spark, folder):
    assert sorted(
        subscribers.subscriber_winback(spark, folder, JUNE_SETTINGS).collect()
    ) == [
        (1, 2, 0, 0.0, 0.0),
        (2, 2, 1, 0.5, 0.5),
        (3, 1, 0, 0.0, 0.5),
    ]


def test_billing_periods_count_overlaps_once_and_clamp_to_month_end(spark, folder):
    counts_by_day = {
        row.day: row[1:]
        for row in billing.daily_subscriber_base(spark, folder).collect()
    }

    assert counts_by_day[date(2024, 1, 30)] == (2, 0, 2)
    assert counts_by_day[date(2024, 1, 31)] == (2, 1, 1)
    assert counts_by_day[date(2024, 2, 28)] == (1, 1, 0)
    assert date(2024, 2, 29) not in counts_by_day


def test_revenue_is_prorated_over_billing_period(spark, folder):
    assert sorted(
        billing.recognized_revenue(spark, folder, JUNE_SETTINGS).collect()
    ) == [
        (date(2024, 1, 1), 290, 10.0, 280.0),
        (date(2024, 2, 1), 0, 280.0, 0.0),
        (date(2024, 4, 1), 290, 290.0, 0.0),
        (date(2024, 5, 1), 290, 290.0, 0.0),
    ]


def test_commission_audit_flags_repeat_trials_and_unknown_users(spark, folder):
    assert sorted(billing.commission_audit(spark, folder).collect()) == [
        (1, date(2023, 12, 1), 1, 0, 0, 1, 100.0, 100.0),
        (1, date(2024, 1, 1), 2, 1, 1, 0, 200.0, 100.0),
    ]
