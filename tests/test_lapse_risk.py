"""Test lapse risk on hand-computed cases and a holdout month, and hazard drift detection."""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from reeltally.models.hazards import VIEWING_FACTORS
from reeltally.models.lapse_risk import hazard_drift
from reeltally.models.queries import churn_hazard_drift, subscriber_lapse_risk
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql_definition, run_sql
from tests.test_hazards import fit_reference_model


def test_risks_match_hand_computed_values_without_subscriber_activity(spark, tmp_path):
    # One of four first-month subscribers lapses, as does one of two second-month subscribers.
    paid_months = {
        1: [8, 9, 10],
        2: [8, 9],
        3: [8, 10],
        4: [9, 10],
        5: [10, 10],
        6: [11],
    }
    folder = write_tables(
        tmp_path,
        payments=[
            (None, user, f"2024-{n:02}-05", 0)
            for user, months in paid_months.items()
            for n in months
        ],
        titles=[(1, 60.0)],
        activity=[
            (9, 1, f"2024-{n:02}-01 10:00", f"2024-{n:02}-01 11:00") for n in (8, 9, 10)
        ],
    )

    assert_same_rows(
        subscriber_lapse_risk(
            spark, folder, replace(PINNED_SETTINGS, price=100)
        ).collect(),
        [(1, 3, 0.5, 0.5, 50.0), (4, 2, 0.5, 0.5, 50.0), (5, 1, 0.25, 0.25, 25.0)],
    )
    first_month_df = subscriber_lapse_risk(
        spark, folder, replace(PINNED_SETTINGS, as_of=date(2024, 9, 10))
    )
    assert_same_rows(
        first_month_df.collect(), [(user, 1, None, None, None) for user in (1, 2, 3)]
    )


def test_risks_are_calibrated_and_beat_tenure_baseline_on_holdout_month(
    spark, large_sample
):
    charges_sql = "SELECT user_id FROM payments WHERE is_trial = 0"
    october_payers = run_sql(
        large_sample, f"{charges_sql} AND strftime(payment_date, '%Y-%m') = '2024-10'"
    )

    risks = subscriber_lapse_risk(
        spark, large_sample, replace(PINNED_SETTINGS, as_of=date(2024, 10, 1))
    )

    risks = risks.toPandas()
    lapsed = ~risks.user_id.isin({user for (user,) in october_payers})
    assert risks.lapse_risk.sum() == pytest.approx(lapsed.sum(), rel=0.15)
    assert ((risks.lapse_risk - lapsed) ** 2).sum() < (
        (risks.usual_risk - lapsed) ** 2
    ).sum()


def test_drift_matches_reference_model(spark, sample):
    observations = run_sql_definition(sample, "subscriber_months")
    coefs, std_errors = fit_reference_model(
        [(*row, *np.log2(row[0]) * np.array(row[2:])) for row in observations]
    )

    actual = churn_hazard_drift(spark, sample).collect()

    assert [row.first_month_ratio for row in actual] == pytest.approx(
        np.exp(coefs[:3]), rel=1e-4
    )
    assert [row.drift for row in actual] == pytest.approx(np.exp(coefs[3:]), rel=1e-4)
    assert [row.std_error for row in actual] == pytest.approx(std_errors[3:], rel=1e-3)


def test_drift_distinguishes_decaying_from_constant_effect(spark):
    # Synthetic data: one hazard ratio falls by a factor of exp(0.3) each time tenure doubles.
    rng = np.random.default_rng(0)
    tenure, (fading, lasting) = rng.integers(1, 9, 40_000), rng.uniform(
        -1, 1, (2, 40_000)
    )
    risk = 0.08 * np.exp(fading * (1 - 0.3 * np.log2(tenure)) + 0.5 * lasting)
    observations = dict(
        tenure=tenure, churns=rng.random(40_000) < risk, fading=fading, lasting=lasting
    )
    observations_df = spark.createDataFrame(pa.table(observations)).cache()

    fading_row, lasting_row = hazard_drift(
        observations_df, ["fading", "lasting"]
    ).collect()

    assert np.log(fading_row.drift) == pytest.approx(-0.3, abs=3 * fading_row.std_error)
    assert fading_row.p_value < 1e-6 and lasting_row.p_value > 0.01


def test_empty_input_yields_no_risks_and_no_drift(spark, empty):
    assert subscriber_lapse_risk(spark, empty).collect() == []
    expected = [(factor, 1.0, 1.0, 1.0, 1.0) for factor in VIEWING_FACTORS]
    assert_same_rows(churn_hazard_drift(spark, empty).collect(), expected)
