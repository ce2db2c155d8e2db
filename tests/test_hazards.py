"""Hazard model coefficients match a reference fit on SQL-derived subscriber-month observations."""

import math

import numpy as np
import pytest

from reeltally import Tables
from reeltally.models import hazards
from reeltally.models.queries import churn_hazard_ratios
from reeltally.settings import PINNED_SETTINGS
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql_definition


def fit_reference_model(observations: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Fit the penalized Cox model using finite differences instead of analytic derivatives."""
    matrix = np.array(observations, float)
    tenures = matrix[:, 0]
    churn_mask = matrix[:, 1] > 0
    covariates = matrix[:, 2:]

    def objective(coefs: np.ndarray) -> float:
        risks = np.exp(covariates @ coefs)
        risk_set_sums = np.bincount(tenures.astype(int), risks)[tenures.astype(int)]
        return np.log(risks / risk_set_sums)[churn_mask].sum() - coefs @ coefs / 2

    def estimate_gradient(func, point: np.ndarray) -> np.ndarray:
        steps = 1e-4 * np.eye(len(point))
        return np.array([(func(point + h) - func(point - h)) / 2e-4 for h in steps])

    best_coefs = np.zeros(covariates.shape[1])
    for _ in range(40):
        neg_hessian = -estimate_gradient(
            lambda point: estimate_gradient(objective, point), best_coefs
        )
        step = np.linalg.solve(neg_hessian, estimate_gradient(objective, best_coefs))
        best_coefs = max(
            (best_coefs + step / 2**halvings for halvings in range(12)), key=objective
        )
    return best_coefs, np.sqrt(np.diag(np.linalg.inv(neg_hessian)))


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_hazard_ratios_and_std_errors_match_reference_fit(spark, request, data):
    folder = request.getfixturevalue(data)
    observations = run_sql_definition(folder, "subscriber_months")
    coefs, std_errors = fit_reference_model(observations)

    actual = churn_hazard_ratios(spark, folder).collect()

    churn_count = sum(observation[1] for observation in observations)
    assert [row[:3] for row in actual] == [
        (f, len(observations), churn_count) for f in hazards.VIEWING_FACTORS
    ]
    assert [row.hazard_ratio for row in actual] == pytest.approx(
        np.exp(coefs), rel=1e-5
    )
    assert [row.std_error for row in actual] == pytest.approx(std_errors, rel=1e-4)


def test_subscriber_months_match_hand_computed_rows(spark, tmp_path):
    # User 1 pays from June to August and again in October; user 2 pays in September and October.
    charges = [(1, "06"), (1, "07"), (1, "08"), (1, "10"), (2, "09"), (2, "10")]
    folder = write_tables(
        tmp_path,
        payments=[(None, user, f"2024-{month}-05", 0) for user, month in charges],
        titles=[(1, 60.0), (1, 30.0)],
        activity=[
            (1, 1, "2024-06-01 10:00", "2024-06-01 10:00"),
            (1, 1, "2024-07-01 10:00", "2024-07-01 10:30"),
            (1, 1, "2024-07-02 10:00", "2024-07-02 11:30"),
            *(
                (3, 1, f"2024-{month}-01 10:00", f"2024-{month}-01 11:00")
                for month in ("08", "09")
            ),
        ],
    )
    tables = Tables(spark, folder)

    result_df = hazards.subscriber_months(
        tables.payments, tables.activity, tables.titles, PINNED_SETTINGS.as_of
    )

    assert_same_rows(
        result_df.drop("month").collect(),
        [
            (1, 2, False, math.log(3), math.log(61), 0.75),
            (1, 3, True, 0.0, 0.0, 0.0),
            (2, 1, False, 0.0, 0.0, 0.0),
        ],
    )


def test_coefficients_stay_finite_with_perfect_separation_and_constant_covariate(spark):
    observations = [(1, i < 5, 10.0 * (i < 5), 3.0) for i in range(2000)]
    df = spark.createDataFrame(
        observations, "tenure int, churns boolean, decides double, same double"
    )

    fit = hazards.fit_hazards(df.coalesce(1).cache(), ["decides", "same"])

    assert fit.coefficients == pytest.approx(
        fit_reference_model(observations)[0], abs=1e-5
    )


def test_hazard_ratios_are_one_for_empty_input(spark, empty):
    expected = [(factor, 0, 0, 1.0, 1.0) for factor in hazards.VIEWING_FACTORS]
    assert_same_rows(churn_hazard_ratios(spark, empty).collect(), expected)
