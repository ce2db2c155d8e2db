"""Score churn risk with the hazard model and test its proportional hazards assumption."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    log2,
    struct,
    when,
)

from reeltally.models.hazards import (
    VIEWING_FACTORS,
    fit_hazards,
    paid_months,
    relative_risk,
    subscriber_months,
)
from reeltally.settings import Settings


def subscriber_lapse_risk(
    payments: DataFrame, activity: DataFrame, titles: DataFrame, settings: Settings
) -> DataFrame:
    """Score churn risk for subscribers whose first paid run reaches the last completed month.

    `lapse_risk` is the probability of no charge in the run date's month, given their `tenure` and
    their viewing in the last completed month. `usual_risk` is the historical churn rate at that
    tenure, regardless of viewing. An unseen tenure falls back to the nearest observed one, with
    ties going to the shorter. Both risks are null if there are no earlier months. If the last month
    has no playbacks at all, viewing is unknown and the result is empty.
    """
    months = paid_months(payments, activity, titles, settings.as_of)
    cases = months.filter("churns IS NOT NULL")
    risk = relative_risk(
        VIEWING_FACTORS, fit_hazards(cases, VIEWING_FACTORS).coefficients
    )
    tenure_rates = _baseline_at_nearest_tenure(cases, risk)
    hazard = tenure_rates["baseline"] * risk
    probability = when(hazard > 1, 1.0).otherwise(hazard)
    return months.filter("churns IS NULL").select(
        "user_id",
        "tenure",
        tenure_rates["usual"].alias("usual_risk"),
        probability.alias("lapse_risk"),
        (probability * settings.price).alias("revenue_at_risk"),
    )


def churn_hazard_drift(
    payments: DataFrame, activity: DataFrame, titles: DataFrame, as_of: date
) -> DataFrame:
    """Compute `hazard_drift` for the viewing factors."""
    return hazard_drift(
        subscriber_months(payments, activity, titles, as_of), VIEWING_FACTORS
    )


def hazard_drift(cases: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Test the proportional hazards assumption that each hazard ratio is constant over tenure.

    Each factor gets an interaction term with log2(tenure). The fit gives its `first_month_ratio`
    and its `drift`, the multiplier applied to that ratio each time tenure doubles. `std_error` is
    the standard error of log(drift), and a small `p_value` is evidence against a constant ratio.
    """
    interactions = {f"{name}_by_tenure": col(name) * log2("tenure") for name in factors}
    fit = fit_hazards(cases.withColumns(interactions), [*factors, *interactions])
    main_effects, slopes = np.split(fit.coefficients, 2)

    def build_row(
        factor: str, main_effect: float, slope: float, std_error: float
    ) -> Column:
        fields = {
            "factor": factor,
            "first_month_ratio": math.exp(main_effect),
            "drift": math.exp(slope),
            "std_error": float(std_error),
            "p_value": math.erfc(abs(slope) / std_error / math.sqrt(2)),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    rows = map(build_row, factors, main_effects, slopes, fit.std_errors[len(factors) :])
    return cases.sparkSession.tvf.inline(array(*rows))


def _baseline_at_nearest_tenure(cases: DataFrame, risk: Column) -> Column:
    """Look up the churn rate (`usual`) and Breslow `baseline` hazard nearest to a row's `tenure`.

    The baseline scales each tenure's risks to sum to its churn count. One row per tenure month is
    collected to the driver.
    """
    churn_count = count_if("churns")
    tenure_rates = (
        cases.groupBy("tenure")
        .agg(churn_count / count("*"), churn_count / F.sum(risk))
        .collect()
    )
    candidates = (
        struct(F.abs(col("tenure") - row[0]), *map(lit, row)) for row in tenure_rates
    )
    fields = "distance: int, tenure: int, usual: double, baseline: double"
    return array_min(array(*candidates).cast(f"array<struct<{fields}>>"))
