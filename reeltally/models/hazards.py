"""Cox proportional hazards model of the association between viewing and churn.

Subscribers are compared only with others at the same tenure, so the baseline hazard needs no
parametric form. Churn events in the same tenure month are tied and share one risk set (Breslow).

The model is fitted with Newton's method. Each iteration needs only sums over each tenure's risk
set, so it runs as a single aggregation over the materialized cases, returning one row per tenure.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    sequence,
    struct,
    when,
)

from reeltally.functions.dates import month_number
from reeltally.functions.playbacks import has_positive_duration, playback_minutes
from reeltally.operators.subscribers.tenure import first_paid_run_by_user
from reeltally.operators.viewing.catalog import get_max_title_durations
from reeltally.plans.skew import join_lookup
from reeltally.plans.workspace import materialize

VIEWING_FACTORS = ("views", "session_minutes", "completion")

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class HazardFit:
    """The penalized partial log-likelihood and its derivatives, evaluated at `coefficients`."""

    coefficients: np.ndarray
    objective: float
    gradient: np.ndarray
    information: np.ndarray

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(np.linalg.inv(self.information)))


def churn_hazard_ratios(
    payments: DataFrame, activity: DataFrame, titles: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the churn hazard ratio for a one-unit increase in each of `VIEWING_FACTORS`.

    `std_error` is the standard error of the log hazard ratio. With no churn events, the ratio and
    the error are both 1.
    """
    cases = subscriber_months(payments, activity, titles, as_of)
    fit = fit_hazards(cases, VIEWING_FACTORS)
    rows = [
        struct(
            lit(factor).alias("factor"),
            count("*").alias("cases"),
            count_if("churns").alias("churned"),
            lit(float(ratio)).alias("hazard_ratio"),
            lit(float(std_error)).alias("std_error"),
        )
        for factor, ratio, std_error in zip(
            VIEWING_FACTORS, np.exp(fit.coefficients), fit.std_errors
        )
    ]
    return cases.agg(array(*rows).alias("rows")).select(inline("rows"))


def subscriber_months(
    payments: DataFrame, activity: DataFrame, titles: DataFrame, as_of: date
) -> DataFrame:
    """Return the training cases: the `paid_months` rows with a known churn outcome."""
    return paid_months(payments, activity, titles, as_of).filter("churns IS NOT NULL")


def paid_months(
    payments: DataFrame, activity: DataFrame, titles: DataFrame, as_of: date
) -> DataFrame:
    """Materialize `tenure`, `churns` and the factors for each month of a user's first paid run.

    Months with no playbacks from any user are excluded, and `churns` is null in the last completed
    month. The factors are log1p of the user's playback count, log1p of their mean playback minutes,
    and their mean completion rate, capped at 1 per playback. A playback counts only if both it and
    its title have a positive duration.
    """
    is_outcome_known = col("month") + 1 < month_number(lit(as_of))
    viewing = join_lookup(
        activity.filter(has_positive_duration() & isnotnull("user_id")),
        get_max_title_durations(titles),
        "title_id",
        "inner",
    ).select(
        "user_id",
        month_number("play_start").alias("month"),
        playback_minutes().alias("minutes"),
        least(playback_minutes() / col("duration"), lit(1.0)).alias("share"),
    )
    tenure_months = (
        first_paid_run_by_user(payments, as_of)
        .withColumn("tenure", explode(sequence(lit(1), "length")))
        .selectExpr(
            "user_id",
            "first + tenure - 1 AS month",
            "tenure",
            "tenure = length AS churns",
        )
        .withColumn("churns", when(is_outcome_known, col("churns")))
    )
    months = tenure_months.unionByName(viewing, allowMissingColumns=True).groupBy(
        "user_id", "month"
    )
    months = months.agg(
        F.max("tenure").alias("tenure"),
        bool_or("churns").alias("churns"),
        log1p(count("minutes")).alias("views"),
        log1p(coalesce(avg("minutes"), lit(0.0))).alias("session_minutes"),
        coalesce(avg("share"), lit(0.0)).alias("completion"),
    )
    months = materialize(months, "subscriber-months")
    months_with_views = months.filter("views > 0").agg(collect_set("month")).first()[0]
    return months.filter(isnotnull("tenure") & col("month").isin(months_with_views))


def fit_hazards(
    cases: DataFrame,
    factors: Sequence[str],
    penalty: float = 1.0,
    tolerance: float = 1e-7,
) -> HazardFit:
    """Fit a Cox model to materialized cases with non-null `tenure`, `churns` and factor columns.

    Args:
        penalty: L2 regularization strength. `penalty / 2` times the sum of squared coefficients is
            subtracted from the log-likelihood. This keeps the maximum unique and finite, even with
            a constant factor or perfect separation.
        tolerance: Stop when the next step would change no coefficient by more than this.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    fit = _evaluate_partial_likelihood(cases, factors, np.zeros(len(factors)), penalty)
    damping = 1.0
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(fit.information, fit.gradient)
        if np.abs(step).max() <= tolerance:
            return fit
        candidate = _evaluate_partial_likelihood(
            cases, factors, fit.coefficients + damping * step, penalty
        )
        # Near the maximum, floating-point error in the sums can exceed the improvement.
        if candidate.objective >= fit.objective - 1e-12 * abs(fit.objective):
            fit, damping = candidate, 1.0
        else:
            damping /= 2
    raise RuntimeError(
        f"the hazard model has not converged in {_MAX_ITERATIONS} passes"
    )


def relative_risk(factors: Sequence[str], coefficients: np.ndarray) -> Column:
    """Return each case's hazard relative to a baseline case whose factors are all 0."""
    values = (col(name).cast("double") for name in factors)
    return exp(sum(value * float(coef) for value, coef in zip(values, coefficients)))


def _evaluate_partial_likelihood(
    cases: DataFrame, factors: Sequence[str], coefficients: np.ndarray, penalty: float
) -> HazardFit:
    values = [col(name).cast("double") for name in factors]
    churns = col("churns")
    risk = col("relative_risk")
    risk_sets = (
        cases.withColumn("relative_risk", relative_risk(factors, coefficients))
        .groupBy("tenure")
        .agg(
            count_if(churns).alias("lapses"),
            array(*(F.sum(when(churns, value)) for value in values)).alias("lapsed"),
            F.sum(risk).alias("risk"),
            array(*(F.sum(risk * value) for value in values)).alias("firsts"),
            array(*(F.sum(risk * (a * b)) for a in values for b in values)).alias(
                "seconds"
            ),
        )
    )
    objective = -penalty * coefficients @ coefficients / 2
    gradient = -penalty * coefficients
    information = penalty * np.eye(len(factors))
    for sums in sorted(risk_sets.filter("lapses > 0").collect()):
        if not 0 < sums.risk < np.inf:
            return HazardFit(coefficients, -np.inf, gradient, information)
        mean = np.array(sums.firsts) / sums.risk
        covariance = np.reshape(sums.seconds, information.shape) / sums.risk - np.outer(
            mean, mean
        )
        objective += coefficients @ sums.lapsed - sums.lapses * np.log(sums.risk)
        gradient += sums.lapsed - sums.lapses * mean
        information += sums.lapses * covariance
    return HazardFit(coefficients, objective, gradient, information)
