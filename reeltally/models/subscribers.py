"""Subscriber forecast and retention models.

Spark aggregates users into a table of counts whose size is bounded by the date range. Each
model's few parameters are then estimated from those counts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    product,
    sequence,
    struct,
    when,
)

from reeltally.functions.dates import month_number
from reeltally.functions.payments import payment_day
from reeltally.operators.subscribers.tenure import (
    first_paid_run_histogram,
    subscribed_months_by_user,
)
from reeltally.plans.windows import unpartitioned_window, preceding_rows_window
from reeltally.settings import Settings

STATES = ("trial", "paid", "idle")

# Terminal state after the last complete month. Transitions into it give the user count per state.
_END_STATE = "end"

_SHAPE_BOUNDS = (0.01, 100.0)
_GRID_POINTS = 81
_GRID_REFINEMENTS = 16


def subscriber_forecast(
    payments: DataFrame, settings: Settings, horizon_months: int = 12
) -> DataFrame:
    """Forecast the current user base with a monthly Markov chain of trial, paid and idle states.

    Transition probabilities are pooled over all users and complete months, and no new users are
    added. A state with no observed transitions is treated as absorbing.
    """
    transition_counts = _count_monthly_transitions(payments, settings).agg(
        *(
            expr(
                f"coalesce(sum(moves) FILTER (WHERE a = '{a}' AND b = '{b}'), 0) AS {a}_{b}"
            )
            for a in STATES
            for b in (*STATES, _END_STATE)
        )
    )

    def transition_prob(a: str, b: str) -> Column:
        total_expr = " + ".join(f"{a}_{state}" for state in STATES)
        return expr(f"coalesce(try_divide({a}_{b}, {total_expr}), {int(a == b)})")

    def advance_month(counts: Column, _: Column) -> Column:
        return struct(
            *(
                sum(counts[a] * transition_prob(a, b) for a in STATES).alias(b)
                for b in STATES
            )
        )

    initial = struct(
        *(col(f"{state}_{_END_STATE}").cast("double").alias(state) for state in STATES)
    )
    return (
        transition_counts.withColumn(
            "ahead", explode(sequence(lit(1), lit(horizon_months)))
        )
        .withColumn(
            "users", aggregate(sequence(lit(1), "ahead"), initial, advance_month)
        )
        .select(
            add_months(lit(settings.month(1).first), "ahead").alias("month"),
            *(col("users")[state].alias(f"{state}_users") for state in STATES),
        )
        .withColumn("cash_in", col("paid_users") * settings.price)
    )


def _count_monthly_transitions(payments: DataFrame, settings: Settings) -> DataFrame:
    """Count transitions (`moves`) from state `a` to state `b` without exploding idle months."""
    current_month = lit(settings.month().first)
    next_active = get("months", col("position") + 1)

    def get_state(month: Column) -> Column:
        active_state = when(array_contains("paid_months", month), "paid").otherwise(
            "trial"
        )
        return when(month.isNull(), _END_STATE).otherwise(active_state)

    transitions = (
        subscribed_months_by_user(payments.filter(payment_day() < current_month))
        .select("*", posexplode("months").alias("position", "month"))
        .select(
            get_state(col("month")).alias("here"),
            get_state(next_active).alias("next"),
            (
                coalesce(next_active, month_number(current_month)) - col("month") - 1
            ).alias("idle"),
        )
    )
    return transitions.selectExpr("""stack(4,
            here, next, int(idle = 0),
            here, 'idle', int(idle > 0),
            'idle', 'idle', greatest(idle - 1, 0),
            'idle', next, int(idle > 0)
        ) AS (a, b, moves)""")


def retention_curve(
    payments: DataFrame, settings: Settings, max_tenure: int = 24
) -> DataFrame:
    """Fit a shifted beta-geometric curve (Fader and Hardie, 2007) to first paid runs.

    Each payer is assumed to have a constant churn probability drawn from Beta(alpha, beta). The
    curve extrapolates survival and revenue per payer beyond the observed months. The result is
    empty if there are no payers.
    """
    runs = np.array(
        first_paid_run_histogram(payments, settings.as_of).collect(), dtype=np.int64
    ).reshape(-1, 3)
    num_payers = int(runs[:, 1:].sum())
    alpha, beta, log_likelihood = fit_beta_geometric(*runs.T)
    tenure = col("tenure")
    tenure_window = unpartitioned_window().orderBy(tenure)
    survival = product((beta + tenure - 1) / (alpha + beta + tenure - 1)).over(
        tenure_window
    )
    paid_months = 1 + coalesce(
        F.sum("survival").over(preceding_rows_window(tenure_window)), lit(0)
    )
    return (
        payments.sparkSession.range(0, max_tenure if num_payers else 0, numPartitions=1)
        .select(
            (col("id") + 1).cast("int").alias("tenure"),
            lit(num_payers).cast("bigint").alias("payers"),
            lit(alpha).alias("alpha"),
            lit(beta).alias("beta"),
            lit(log_likelihood).alias("log_likelihood"),
        )
        .withColumn("survival", survival)
        .withColumn("revenue_per_payer", paid_months * settings.price)
    )


def fit_beta_geometric(
    lengths: np.ndarray, churned: np.ndarray, censored: np.ndarray
) -> tuple[float, float, float]:
    """Return the maximum-likelihood alpha and beta for a run histogram, and the log-likelihood.

    Uses a log-scale grid search, repeatedly halving the range around the best point. It needs no
    initial guess and handles both boundary and interior optima.
    """
    log_min, log_max = np.log(_SHAPE_BOUNDS)
    centre = np.full(2, (log_min + log_max) / 2)
    radius = (log_max - log_min) / 2
    renewals = np.arange(lengths.max(initial=1))
    for _ in range(_GRID_REFINEMENTS):
        axes = np.exp(np.linspace(centre - radius, centre + radius, _GRID_POINTS))
        alpha, beta = (
            grid.reshape(-1, 1) for grid in np.meshgrid(*axes.clip(*_SHAPE_BOUNDS).T)
        )
        log_churn = np.log(alpha / (alpha + beta + renewals))
        log_retention = np.log((beta + renewals) / (alpha + beta + renewals))
        log_survival = (np.cumsum(log_retention, axis=1) - log_retention)[
            :, lengths - 1
        ]
        log_likelihood = (
            log_survival @ (churned + censored) + log_churn[:, lengths - 1] @ churned
        )
        best_idx = log_likelihood.argmax()
        centre = np.log([alpha[best_idx, 0], beta[best_idx, 0]])
        radius = radius / 2
    return (
        float(alpha[best_idx, 0]),
        float(beta[best_idx, 0]),
        float(log_likelihood[best_idx]),
    )
