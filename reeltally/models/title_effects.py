"""Completion rate by title, adjusted for user effects.

A playback's completion is modelled as the global mean plus a user effect plus a title effect,
with a ridge penalty on all effects. Given the title effects, the optimal user effects have a closed
form. Substituting it gives a positive definite linear system in the title effects alone, which is
solved by preconditioned conjugate gradients. Each iteration is one pass over the distinct
user-title pairs; vectors stay in DataFrames, and only dot products are collected to the driver.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, least, lit

from reeltally.functions.playbacks import has_positive_duration, playback_minutes
from reeltally.operators.viewing.catalog import get_max_title_durations
from reeltally.plans.skew import join_lookup
from reeltally.plans.workspace import materialize

_MAX_ITERATIONS = 200

# Absolute tolerance for estimates near zero, where a relative tolerance is not meaningful.
_ERROR_FLOOR = 1e-9


def adjusted_title_completion(
    activity: DataFrame,
    titles: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return `views`, unadjusted `avg_completion` and `adjusted_completion` per played title.

    Completion is capped at 1 and measured against the title's longest positive duration. Only
    playbacks with a user id and a positive duration are included.

    Args:
        penalty: The ridge penalty on each effect, as an equivalent number of playbacks.
        tolerance: A guaranteed bound on the relative error of every adjusted value.
    """
    pairs = _aggregate_user_title_pairs(activity, titles).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        solution = _solve_title_effects(pairs, penalty, tolerance)
    finally:
        pairs.unpersist()
    return solution.selectExpr(
        "title_id", "views", "avg_completion", "estimate AS adjusted_completion"
    )


def _aggregate_user_title_pairs(activity: DataFrame, titles: DataFrame) -> DataFrame:
    """Count `views` and sum `completion` per user and title, partitioned and sorted by user."""
    playbacks = activity.filter(has_positive_duration() & isnotnull("user_id"))
    completion = least(playback_minutes() / col("duration"), lit(1.0))
    return (
        join_lookup(playbacks, get_max_title_durations(titles), "title_id", "inner")
        .groupBy("user_id", "title_id")
        .agg(count("*").alias("views"), F.sum(completion).alias("completion"))
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )


def _solve_title_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Iterate until the error bound on each title's `estimate` is within the tolerance.

    The system matrix is diagonally dominant by `margin` in every row, so the error of any estimate
    is bounded by `max(abs(residual) / margin)`.
    """
    state = materialize(_initial_state(pairs, penalty), "title-effects")
    for _ in range(_MAX_ITERATIONS):
        error_bound, min_abs_estimate, rho = state.selectExpr(
            "max(abs(residual) / margin)",
            "min(abs(estimate))",
            "sum(residual * residual / scale)",
        ).first()
        if error_bound is None or error_bound <= max(
            tolerance * min_abs_estimate, _ERROR_FLOOR
        ):
            return state
        state = _conjugate_gradient_step(pairs, state, rho, penalty)
    raise ArithmeticError(
        f"the title effects did not settle within {_MAX_ITERATIONS} steps"
    )


def _initial_state(pairs: DataFrame, penalty: float) -> DataFrame:
    """Initialize each title's estimate to the global mean and compute its residual."""
    global_mean = lit(pairs.selectExpr("sum(completion) / sum(views)").first()[0]).cast(
        "double"
    )
    views = col("views")
    return (
        pairs.select(
            "title_id",
            "views",
            "completion",
            _subtract_user_effect(
                col("completion") - global_mean * views, penalty
            ).alias("residual"),
            _subtract_user_effect(views, penalty).alias("margin"),
            (views - views * _weight_in_user(penalty)).alias("scale"),
        )
        .groupBy("title_id")
        .agg(
            F.sum("views").alias("views"),
            (F.sum("completion") / F.sum("views")).alias("avg_completion"),
            (F.sum("margin") + penalty).alias("margin"),
            (F.sum("scale") + penalty).alias("scale"),
            F.sum("residual").alias("residual"),
        )
        .withColumns({"estimate": global_mean, "momentum": lit(0.0)})
    )


def _conjugate_gradient_step(
    pairs: DataFrame, state: DataFrame, rho: float, penalty: float
) -> DataFrame:
    """Run one conjugate gradient iteration.

    `rho` is the dot product of the residual and the preconditioned residual. `momentum` is the
    previous search direction divided by the previous `rho`.
    """
    direction = col("direction")
    state = state.withColumn(
        "direction", expr("residual / scale") + col("momentum") * rho
    )
    matvec = (
        join_lookup(pairs, state.select("title_id", "direction"), "title_id", "inner")
        .select(
            "title_id",
            _subtract_user_effect(col("views") * direction, penalty).alias("pull"),
        )
        .groupBy("title_id")
        .agg(F.sum("pull").alias("pull"))
    )
    state_with_matvec = materialize(state.join(matvec, "title_id"), "title-effects")
    regularized_matvec = col("pull") + direction * penalty
    step_size = (
        rho / state_with_matvec.agg(F.sum(direction * regularized_matvec)).first()[0]
    )
    return state_with_matvec.withColumns(
        {
            "estimate": col("estimate") + direction * step_size,
            "residual": col("residual") - regularized_matvec * step_size,
            "momentum": direction / rho,
        }
    ).drop("direction", "pull")


def _subtract_user_effect(value: Column, penalty: float) -> Column:
    """Subtract the regularized user effect from a user-title pair's value."""
    return value - _weight_in_user(penalty) * F.sum(value).over(
        Window.partitionBy("user_id")
    )


def _weight_in_user(penalty: float) -> Column:
    """Return a pair's regularized share of its user's views.

    Each window partition has at most one row per catalog title, regardless of playback count.
    """
    return col("views") / (F.sum("views").over(Window.partitionBy("user_id")) + penalty)
