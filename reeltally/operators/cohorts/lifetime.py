"""The lifetime model behind predicted lifetime revenue (LTR).

Cohorts and payment months are each ranked oldest first. A cohort's lifetime is its retention summed
over the `horizon` payment months ranked immediately after its own rank. Offsets use ranks, not
calendar distance: the two agree only when neither sequence has a gap.

All functions operate on `retention_cells`, whose size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from reeltally.operators.cohorts.retention import retention_cells
from reeltally.plans.windows import unpartitioned_window


def cohort_lifetime(users: DataFrame, payments: DataFrame, horizon: int) -> DataFrame:
    """Return expected active months per sign-up for each cohort, or 0 if it has no payments."""
    lifetimes = _rank_cohort_lifetimes(retention_cells(users, payments), horizon)
    return lifetimes.select("cohort", "cohort_rank", "lifetime")


def ltr_by_cohort_count(cells: DataFrame, price: int, horizon: int) -> DataFrame:
    """Compute unrounded LTR over the oldest N cohorts for each N, weighting cohorts equally."""
    return _running_ltr(_rank_cohort_lifetimes(cells, horizon), price)


def ltr_sensitivity(
    users: DataFrame, payments: DataFrame, price: int, max_horizon: int = 12
) -> DataFrame:
    """Compute `ltr_by_cohort_count` for every horizon up to `max_horizon` in a single pass."""
    horizons = explode(sequence(lit(1), lit(max_horizon)))
    cells = retention_cells(users, payments).withColumn("horizon", horizons)
    return _running_ltr(
        _rank_cohort_lifetimes(cells, "horizon", "horizon"), price, "horizon"
    )


def ltr_point_in_time(
    users: DataFrame, payments: DataFrame, price: int, horizon: int
) -> DataFrame:
    """Compute LTR over all cohorts as of the end of each payment month.

    Later rows do not change a cell's count, only which cells exist and thus how months are ranked.
    The cells are therefore aggregated once, then masked and re-ranked for each month.
    """
    as_of_month = col("month")
    is_known = greatest("cohort", "payment_month") <= as_of_month
    known_cells = (
        retention_cells(users, payments)
        .withColumn("months", collect_set("payment_month").over(unpartitioned_window()))
        .withColumn("month", explode("months"))
        .withColumn("payment_month", when(is_known, col("payment_month")))
    )
    lifetime = when(col("cohort") <= as_of_month, col("lifetime"))
    return (
        _rank_cohort_lifetimes(known_cells, horizon, "month")
        .groupBy("month")
        .agg(
            count(lifetime).cast("int").alias("cohorts"),
            avg(lifetime).alias("mean_lifetime"),
        )
        .withColumn("ltr", col("mean_lifetime") * price)
    )


def _rank_cohort_lifetimes(
    cells: DataFrame, horizon: int | str, *scenario_cols: str
) -> DataFrame:
    """Compute the rank and lifetime of each cohort, partitioned by `scenario_cols`.

    Args:
        horizon: A number of months, or the name of a column that holds one.
    """
    scenario_window = Window.partitionBy(*scenario_cols)
    ranked = cells.withColumns(
        {
            "cohort_rank": dense_rank().over(scenario_window.orderBy("cohort")),
            "month_rank": dense_rank().over(
                scenario_window.orderBy(asc_nulls_last("payment_month"))
            ),
        }
    )
    active_months = f"""
        sum(active_users) FILTER (
            WHERE payment_month IS NOT NULL AND month_rank - cohort_rank BETWEEN 1 AND {horizon}
        )
    """
    return ranked.groupBy(*scenario_cols, "cohort", "cohort_rank", "cohort_size").agg(
        expr(f"coalesce({active_months}, 0) / cohort_size AS lifetime")
    )


def _running_ltr(lifetimes: DataFrame, price: int, *scenario_cols: str) -> DataFrame:
    running_mean = avg("lifetime").over(
        Window.partitionBy(*scenario_cols).orderBy("cohort_rank")
    )
    return lifetimes.select(
        *scenario_cols,
        col("cohort_rank").alias("cohorts"),
        running_mean.alias("mean_lifetime"),
    ).withColumn("ltr", col("mean_lifetime") * price)
