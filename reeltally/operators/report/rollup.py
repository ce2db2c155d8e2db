"""Weekly, monthly and quarterly rollups of the billing and viewing KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, isnotnull

from reeltally.functions.dates import month_of, week_start
from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import cash_in, payment_count, trial_count
from reeltally.functions.playbacks import (
    PLAYBACK_TOTALS,
    avg_session_time,
    playback_totals,
)
from reeltally.plans.windows import is_first_row_for_user, estimate_window_partitions

GRAINS = ("week", "month", "quarter")


def kpi_rollup(payments: DataFrame, activity: DataFrame, price: int) -> DataFrame:
    """Return one row per grain and period with dated rows, counting each user once per period."""
    billing = _aggregate_by_period(
        payments, "payment_date", [trial_count(), payment_count()], "paying_users"
    )
    viewing = _aggregate_by_period(activity, "play_start", playback_totals(), "viewers")
    return (
        billing.unionByName(viewing, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            *sum_columns(
                "trial_count",
                "payment_count",
                "paying_users",
                "viewers",
                *PLAYBACK_TOTALS,
            )
        )
        .select(
            "grain",
            "period_start",
            "trial_count",
            "payment_count",
            cash_in(price),
            "paying_users",
            "views",
            "viewers",
            avg_session_time(),
        )
    )


def _aggregate_by_period(
    df: DataFrame, timestamp_col: str, agg_exprs: list[Column], user_count_col: str
) -> DataFrame:
    """Compute totals and a distinct user count (`user_count_col`) at every grain in one scan.

    Rows are pre-aggregated by user and time bucket (`piece`). Buckets are weeks split at month
    boundaries, so each falls within a single period of every grain. Flagging a user's first bucket
    in each period makes the distinct counts additive across buckets, like the other totals.
    """
    bucket_start = greatest(week_start(timestamp_col), month_of(timestamp_col)).alias(
        "piece"
    )
    user_buckets = (
        df.filter(isnotnull(timestamp_col))
        .groupBy("user_id", bucket_start)
        .agg(*agg_exprs)
    )
    measures = user_buckets.drop("user_id", "piece").columns
    period_starts = {grain: f"trunc(piece, '{grain}')" for grain in GRAINS}
    first_bucket_flags = {
        grain: is_first_row_for_user([period_starts[grain]], ["piece"]).cast("int")
        for grain in GRAINS
    }
    stack_args = ", ".join(
        f"'{grain}', {period_starts[grain]}, {grain}" for grain in GRAINS
    )
    return (
        user_buckets.repartition(estimate_window_partitions(df), "user_id")
        .withColumns(first_bucket_flags)
        .groupBy("piece")
        .agg(*sum_columns(*measures, *first_bucket_flags))
        .selectExpr(
            *measures,
            f"stack({len(GRAINS)}, {stack_args}) AS (grain, period_start, {user_count_col})",
        )
        .groupBy("grain", "period_start")
        .agg(*sum_columns(*measures, user_count_col))
    )
