"""Subscription coverage periods derived from payments.

A trial or charge covers the period from its payment day (inclusive) to the same day of the next
month (exclusive). The end date is clamped to that month's last day if the month is shorter.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import (
    cash_in,
    is_charge,
    is_trial,
    payment_count,
    payment_day,
)
from reeltally.functions.playbacks import watching_day


def subscriber_base(payments: DataFrame, as_of: date) -> DataFrame:
    """Count paid and trial-only subscribers on each day before `as_of`.

    Each period is truncated at the start of the user's next one, so a user's periods never overlap
    and can be pre-aggregated by start and end date before being exploded into days.
    """

    def get_period_end(*partition_cols: str) -> Column:
        next_start = lead("day").over(
            Window.partitionBy("user_id", *partition_cols).orderBy("day")
        )
        return least(next_start, _coverage_end(col("day")))

    periods = (
        payments.filter((is_trial() | is_charge()) & isnotnull("user_id"))
        .filter(payment_day() < as_of)
        .groupBy("user_id", payment_day())
        .agg(bool_or(is_charge()).alias("paid"))
        .withColumn("ends", get_period_end())
        .withColumn("paid_ends", when(col("paid"), get_period_end("paid")))
        .groupBy("day", "ends", "paid_ends")
        .count()
    )
    return (
        periods.withColumn("day", explode(sequence("day", _coverage_end(col("day")))))
        .filter(col("day") < as_of)
        .groupBy("day")
        .agg(
            expr("sum(if(day < ends, count, 0)) AS subscribers"),
            expr("sum(if(day < paid_ends, count, 0)) AS paid_subscribers"),
        )
        .filter("subscribers > 0")
        .withColumn("trial_subscribers", expr("subscribers - paid_subscribers"))
    )


def recognized_revenue(payments: DataFrame, price: int) -> DataFrame:
    """Compute monthly recognized revenue, prorating each charge over the days it covers.

    `deferred` is the part of the month's `cash_in` that covers days in the next month, when it is
    `recognized`.
    """
    daily_charges = (
        payments.filter(is_charge())
        .dropna(subset=["user_payment_id", "payment_date"])
        .groupBy(payment_day())
        .agg(payment_count())
    )
    period_end = _coverage_end(col("day"))
    next_month = add_months(month_of("day"), 1)
    deferred = (
        cash_in(price) * datediff(period_end, next_month) / datediff(period_end, "day")
    )
    return (
        daily_charges.select(
            month_of("day").alias("billed_in"), cash_in(price), deferred.alias("later")
        )
        .selectExpr("""stack(2,
                billed_in, cash_in, cash_in - later, later,
                add_months(billed_in, 1), 0L, later, 0D
            ) AS (month, cash_in, recognized, deferred)""")
        .groupBy("month")
        .agg(*sum_columns("cash_in", "recognized", "deferred"))
        .filter("recognized > 0")
    )


def unpaid_viewing(payments: DataFrame, activity: DataFrame) -> DataFrame:
    """Count daily playbacks by users with no active trial or paid period on that day.

    To avoid a range join, playbacks and periods are unioned into a timeline with one row per user
    and day, and the coverage end date is forward-filled with a running maximum.
    """
    coverage = payments.filter(is_trial() | is_charge()).select(
        "user_id", payment_day(), _coverage_end(payment_day()).alias("cover_ends")
    )
    playbacks = activity.select("user_id", watching_day(), lit(1).alias("views"))
    timeline = (
        playbacks.unionByName(coverage, allowMissingColumns=True)
        .filter("user_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(*sum_columns("views"), F.max("cover_ends").alias("cover_ends"))
    )
    latest_coverage_end = F.max("cover_ends").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    unpaid_views = when(col("day") < latest_coverage_end, 0).otherwise(col("views"))
    return (
        timeline.withColumn("unpaid_views", unpaid_views)
        .filter("views > 0")
        .groupBy("day")
        .agg(
            *sum_columns("views", "unpaid_views"),
            count_if(col("unpaid_views") > 0).alias("unpaid_viewers"),
        )
        .withColumn("unpaid_share", col("unpaid_views") / col("views"))
    )


def _coverage_end(day: Column) -> Column:
    return add_months(day, 1)
