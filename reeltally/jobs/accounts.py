"""Monthly billing and viewing activity per account, built from tables bucketed by user.

Playbacks are the largest table, and every query that joins viewing to billing shuffles them by
user. This job pre-aggregates them by user and day, with the same bucketing as the payer history.
All three tables can then use bucketed joins, and an account lookup reads one bucket per table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from reeltally.functions.dates import month_number, month_of
from reeltally.functions.numbers import sum_columns
from reeltally.functions.playbacks import (
    has_positive_duration,
    playback_minutes,
    watching_day,
)
from reeltally.jobs.history import PayerHistory
from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.pruning import filter_played_within
from reeltally.settings import DateRange
from reeltally.sinks.store import Store
from reeltally.sinks.user_tables import RefreshLog, UserTable

_VIEWING_SCHEMA = "user_id bigint, watching_day date, views bigint, minutes double, watching_month date"
_PAYMENT_TOTALS = ("trial_rows", "charge_rows")
_VIEWING_TOTALS = ("viewing_days", "views", "minutes")

_STATUS_SQL = """
    CASE
        WHEN paid[month].charge_rows > 0 THEN if(watched[month] IS NULL, 'idle', 'paying')
        WHEN paid[month] IS NOT NULL THEN 'trial'
        WHEN paid[month_before] IS NOT NULL THEN 'ending'
        ELSE 'unpaid'
    END AS status
"""
_WAS_IDLE_SQL = """
    paid[month_before].charge_rows > 0 AND watched[month_before] IS NULL AS was_idle
"""


class AccountHistory:
    """Manages a store's payer history and its `history_viewing` table."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._payers = PayerHistory(store)
        self._viewing = UserTable(store, "history_viewing", _VIEWING_SCHEMA)
        self._refreshes = RefreshLog(store, "viewing_refreshes", "viewing history")

    def refresh(
        self,
        users: DataFrame,
        payments: DataFrame,
        activity: DataFrame,
        since: date = date.min,
    ) -> None:
        """Refresh the payer and viewing histories from the month of `since`, using the same rules.

        Playbacks with a null user or start time are dropped, and duplicates are counted. A playback
        without a positive duration counts as a zero-minute view.
        """
        run_concurrently(
            self._store.spark,
            lambda: self._payers.refresh(users, payments, since),
            lambda: self._refresh_viewing(activity, since),
        )

    def months(self) -> DataFrame:
        """Return totals per known user and calendar month with a trial, charge or playback.

        `status` is 'paying' for a month with a charge and a playback, 'idle' for a charge without
        playbacks, and 'trial' for a trial without a charge. A month with only playbacks is 'ending'
        if a trial or charge from the previous month carries over into it, and 'unpaid' otherwise.
        `idle_months` counts consecutive idle months up to and including this one. The query needs
        no shuffle, and a filter on `user_id` prunes each table to one bucket.
        """
        self._refreshes.require_finished()
        daily_payments, accounts = self._payers.read()
        monthly_payments = _aggregate_monthly_totals(
            daily_payments.filter("trial_rows + charge_rows > 0"),
            "paid",
            *sum_columns(*_PAYMENT_TOTALS),
        )
        viewing_days = count("*").alias("viewing_days")
        monthly_viewing = _aggregate_monthly_totals(
            self._viewing.read(),
            "watched",
            viewing_days,
            *sum_columns("views", "minutes"),
        )
        month_keys = (coalesce(map_keys(name), array()) for name in ("paid", "watched"))
        account_months = (
            accounts.join(monthly_payments, "user_id", "left")
            .join(monthly_viewing, "user_id", "left")
            .withColumn("month", explode(array_union(*month_keys)))
            .withColumn("month_before", add_months("month", -1))
            .selectExpr(
                "user_id",
                "month",
                "array_min(cohorts) AS cohort",
                *(
                    f"coalesce(paid[month].{name}, 0) AS {name}"
                    for name in _PAYMENT_TOTALS
                ),
                *(
                    f"coalesce(watched[month].{name}, 0) AS {name}"
                    for name in _VIEWING_TOTALS
                ),
                _STATUS_SQL,
                _WAS_IDLE_SQL,
            )
        )
        is_idle = col("status") == "idle"
        month_index = month_number("month")
        idle_streak_start = when(is_idle & expr("was_idle IS NOT TRUE"), month_index)
        idle_since = F.max(idle_streak_start).over(
            Window.partitionBy("user_id").orderBy("month")
        )
        idle_months = when(is_idle, month_index - idle_since + 1).otherwise(0)
        return account_months.withColumn("idle_months", idle_months).drop("was_idle")

    def _refresh_viewing(self, activity: DataFrame, since: date) -> None:
        with self._refreshes.running(since) as first_month:
            minutes = when(has_positive_duration(), playback_minutes()).otherwise(0.0)
            daily_viewing = (
                filter_played_within(activity, DateRange(first_month, date.max))
                .filter("user_id IS NOT NULL")
                .groupBy("user_id", watching_day().alias("watching_day"))
                .agg(count("*").alias("views"), F.sum(minutes).alias("minutes"))
                .withColumn("watching_month", month_of("watching_day"))
            )
            self._viewing.rebuild(daily_viewing, first_month)


def _aggregate_monthly_totals(
    daily_totals: DataFrame, output_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate a daily user table into one map per user, from month to that month's totals.

    A bucketed join avoids a shuffle only when the join key exactly matches the bucket key, so the
    month must not be part of the join key.
    """
    monthly_totals = daily_totals.groupBy(
        "user_id", col(daily_totals.columns[-1]).alias("month")
    ).agg(*agg_exprs)
    entry = struct("month", struct(*monthly_totals.columns[2:]))
    by_user = monthly_totals.groupBy("user_id").agg(
        map_from_entries(collect_list(entry)).alias(output_col)
    )
    return by_user.hint("merge")
