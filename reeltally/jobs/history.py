"""Payer history tables, bucketed by user.

Cohorts, first payment days and the new payer share all join the full payment history to sign-ups on
user. Both tables are shuffled once, at write time, so downstream readers can use a bucketed join.
A refresh rewrites only recent months.

Rows are pre-aggregated by user and day, which limits skew: an account adds at most one row per day
to its bucket. Rows with a null user or date are dropped.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    sort_array,
)

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import percent
from reeltally.functions.payments import is_charge, is_trial, payment_day
from reeltally.operators.cohorts.retention import active_cells_from_calendars
from reeltally.operators.report.headline import PayerSummaries
from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.pruning import paid_within
from reeltally.settings import DateRange
from reeltally.sinks.store import Store
from reeltally.sinks.user_tables import RefreshLog, UserTable

_DAYS_SCHEMA = (
    "user_id bigint, payment_day date, payment_rows bigint, trial_rows bigint, charge_rows bigint,"
    " payment_month date"
)
_ACCOUNTS_SCHEMA = "user_id bigint, cohorts array<date>, first_cohort date"

# Sentinel cohort for accounts with no sign-up date.
_NO_COHORT = date(1970, 1, 1)


class PayerHistory:
    """Manages the `history_days` and `history_accounts` tables in a store."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._days = UserTable(store, "history_days", _DAYS_SCHEMA)
        self._accounts = UserTable(store, "history_accounts", _ACCOUNTS_SCHEMA)
        self._refreshes = RefreshLog(store, "history_refreshes", "payer history")

    def refresh(
        self, users: DataFrame, payments: DataFrame, since: date = date.min
    ) -> None:
        """Write all sign-ups, and the payments dated in the month of `since` or later.

        The first refresh is a full load. After an interrupted refresh, the next one also
        reprocesses the months that the interrupted one had started.
        """
        with self._refreshes.running(since) as first_month:
            self._rewrite(users, payments, first_month)

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Read the daily payment counts and the accounts, ready to join on `user_id`."""
        self._refreshes.require_finished()
        return self._days.read(), self._accounts.read().hint("merge")

    def payer_days(self) -> DataFrame:
        """Return daily payment counts for each known user, with the user's first payment day.

        `cohort` comes from the user's first sign-up, and `days_since_previous` is null on the first
        day. No shuffle is needed, and a filter on `user_id` prunes the scan to a single bucket.
        """
        user_window = Window.partitionBy("user_id").orderBy("payment_day")
        daily_payments, accounts = self.read()
        return daily_payments.join(accounts, "user_id").select(
            "user_id",
            "payment_day",
            array_min("cohorts").alias("cohort"),
            F.min("payment_day").over(user_window).alias("first_payment_day"),
            datediff("payment_day", lag("payment_day").over(user_window)).alias(
                "days_since_previous"
            ),
            "payment_rows",
            "trial_rows",
            "charge_rows",
        )

    def summaries(self) -> PayerSummaries:
        """Summarize the history for the daily report. Only date-level aggregates are shuffled."""
        daily_payments, accounts = self.read()
        calendars = daily_payments.groupBy("user_id").agg(
            collect_set("payment_day").alias("payment_days")
        )
        calendars = calendars.join(accounts, "user_id")
        is_new_payer = col("day") == array_min("payment_days")
        new_payer_shares = (
            calendars.withColumn("day", explode("payment_days"))
            .groupBy("day")
            .agg(percent(count_if(is_new_payer), count("*")).alias("new_payer_share"))
        )
        return PayerSummaries(active_cells_from_calendars(calendars), new_payer_shares)

    def _rewrite(self, users: DataFrame, payments: DataFrame, since: date) -> None:
        daily_payments = (
            paid_within(payments, DateRange(since, date.max))
            .filter("user_id IS NOT NULL")
            .groupBy("user_id", payment_day().alias("payment_day"))
            .agg(
                count("*").alias("payment_rows"),
                count_if(is_trial()).alias("trial_rows"),
                count_if(is_charge()).alias("charge_rows"),
            )
            .withColumn("payment_month", month_of("payment_day"))
        )
        accounts = (
            users.filter("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(sort_array(collect_set(month_of("created_at"))).alias("cohorts"))
            .withColumn("first_cohort", coalesce(array_min("cohorts"), lit(_NO_COHORT)))
        )
        run_concurrently(
            self._store.spark,
            lambda: self._days.rebuild(daily_payments, since),
            lambda: self._accounts.rebuild(accounts),
        )
