"""Streaming jobs that consume the payments table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnotnull, when

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import percent, sum_columns
from reeltally.functions.payments import cash_in, is_charge, is_trial, payment_day
from reeltally.operators.billing.commissions import partner_days, aggregate_daily_costs
from reeltally.operators.cohorts.retention import cohort_sizes, user_cohorts
from reeltally.plans.skew import prefilter_by_keys
from reeltally.sinks.batches import (
    Journal,
    add_to_totals,
    publish_summary,
    get_affected_partitions,
    find_new_user_days,
    user_bucket,
)
from reeltally.streaming.job import StreamJob


class DailyBilling(StreamJob):
    """Aggregates trials, charges, revenue and acquisition cost per day.

    The streaming state holds one row per day and partner. Commissions are applied to that state
    rather than to the input stream, so they cannot affect the counts.
    """

    follows = "payments"
    table = "daily_billing"
    schema = (
        "day date, trial_count bigint, payment_count bigint, cash_in bigint, cac double"
    )
    output_mode = "complete"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return partner_days(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = aggregate_daily_costs(batch_df, self.tables.commissions).select(
            "day", "trial_count", "payment_count", cash_in(self.settings.price), "cac"
        )
        publish_summary(self.store, self.table, daily_df, "day")


class TrialConversion(StreamJob):
    """Matches trials to the same user's charges exactly one calendar month later.

    Trials are partitioned by the due date of their charge and charges by their payment date, so
    matching rows share a partition regardless of arrival order. Both sides are counted per user
    and day, and `pairs` is the product of the counts.
    """

    follows = "payments"
    table = "trial_conversions"
    schema = "user_id bigint, trial_day date, paid_day date, pairs bigint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        paid_day = when(is_trial(), add_months(payment_day(), 1)).otherwise(
            payment_day()
        )
        return (
            stream_df.filter("user_id IS NOT NULL AND payment_date IS NOT NULL")
            .filter(is_trial() | (is_charge() & isnotnull("user_payment_id")))
            .select(
                "user_id",
                when(is_trial(), payment_day()).alias("trial_day"),
                paid_day.alias("paid_day"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(counts_df: DataFrame) -> DataFrame:
            return counts_df.groupBy(*batch_df.columns).agg(*sum_columns("count"))

        schema = "user_id bigint, trial_day date, count bigint, paid_day date"
        journal = Journal(
            self.store, f"{self.table}_sides", schema, "paid_day", merge_counts
        )
        partitions = journal.record(
            batch_id, batch_df.groupBy(*batch_df.columns).count()
        )
        join_keys = ["user_id", "paid_day"]
        affected_df = journal.read(partitions, before=batch_id + 1)
        trials_df = affected_df.filter("trial_day IS NOT NULL")
        charges_df = (
            affected_df.filter("trial_day IS NULL")
            .groupBy(*join_keys)
            .agg(F.sum("count").alias("charges"))
        )
        conversions_df = (
            trials_df.join(charges_df, join_keys)
            .groupBy(*join_keys, "trial_day")
            .agg(F.sum(col("count") * col("charges")).alias("pairs"))
        )
        self.store.rebuild_partitions(self.table, conversions_df, partitions)


class NewPayerShare(StreamJob):
    """Computes the daily count of known payers and the share who are first-time payers.

    When a late-arriving row gives a user an earlier first payment date, the new payer count is
    decremented for the previously recorded date and incremented for the earlier one.
    """

    follows = "payments"
    table = "new_payer_share"
    schema = (
        "day date, paying_users bigint, new_paying_users bigint, new_payer_share double"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", payment_day())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_user_days_df = find_new_user_days(
            self.store, f"{self.table}_payers", batch_id, batch_df, "month"
        )
        payer_ids_df = new_user_days_df.select("user_id")
        known_users_df = prefilter_by_keys(
            self.tables.users.select("user_id"), payer_ids_df
        ).distinct()
        payer_days_df = new_user_days_df.join(known_users_df, "user_id")
        deltas_df = payer_days_df.selectExpr("day", "1 AS paying_users").unionByName(
            self._moved_first_days(payer_days_df, payer_ids_df, batch_id),
            allowMissingColumns=True,
        )
        totals_df = add_to_totals(
            self.store, f"{self.table}_totals", batch_id, deltas_df, ["day"]
        )
        share = percent("new_paying_users", "paying_users")
        publish_summary(
            self.store,
            self.table,
            totals_df.withColumn("new_payer_share", share),
            "day",
        )

    def _moved_first_days(
        self, payer_days_df: DataFrame, payer_ids_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Record first payment dates and return deltas: +1 per new date, -1 per superseded date."""
        schema = "user_id bigint, day date, replaces date, bucket int"
        journal = Journal(self.store, f"{self.table}_first_days", schema, "bucket")
        buckets = get_affected_partitions(
            payer_ids_df.select(user_bucket(self.store)), "bucket"
        )
        history_by_user = prefilter_by_keys(
            journal.read(buckets, before=batch_id), payer_ids_df
        ).groupBy("user_id")
        updates_df = (
            payer_days_df.groupBy("user_id")
            .agg(F.min("day").alias("day"))
            .join(
                history_by_user.agg(F.min("day").alias("replaces")), "user_id", "left"
            )
            .filter("replaces IS NULL OR day < replaces")
        )
        journal.record(batch_id, updates_df.select("*", user_bucket(self.store)))
        return (
            journal.entry(batch_id)
            .selectExpr("stack(2, day, 1, replaces, -1) AS (day, new_paying_users)")
            .filter("day IS NOT NULL")
        )


class CohortRetention(StreamJob):
    """Computes active users and retention per sign-up cohort and payment month.

    Combinations with no active users are omitted.
    """

    follows = "payments"
    table = "cohort_retention"
    schema = "cohort date, payment_month date, active_users bigint, retention double"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", month_of("payment_date").alias("day"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        users_df = self.tables.users
        new_user_months_df = find_new_user_days(
            self.store, f"{self.table}_payers", batch_id, batch_df, "month"
        )
        cohorts_df = user_cohorts(
            prefilter_by_keys(users_df, new_user_months_df.select("user_id"))
        )
        deltas_df = new_user_months_df.join(cohorts_df, "user_id").selectExpr(
            "explode(cohorts) AS cohort", "day AS payment_month", "1 AS active_users"
        )
        group_keys = ["cohort", "payment_month"]
        retention_df = (
            add_to_totals(
                self.store, f"{self.table}_totals", batch_id, deltas_df, group_keys
            )
            .join(cohort_sizes(users_df), "cohort")
            .selectExpr(
                *group_keys, "active_users", "active_users / cohort_size AS retention"
            )
        )
        publish_summary(self.store, self.table, retention_df, "payment_month")
