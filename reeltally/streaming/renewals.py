"""Streaming job that maintains the table of overdue renewals."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    date_add,
    isnull,
    lead,
    lit,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.errors import InputError
from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import is_charge, is_trial, payment_day
from reeltally.settings import Settings
from reeltally.sinks.batches import Journal, user_bucket
from reeltally.sinks.store import Store
from reeltally.sources.tables import Tables
from reeltally.streaming.job import StreamJob


class MissedRenewals(StreamJob):
    """Tracks trials and charges not followed by another within one month plus the grace period.

    Each micro-batch logs the changes to its users' lapses, including those not yet due, so a
    late-arriving payment retracts any alert it invalidates. The output table contains the lapses
    whose deadline is before the run date, partitioned by deadline week. The changelog depends on
    the grace period, so a store written with a different grace period is rejected.
    """

    follows = "payments"
    table = "missed_renewals"
    schema = "user_id bigint, period_start date, due_day date, after_trial boolean, returned_day date"

    def __init__(
        self,
        tables: Tables,
        store: Store,
        settings: Settings | None = None,
        grace_days: int = 5,
    ) -> None:
        super().__init__(tables, store, settings)
        self._grace_days = grace_days
        self._deadline = date_add("due_day", grace_days)
        log_schema = f"{self.schema}, sign bigint, week date"
        self._log = Journal(
            store, f"{self.table}_log", log_schema, "week", _compute_net_changes
        )

    def start(
        self, stream_df: DataFrame | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Publish the alerts that have become due since the last run date, then start the stream."""
        self._keep_grace_days()
        topic = f"{self.table}_runs"
        run_date = self.settings.as_of
        run_markers = self.store.marks(topic)
        last_run_date = (
            date.fromisoformat(run_markers[-1].partition("_")[2])
            if run_markers
            else None
        )
        if last_run_date != run_date:
            start_date, end_date = sorted([last_run_date or run_date, run_date])
            bounds = f"week={start_date - timedelta(weeks=1)}", f"week={end_date}"
            week_partitions = self._log.partitions(before=self._log.length())
            self._publish(
                [week for week in week_partitions if bounds[0] <= week <= bounds[1]]
            )
            self.store.mark(topic, f"{len(run_markers):09}_{run_date}")
        return super().start(stream_df, every)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        payments_df = stream_df.filter(is_trial() | is_charge())
        return payments_df.select(
            "user_id", payment_day(), "is_trial", user_bucket(self.store)
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = "user_id bigint, day date, is_trial int, bucket int"
        journal = Journal(self.store, f"{self.table}_days", schema, "bucket")
        buckets = journal.record_unseen(batch_id, batch_df)
        new_df = journal.entry(batch_id)
        history_df = journal.read(buckets, before=batch_id).join(
            new_df.select("user_id"), "user_id", "left_semi"
        )
        deltas_df = self._lapses(history_df.unionByName(new_df), 1).unionByName(
            self._lapses(history_df, -1)
        )
        self._publish(self._log.record(batch_id, _compute_net_changes(deltas_df)))

    def _keep_grace_days(self) -> None:
        topic = f"{self.table}_grace_days"
        grace_days = str(self._grace_days)
        stored_days = self.store.marks(topic)
        if not stored_days:
            self.store.mark(topic, grace_days)
        elif stored_days != [grace_days]:
            raise InputError(
                f"{self.table} is kept with {stored_days[0]} days of grace, not {grace_days}"
            )

    def _lapses(self, payment_days_df: DataFrame, sign: int) -> DataFrame:
        # The window is applied after aggregation, so each user has at most one row per day.
        user_window = Window.partitionBy("user_id").orderBy("period_start")
        next_period_start = lead("period_start").over(user_window)
        return (
            payment_days_df.groupBy("user_id", col("day").alias("period_start"))
            .agg(bool_and(is_trial()).alias("after_trial"))
            .withColumns(
                {
                    "due_day": add_months("period_start", 1),
                    "returned_day": next_period_start,
                }
            )
            .filter(isnull("returned_day") | (col("returned_day") > self._deadline))
            .withColumns({"sign": lit(sign), "week": trunc(self._deadline, "week")})
        )

    def _publish(self, partitions: Sequence[str]) -> None:
        overdue_df = _compute_net_changes(self._log.read(partitions)).filter(
            self._deadline < self.settings.as_of
        )
        self.store.rebuild_partitions(self.table, overdue_df.drop("sign"), partitions)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the deltas for each lapse and drop those that net to zero."""
    return (
        changes.groupBy(*changes.drop("sign").columns)
        .agg(*sum_columns("sign"))
        .filter("sign != 0")
    )
