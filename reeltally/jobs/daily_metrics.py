"""Incrementally maintained table of daily billing and viewing metrics."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reeltally.functions.payments import (
    cash_in,
    payment_count,
    payment_day,
    trial_count,
)
from reeltally.functions.playbacks import (
    avg_session_time,
    playback_totals,
    watching_day,
)
from reeltally.jobs.arrivals import Batch, apply_new_batches
from reeltally.plans.workspace import materialize
from reeltally.sinks.batches import add_to_totals, publish_summary, find_new_user_days
from reeltally.sinks.store import Store

_TABLE = "daily_metrics"
_SCHEMA = (
    "day date, trial_count bigint, payment_count bigint, cash_in bigint, views bigint,"
    " viewers bigint, avg_session_time double"
)


def refresh_daily_metrics(
    payments: DataFrame,
    activity: DataFrame,
    store: Store,
    price: int,
    cutoffs: Iterable[datetime],
) -> None:
    """Merge the rows that arrived since the last run into the daily table.

    A batch increments the totals only for the days it contains, regardless of their age. Distinct
    viewer counts stay exact because a batch adds only viewers not yet counted for that day.
    """

    def merge_batch(batch: Batch) -> None:
        playbacks = _select_batch_playbacks(batch, activity)
        new_viewers = find_new_user_days(
            store, f"{_TABLE}_viewers", batch.number, playbacks, "week"
        )
        billing = (
            batch.of(payments)
            .groupBy(payment_day())
            .agg(trial_count(), payment_count())
        )
        viewing = playbacks.groupBy("day").agg(*playback_totals())
        viewer_counts = new_viewers.groupBy("day").agg(count("*").alias("viewers"))
        changes = (
            billing.unionByName(viewing, allowMissingColumns=True)
            .unionByName(viewer_counts, allowMissingColumns=True)
            .filter("day IS NOT NULL")
        )
        daily_metrics = add_to_totals(
            store, f"{_TABLE}_totals", batch.number, changes, ["day"]
        ).select(
            "day",
            "trial_count",
            "payment_count",
            cash_in(price),
            "views",
            "viewers",
            avg_session_time(),
        )
        publish_summary(store, _TABLE, daily_metrics, "day")

    apply_new_batches(store, _TABLE, cutoffs, [payments, activity], merge_batch)


def read_daily_metrics(store: Store) -> DataFrame:
    """Read the daily metrics, with one row per day that has a payment or playback."""
    return store.read(_TABLE, _SCHEMA).drop("year")


def _select_batch_playbacks(batch: Batch, activity: DataFrame) -> DataFrame:
    """Select a batch's playbacks and add the `day` column.

    The rows are materialized to avoid rescanning the full table for the affected weeks, new viewers
    and totals. The first batch is not materialized: it contains the entire backlog and has no
    earlier weeks to look up.
    """
    playbacks = batch.of(activity).select("user_id", "play_start", "play_end")
    if batch.number > 0:
        playbacks = materialize(playbacks, "batch-playbacks")
    return playbacks.withColumn("day", watching_day())
