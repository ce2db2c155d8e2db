"""Publish summary tables: the wide retention matrix and daily viewer sketches."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from reeltally.functions.dates import month_of
from reeltally.operators.cohorts.retention import retention_cells, retention_matrix
from reeltally.operators.viewing.sketches import daily_viewer_sketches
from reeltally.operators.viewing.turnover import (
    daily_audience_sketches,
    daily_genre_sketches,
)
from reeltally.plans.pruning import filter_played_within
from reeltally.plans.workspace import materialize
from reeltally.settings import DateRange
from reeltally.sinks.store import Store

_SKETCH_KEYS = {
    "viewer_sketches": "day date",
    "audience_sketches": "day date",
    "genre_sketches": "day date, genre string",
}


def publish_retention_matrix(
    users: DataFrame, payments: DataFrame, store: Store
) -> DataFrame:
    """Write `retention_matrix`, one column per payment month, and return the stored table."""
    cells_df = materialize(retention_cells(users, payments), "retention-cells")
    return store.replace_and_read("retention_matrix", retention_matrix(cells_df))


def publish_viewer_sketches(
    activity: DataFrame, store: Store, since: date = date.min
) -> DataFrame:
    """Write `viewer_sketches`, a few kilobytes per day, and return the full table.

    The sketches estimate distinct viewers for any date range without scanning playback events.
    Months before the one containing `since` are neither read nor overwritten.
    """
    return _publish_sketches(
        "viewer_sketches", daily_viewer_sketches, activity, store, since
    )


def publish_audience_sketches(
    activity: DataFrame, store: Store, since: date = date.min
) -> DataFrame:
    """Write `audience_sketches`, at most half a megabyte per day, and return the full table.

    The sketches allow comparing the audiences of any two date ranges without scanning playback
    events. Months before the one containing `since` are neither read nor overwritten.
    """
    return _publish_sketches(
        "audience_sketches", daily_audience_sketches, activity, store, since
    )


def publish_genre_sketches(
    activity: DataFrame, titles: DataFrame, store: Store, since: date = date.min
) -> DataFrame:
    """Write `genre_sketches`, one audience sketch per day and genre, and return the full table.

    Months before the one containing `since` are neither read nor overwritten, so they do not
    reflect later changes to a title's genres.
    """
    build_sketches = partial(daily_genre_sketches, titles=titles)
    return _publish_sketches("genre_sketches", build_sketches, activity, store, since)


def read_audience_sketches(store: Store) -> DataFrame:
    """Read the current `audience_sketches` table."""
    return _read_sketches("audience_sketches", store)


def _publish_sketches(
    table: str,
    build_sketches: Callable[[DataFrame], DataFrame],
    activity: DataFrame,
    store: Store,
    since: date,
) -> DataFrame:
    recent_df = filter_played_within(
        activity, DateRange(since.replace(day=1), date.max)
    )
    first_partition = f"month={since.replace(day=1)}"
    later_partitions = [
        folder for folder in store.folders(table, "month=*") if folder > first_partition
    ]
    sketches_df = build_sketches(recent_df).withColumn("month", month_of("day"))
    store.rebuild_partitions(table, sketches_df, [first_partition, *later_partitions])
    return _read_sketches(table, store)


def _read_sketches(table: str, store: Store) -> DataFrame:
    schema = f"{_SKETCH_KEYS[table]}, views bigint, sketch binary, month date"
    return store.read(table, schema).drop("month")
