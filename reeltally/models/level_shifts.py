"""Change point detection for sustained level shifts in daily counts, as opposed to outliers.

Each series is segmented to minimize the sum of squared deviations from the segment means, plus a
penalty per change point. The penalty is ln(n) times the mean squared difference between
consecutive days, which scales with the series' noise and is largely insensitive to its shifts.

Spark aggregates the rows to daily counts and distributes the series, each bounded in size by its
date range. The search within a series is exact: dynamic programming with PELT pruning (Killick,
Fearnhead and Eckley).
"""

import math
import sys
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, datediff, isnotnull, lit, when
from pyspark.sql.types import StructType

from reeltally.functions.payments import is_charge, is_trial, payment_day
from reeltally.plans.pruning import paid_within
from reeltally.settings import DateRange

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_SCHEMA = (
    "first int, last int, level double, level_change double, series_cost double"
)


def partner_level_shifts(
    payments: DataFrame, as_of: date, min_days: int = 14
) -> DataFrame:
    """Compute `level_shifts` for each partner's daily 'trials' and 'payments' before the run date.

    Rows without a payment id are excluded, and rows are not deduplicated. A null `partner_id` is
    treated as its own partner.
    """
    last_day = as_of - timedelta(days=1)
    metric = when(is_trial(), "trials").when(is_charge(), "payments").alias("metric")
    daily = (
        paid_within(payments, DateRange(date.min, last_day))
        .filter(isnotnull("user_payment_id") & (is_trial() | is_charge()))
        .groupBy(metric, "partner_id", payment_day())
        .count()
    )
    return level_shifts(daily, ["metric", "partner_id"], last_day, min_days)


def level_shifts(
    daily: DataFrame, keys: Sequence[str], last_day: date, min_days: int
) -> DataFrame:
    """Split each series of `day` and `count` into segments of at least `min_days`.

    A series runs from its first day through `last_day`, with missing days filled with 0. A constant
    series is not split. Returns the keys and each segment's `first_day`, `last_day`, mean `level`,
    `level_change` from the previous segment, and the minimized `series_cost`.
    """
    if min_days < 1:
        raise ValueError("a stretch needs at least one day")

    def segment_series(series: pa.Table) -> pa.Table:
        offsets = series["offset"].to_numpy()
        start = offsets.min()
        counts = np.bincount(offsets - start, series["count"].to_numpy(), 1 - start)
        segments = _summarize_segments(counts, min_days, start)
        key_columns = {
            name: pa.repeat(series[name][0], len(segments["level"])) for name in keys
        }
        return pa.table(key_columns | segments)

    schema = StructType(
        [*daily.select(*keys).schema, *StructType.fromDDL(_SEGMENT_SCHEMA)]
    )
    num_partitions = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        daily.select(*keys, datediff("day", lit(last_day)).alias("offset"), "count")
        .filter("offset <= 0")
        # Series are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(segment_series, schema.toNullable())
        .select(
            *keys,
            date_add(lit(last_day), "first").alias("first_day"),
            date_add(lit(last_day), "last").alias("last_day"),
            "level",
            "level_change",
            "series_cost",
        )
    )


def find_change_points(
    values: np.ndarray, penalty: float, min_length: int
) -> list[int]:
    """Return the start index of every segment after the first."""
    positions = _candidate_boundaries(values, min_length)
    centred = values - np.rint(np.median(values))
    sums, squares = (
        np.append(0, np.cumsum(terms))[positions] for terms in (centred, centred**2)
    )

    # Per boundary: the minimum cost of the prefix ending there, and the start of its last segment.
    min_cost = np.zeros(len(positions))
    previous = np.zeros(len(positions), int)
    prune_at = np.full(len(positions), np.inf)
    starts, num_added = np.empty(0, int), 0
    for end, position in enumerate(positions[1:].tolist(), start=1):
        num_eligible = np.searchsorted(positions, position - min_length, "right")
        starts = np.append(
            starts[prune_at[starts] > position], np.arange(num_added, num_eligible)
        )
        num_added = num_eligible
        mean_correction = (sums[end] - sums[starts]) ** 2 / (
            position - positions[starts]
        )
        costs = min_cost[starts] + (squares[end] - squares[starts] - mean_correction)
        min_cost[end], previous[end] = costs.min() + penalty, starts[costs.argmin()]
        # Starts worse by a full penalty are dominated by this boundary once it becomes eligible.
        dominated = starts[costs >= min_cost[end]]
        prune_at[dominated] = np.minimum(prune_at[dominated], position + min_length)

    change_points, boundary = [], previous[-1]
    while boundary:
        change_points.append(int(positions[boundary]))
        boundary = previous[boundary]
    return change_points[::-1]


def _candidate_boundaries(values: np.ndarray, min_length: int) -> np.ndarray:
    """Return both endpoints of the series and the candidate change points between them.

    A change point deep inside a constant run can be moved towards one end of the run at no cost. An
    outlier date decades before the rest therefore adds only a few candidates, not one per day.
    """
    changes = np.flatnonzero(np.diff(values)) + 1
    candidates = np.unique(
        np.r_[0, changes, len(values)][:, None] + np.arange(-min_length, min_length + 1)
    )
    return np.r_[
        0,
        candidates[
            (candidates >= min_length) & (candidates <= len(values) - min_length)
        ],
        len(values),
    ]


def _summarize_segments(
    counts: np.ndarray, min_length: int, start: int
) -> dict[str, Sequence]:
    """Segment a series beginning at offset `start` and return the `_SEGMENT_SCHEMA` columns."""
    penalty, change_points = 0.0, []
    if len(counts) >= 2 * min_length and np.ptp(counts):
        penalty = math.log(len(counts)) * np.mean(np.diff(counts) ** 2)
        change_points = find_change_points(counts, penalty, min_length)
    segments = np.split(counts, change_points)
    levels = np.array([segment.mean() for segment in segments])
    cost = sum(segment.var() * len(segment) for segment in segments) + penalty * len(
        change_points
    )
    bounds = np.array([0, *change_points, len(counts)], np.int32) + start
    return {
        "first": bounds[:-1],
        "last": bounds[1:] - 1,
        "level": levels,
        "level_change": pa.array([None, *np.diff(levels)], pa.float64()),
        "series_cost": np.full(len(segments), cost),
    }
