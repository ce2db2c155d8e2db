"""Peak playback concurrency, computed with a two-pass sweep line.

Each playback emits a +1 event at its start and a -1 event at its end. To avoid a global sort, the
first pass aggregates events per minute. This gives the exact concurrency at the end of each minute
and an upper bound within it, which prunes most minutes. The second pass sorts the events of the
remaining minutes, partitioned by second.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, to_date

from reeltally.functions.dates import time_bucket
from reeltally.functions.playbacks import has_positive_duration
from reeltally.plans.skew import join_lookup
from reeltally.plans.windows import with_running_sum
from reeltally.plans.workspace import materialize


def compute_peak_concurrent_playbacks(activity: DataFrame) -> DataFrame:
    """Compute peak concurrency and its earliest timestamp for each day with a playback start.

    Playback intervals include the start and exclude the end. Playbacks still running from earlier
    days count, so the peak can occur at midnight.
    """
    events = (
        activity.filter(has_positive_duration())
        .selectExpr(
            "inline(array((play_start AS at, 1 AS step), (play_end AS at, -1 AS step)))"
        )
        .withColumn("minute", time_bucket(col("at"), 60))
    )
    candidate_minutes = materialize(
        _find_peak_candidate_minutes(events), "peak-minutes"
    )
    # Add a zero-delta event so that concurrency is also evaluated at midnight.
    midnight_events = candidate_minutes.filter("opens_day").selectExpr(
        "minute", "opening_level", "CAST(day AS timestamp_ntz) AS at", "0 AS step"
    )
    net_deltas = (
        join_lookup(
            events,
            candidate_minutes.select("minute", "opening_level"),
            "minute",
            "inner",
        )
        .unionByName(midnight_events)
        .groupBy("minute", "opening_level", "at")
        .agg(F.sum("step").alias("net"))
        .withColumn("second", time_bucket(col("at"), 1))
    )
    earliest_peak = F.min(struct(-col("level"), "at"))
    return (
        with_running_sum(
            net_deltas, "net", order="at", chunk="second", within=["minute"]
        )
        .withColumn("level", expr("opening_level + running_sum"))
        .groupBy(to_date("at").alias("day"))
        .agg(F.max("level").alias("peak"), earliest_peak["at"].alias("peak_at"))
    )


def _find_peak_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that could contain the daily peak, with their starting concurrency.

    Each day's first minute with an event is always included and is flagged as `opens_day`.
    """
    event_counts = events.groupBy(to_date("at").alias("day"), "minute").agg(
        F.sum("step").alias("net"), count_if(col("step") > 0).alias("starts")
    )
    minute_totals = materialize(event_counts, "playback-minutes")
    day_window = Window.partitionBy("day")
    return (
        with_running_sum(minute_totals, "net", order="minute", chunk="day")
        .withColumns(
            {
                "opening_level": expr("running_sum - net"),
                "reached": F.max("running_sum").over(day_window),
                "opens_day": col("minute") == F.min("minute").over(day_window),
                "day_has_start": F.max("starts").over(day_window) > 0,
            }
        )
        .filter("day_has_start AND (opens_day OR opening_level + starts >= reached)")
        .select("day", "minute", "opening_level", "opens_day")
    )
