"""Sessionization: group each user's playbacks using a 30-minute inactivity gap.

These functions operate on spans: per-user time intervals with `span_start`, `span_end` and a
`playbacks` count. Playbacks and sessions are both spans, so the same merge logic applies to raw
playbacks, pre-aggregated playbacks and stored sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit, when

from reeltally.functions.dates import seconds_between, time_bucket
from reeltally.operators.viewing.audience import filter_identified_playbacks
from reeltally.plans.skew import find_hot_keys, is_in_null_safe
from reeltally.plans.windows import preceding_rows_window, estimate_window_partitions

SESSION_GAP_SECONDS = 30 * 60


def session_gap() -> Column:
    """Return the maximum inactivity gap within a session, as an interval."""
    return expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")


def build_playback_spans(activity: DataFrame) -> DataFrame:
    """Convert playbacks to spans, with zero duration if the end is null or before the start."""
    return filter_identified_playbacks(activity).select(
        "user_id",
        "title_id",
        col("play_start").alias("span_start"),
        greatest("play_start", "play_end").alias("span_end"),
        lit(1).cast("bigint").alias("playbacks"),
    )


def merge_within_slots(spans: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Merge a user's spans that start in the same `slot`, a time bucket one session gap wide.

    These spans always belong to the same session, so a plain aggregation is enough. It produces
    at most 48 spans per user, day and extra grouping key, regardless of the playback count.
    """
    slot = time_bucket(col("span_start"), SESSION_GAP_SECONDS).alias("slot")
    return spans.groupBy("user_id", slot, *extra_group_cols).agg(
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
        F.sum("playbacks").alias("playbacks"),
    )


def with_session_start(
    spans: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add `session_start` to each span. All of a user's spans are sorted in a single task.

    Args:
        num_partitions: Number of partitions for the shuffle by user. By default it is estimated
            by counting the spans.
    """
    user_window = Window.partitionBy("user_id").orderBy("span_start")
    start = col("span_start")
    continues_session = (
        start
        <= F.max("span_end").over(preceding_rows_window(user_window)) + session_gap()
    )
    return (
        spans.repartition(
            num_partitions or estimate_window_partitions(spans), "user_id"
        )
        .withColumn("opens_at", when(continues_session, None).otherwise(start))
        .withColumn("session_start", F.max("opens_at").over(user_window))
        .drop("opens_at")
    )


def aggregate_sessions(sessionized_spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sessionized spans to one row per session, including any extra aggregates."""
    return sessionized_spans.groupBy("user_id", "session_start").agg(
        F.max("span_end").alias("session_end"),
        F.sum("playbacks").alias("playbacks"),
        *extra_aggs,
    )


def viewing_sessions(activity: DataFrame) -> DataFrame:
    """Return each session with its playback count, distinct title count and duration in minutes.

    Most users need a single shuffle, with the partition count derived from the playback count.
    Hot keys (users with too many playbacks for one task) are detected first and sessionized on
    pre-aggregated slots instead.
    """
    spans = build_playback_spans(activity)
    num_partitions = estimate_window_partitions(activity)
    hot_user_ids = find_hot_keys(spans, "user_id")
    is_hot = is_in_null_safe("user_id", hot_user_ids)
    distinct_titles = count_distinct("title_id").alias("distinct_titles")
    sessions = aggregate_sessions(
        with_session_start(spans.filter(~is_hot), num_partitions), distinct_titles
    )
    if hot_user_ids:
        hot_user_spans = _with_session_start_by_slot(
            spans.filter(is_hot), num_partitions
        )
        sessions = sessions.unionByName(
            aggregate_sessions(hot_user_spans, distinct_titles)
        )
    duration_seconds = seconds_between(col("session_start"), col("session_end"))
    return sessions.withColumn("session_minutes", duration_seconds / 60)


def _with_session_start_by_slot(spans: DataFrame, num_partitions: int) -> DataFrame:
    """Apply `with_session_start` to pre-aggregated slots, limiting the sort size for hot users."""
    title_slots = merge_within_slots(spans, "title_id")
    slots = with_session_start(merge_within_slots(spans), num_partitions)
    return title_slots.join(
        slots.select("user_id", "slot", "session_start"), ["user_id", "slot"]
    )
