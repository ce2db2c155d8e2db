"""Streaming jobs that consume the activity table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, isnotnull, lit, to_date, when

from reeltally.functions.numbers import sum_columns
from reeltally.functions.playbacks import (
    COMPLETION_TOTALS,
    avg_completion,
    avg_session_time,
    playback_totals,
    watching_day,
)
from reeltally.operators.viewing import sessions
from reeltally.operators.viewing.catalog import with_completion
from reeltally.plans.pruning import filter_played_after
from reeltally.plans.windows import estimate_window_partitions
from reeltally.sinks.batches import (
    Journal,
    add_to_totals,
    publish_summary,
    get_affected_partitions,
    find_new_rows,
    find_new_user_days,
)
from reeltally.sources.schemas import SCHEMAS
from reeltally.streaming.job import StreamJob

# Partition for the rare sessions that end more than one calendar day after they start.
_LONG_SESSION_PARTITION = "long"


class DailyEngagement(StreamJob):
    """Computes daily playbacks, exact viewers, mean duration and mean completion after the cutoff."""

    follows = "activity"
    table = "daily_engagement"
    schema = "day date, views bigint, viewers bigint, avg_session_time double, avg_completion double"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_played_after(stream_df, self.settings.playback_cutoff).select(
            "user_id", "title_id", "play_start", "play_end", watching_day()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_viewers_df = find_new_user_days(
            self.store, f"{self.table}_viewers", batch_id, batch_df, "week"
        )
        deltas_df = (
            with_completion(batch_df, self.tables.titles)
            .groupBy("day")
            .agg(*playback_totals(), *sum_columns(*COMPLETION_TOTALS))
            .unionByName(
                new_viewers_df.selectExpr("day", "1 AS viewers"),
                allowMissingColumns=True,
            )
        )
        daily_df = add_to_totals(
            self.store, f"{self.table}_totals", batch_id, deltas_df, ["day"]
        ).select("day", "views", "viewers", avg_session_time(), avg_completion())
        publish_summary(self.store, self.table, daily_df, "day")


class PlaybackIngest(StreamJob):
    """Ingests playbacks into daily partitions, dropping duplicates no matter how late they arrive.

    A duplicate has the same start time as the original, so both belong to the same partition.
    Each micro-batch is deduplicated against the affected partitions of the output table, so no
    separate state is needed. Rows with a null start time go to `playbacks_quarantine`.
    """

    follows = "activity"
    table = "playbacks"
    schema = (
        "user_id bigint, title_id bigint, play_start timestamp_ntz, play_end timestamp_ntz,"
        " watching_day date"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SCHEMAS["activity"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_start = isnotnull("play_start")
        playbacks_df = batch_df.filter(has_start).select(
            "user_id",
            "title_id",
            "play_start",
            "play_end",
            watching_day().alias("watching_day"),
        )
        partitions = (
            get_affected_partitions(playbacks_df, "watching_day") if batch_id else []
        )
        existing_df = self.store.read(
            self.table, f"{self.schema}, batch bigint", partitions
        )
        new_df = find_new_rows(
            playbacks_df, existing_df.filter(col("batch") < batch_id)
        )
        output_df = new_df.withColumn("batch", lit(batch_id))
        self.store.replace_partitions(self.table, output_df, ["watching_day", "batch"])
        self.store.replace(
            f"{self.table}_quarantine/batch={batch_id}", batch_df.filter(~has_start)
        )


class ViewingSessions(StreamJob):
    """Maintains viewing sessions, which late-arriving playbacks can extend or merge.

    Each micro-batch is merged with the stored sessions within the session gap. The result is
    logged as playback count deltas, which net to zero for a superseded session, and the affected
    partitions are rebuilt from the changelog. Sessions are partitioned by start date, with a
    separate partition for long sessions, so a late playback only requires scanning nearby dates
    rather than all intervening ones.
    """

    follows = "activity"
    table = "viewing_sessions"
    schema = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, playbacks bigint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sessions.build_playback_spans(stream_df).drop("title_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = f"{self.schema}, start_day string"
        changelog = Journal(
            self.store, f"{self.table}_log", schema, "start_day", _compute_net_changes
        )
        candidates_df = _read_candidate_sessions(changelog, batch_df, batch_id)
        candidate_spans_df = candidates_df.selectExpr(
            "user_id",
            "session_start AS span_start",
            "session_end AS span_end",
            "playbacks",
        )
        spans_df = (
            sessions.merge_within_slots(batch_df)
            .drop("slot")
            .unionByName(candidate_spans_df)
        )
        num_partitions = estimate_window_partitions(
            batch_df.unionByName(candidate_spans_df)
        )
        merged_df = sessions.aggregate_sessions(
            sessions.with_session_start(spans_df, num_partitions)
        )
        retractions_df = candidates_df.withColumn("playbacks", -col("playbacks")).drop(
            "start_day"
        )
        partitions = changelog.record(
            batch_id, _compute_net_changes(merged_df.unionByName(retractions_df))
        )
        self.store.rebuild_partitions(
            self.table,
            _compute_net_changes(changelog.read(partitions, before=batch_id + 1)),
            partitions,
        )


def _read_candidate_sessions(
    changelog: Journal, spans_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return a superset of the sessions from earlier batches within the session gap of a new span."""
    lower_bound = col("span_start") - sessions.session_gap()
    upper_bound = col("span_end") + sessions.session_gap()
    partitions = changelog.partitions(before=batch_id)
    if partitions:
        date_ranges_df = spans_df.groupBy(date_sub(lower_bound, 1)).agg(
            F.max(to_date(upper_bound))
        )
        ranges = [
            [f"start_day={day}" for day in row]
            for row in [*date_ranges_df.collect(), [_LONG_SESSION_PARTITION] * 2]
        ]
        partitions = [
            partition
            for partition in partitions
            if any(first <= partition <= last for first, last in ranges)
        ]
    user_bounds_df = spans_df.groupBy("user_id").agg(
        F.min(lower_bound).alias("earliest"), F.max(upper_bound).alias("latest")
    )
    candidates_df = changelog.read(partitions, before=batch_id).join(
        user_bounds_df, "user_id"
    )
    return _compute_net_changes(
        candidates_df.filter("session_end >= earliest AND session_start <= latest")
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the playback count deltas for each session and drop those that net to zero."""
    is_long = datediff("session_end", "session_start") > 1
    start_day = to_date("session_start").cast("string")
    return (
        changes.groupBy("user_id", "session_start", "session_end")
        .agg(F.sum("playbacks").alias("playbacks"))
        .filter("playbacks != 0")
        .withColumn(
            "start_day", when(is_long, _LONG_SESSION_PARTITION).otherwise(start_day)
        )
    )
