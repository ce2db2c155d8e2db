"""A streaming job that joins trials to subsequent playbacks.

Spark's built-in stream-stream join either drops rows behind a watermark or keeps both streams in
the state store indefinitely, and it cannot retract a match when an earlier playback arrives. This
job instead persists both streams in weekly partitions. A micro-batch reads only the weeks within a
month of its own rows. A trial's first playback time can only move earlier, so late data from either
stream simply updates the result.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, least, lit
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.dates import seconds_between, week_start
from reeltally.functions.payments import is_trial
from reeltally.plans.asof import with_next_event
from reeltally.plans.skew import prefilter_by_keys
from reeltally.sinks.batches import Journal, get_affected_partitions
from reeltally.streaming.job import StreamJob

_TRIAL_KEY_COLUMNS = ["user_id", "trial_start", "week"]

# A one-month window ends at most five weekly partitions later, even if it starts on a week's last day.
_MATCH_WINDOW_DAYS = 5 * 7


class TrialActivation(StreamJob):
    """Tracks each trial's first playback within a calendar month of its start, and minutes to play.

    Trials are deduplicated by user and start time. Trials without a playback are retained,
    and one playback can match multiple trials.
    """

    follows = "payments"
    table = "trial_activation"
    schema = (
        "user_id bigint, trial_start timestamp_ntz, first_play_start timestamp_ntz,"
        " minutes_to_play double"
    )

    def start(
        self,
        stream: DataFrame | None = None,
        every: str | None = None,
        playback_stream: DataFrame | None = None,
    ) -> StreamingQuery:
        """Stream payments and playbacks under one checkpoint. Both default to the source files."""
        trials_df = self.prepare(self.open_stream(self.follows, stream))
        plays_df = _to_events(
            self.open_stream("activity", playback_stream),
            "play_start",
            starts_trial=False,
        )
        return self.follow(trials_df.unionByName(plays_df), every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _to_events(stream.filter(is_trial()), "payment_date", starts_trial=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_schema = (
            "user_id bigint, moment timestamp_ntz, starts_trial boolean, week date"
        )
        event_log = Journal(
            self.store, f"{self.table}_events", event_schema, "week", DataFrame.distinct
        )
        trial_schema = (
            "user_id bigint, trial_start timestamp_ntz, first_play_start timestamp_ntz"
        )
        trial_log = Journal(
            self.store,
            f"{self.table}_log",
            f"{trial_schema}, week date",
            "week",
            _get_first_play_per_trial,
        )

        event_weeks = event_log.record(batch_id, batch_df.distinct())
        events_df = event_log.entry(batch_id)
        new_trials_df = (
            events_df.filter("starts_trial")
            .select("user_id", "moment", "week")
            .toDF(*_TRIAL_KEY_COLUMNS)
        )
        trial_weeks = get_affected_partitions(new_trials_df, "week") if batch_id else []

        # Match new trials against existing playbacks, and existing trials against new playbacks.
        existing_plays_df = _select_playbacks(
            _read_weeks_in_range(
                event_log, batch_id, trial_weeks, 0, _MATCH_WINDOW_DAYS
            )
        )
        existing_trials_df = _read_weeks_in_range(
            trial_log, batch_id, event_weeks, -_MATCH_WINDOW_DAYS, 0
        )
        updates_df = _find_trial_updates(
            new_trials_df,
            prefilter_by_keys(
                existing_trials_df, _select_playbacks(events_df).select("user_id")
            ),
            _select_playbacks(events_df).unionByName(
                prefilter_by_keys(existing_plays_df, new_trials_df.select("user_id"))
            ),
        )
        affected_partitions = trial_log.record(batch_id, updates_df)

        minutes_to_play = (
            seconds_between(col("trial_start"), col("first_play_start")) / 60
        )
        trials_df = _get_first_play_per_trial(
            trial_log.read(affected_partitions, before=batch_id + 1)
        )
        self.store.rebuild_partitions(
            self.table,
            trials_df.withColumn("minutes_to_play", minutes_to_play),
            affected_partitions,
        )


def _to_events(df: DataFrame, timestamp_column: str, starts_trial: bool) -> DataFrame:
    return df.select(
        "user_id",
        col(timestamp_column).alias("moment"),
        lit(starts_trial).alias("starts_trial"),
        week_start(timestamp_column).alias("week"),
    ).dropna()


def _select_playbacks(events_df: DataFrame) -> DataFrame:
    return events_df.filter("NOT starts_trial").selectExpr(
        "user_id", "moment AS play_start"
    )


def _read_weeks_in_range(
    journal: Journal,
    batch_id: int,
    weeks: Collection[str],
    min_offset: int,
    max_offset: int,
) -> DataFrame:
    """Read earlier batches' partitions `min_offset` to `max_offset` days after any of `weeks`."""

    def to_ordinal(week: str) -> int:
        return date.fromisoformat(week.removeprefix("week=")).toordinal()

    target_ordinals = {
        to_ordinal(week) + days
        for week in weeks
        for days in range(min_offset, max_offset + 1, 7)
    }
    partitions = [
        week
        for week in journal.partitions(before=batch_id)
        if to_ordinal(week) in target_ordinals
    ]
    return journal.read(partitions, before=batch_id)


def _find_trial_updates(
    new_trials_df: DataFrame, existing_trials_df: DataFrame, plays_df: DataFrame
) -> DataFrame:
    """Return all new trials, plus existing trials that gain a first playback or an earlier one."""
    trials_df = (
        new_trials_df.withColumn("is_new", lit(True))
        .unionByName(
            existing_trials_df.withColumn("is_new", lit(False)),
            allowMissingColumns=True,
        )
        .groupBy(*_TRIAL_KEY_COLUMNS)
        .agg(
            bool_and("is_new").alias("is_new"),
            F.min("first_play_start").alias("so_far"),
        )
    )
    play_start_in_window = expr(
        "if(play_start < trial_start + INTERVAL 1 MONTH, play_start, NULL)"
    )
    return (
        with_next_event(trials_df, "trial_start", plays_df, "user_id")
        .withColumn("first_play_start", least("so_far", play_start_in_window))
        .filter("is_new OR NOT first_play_start <=> so_far")
        .select(*_TRIAL_KEY_COLUMNS, "first_play_start")
    )


def _get_first_play_per_trial(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*_TRIAL_KEY_COLUMNS).agg(
        F.min("first_play_start").alias("first_play_start")
    )
