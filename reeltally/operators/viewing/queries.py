"""Named queries over playback activity."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.viewing import (
    audience,
    catalog,
    concurrency,
    paths,
    sessions,
    sketches,
    suggestions,
    titles,
)
from reeltally.operators.viewing.overlap import compute_audience_overlap
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location, Tables


def playback_facts(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return playbacks of catalog titles with their day, minutes and completion."""
    tables = Tables(spark, source)
    return catalog.playback_facts(
        tables.activity, tables.titles, settings.playback_cutoff
    )


def watched_titles(
    spark: SparkSession, source: Location, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the titles played after the cutoff, with their durations."""
    tables = Tables(spark, source)
    return catalog.watched_titles(
        tables.activity, tables.titles, settings.playback_cutoff
    )


def title_performance(spark: SparkSession, source: Location) -> DataFrame:
    """Return views, distinct viewers, minutes and average completion for each catalog title."""
    tables = Tables(spark, source).needing("title_name")
    return titles.title_performance(tables.activity, tables.titles)


def top_titles_daily(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ten most watched titles per day, with their previous-day rank."""
    tables = Tables(spark, source)
    return titles.top_titles_daily(tables.activity, tables.titles)


def rolling_active_viewers(spark: SparkSession, source: Location) -> DataFrame:
    """Return exact daily, weekly and monthly active viewer counts, and stickiness."""
    return audience.rolling_active_viewers(Tables(spark, source).activity)


def weekly_viewer_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Return weekly retention for each cohort of first-time viewers."""
    return audience.compute_weekly_retention(Tables(spark, source).activity)


def engagement_cube(spark: SparkSession, source: Location) -> DataFrame:
    """Return viewing metrics by month, genre and device type, with all subtotals."""
    tables = Tables(spark, source).needing("device", "genre")
    return audience.engagement_cube(tables.activity, tables.titles)


def viewing_sessions(spark: SparkSession, source: Location) -> DataFrame:
    """Group each user's playbacks into sessions."""
    return sessions.viewing_sessions(Tables(spark, source).activity)


def peak_concurrent_playbacks(spark: SparkSession, source: Location) -> DataFrame:
    """Return each day's peak number of concurrent playbacks and when it occurred."""
    return concurrency.compute_peak_concurrent_playbacks(Tables(spark, source).activity)


def approx_title_audience(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate monthly and all-time distinct viewers for each title."""
    return sketches.estimate_title_audience(Tables(spark, source).activity)


def approx_session_percentiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the median and upper percentiles of playback duration per day."""
    return sketches.estimate_length_percentiles(Tables(spark, source).activity)


def approx_heavy_viewers(spark: SparkSession, source: Location) -> DataFrame:
    """Return users who account for about 1% or more of a month's playbacks."""
    return sketches.find_heavy_viewers(Tables(spark, source).activity)


def title_drop_off(spark: SparkSession, source: Location) -> DataFrame:
    """Count the playbacks of each title that reach each tenth of its duration."""
    tables = Tables(spark, source)
    return titles.compute_drop_off(tables.activity, tables.titles)


def title_audience_overlap(spark: SparkSession, source: Location) -> DataFrame:
    """Return the ten most similar titles for each title, by audience overlap."""
    tables = Tables(spark, source)
    return compute_audience_overlap(tables.activity, tables.titles)


def viewing_paths(spark: SparkSession, source: Location) -> DataFrame:
    """Return each frequent title sequence and how often its prefix leads to its last title."""
    return paths.mine_viewing_paths(Tables(spark, source).activity)


def next_title_suggestions(spark: SparkSession, source: Location) -> DataFrame:
    """Suggest three titles per viewer, based on what others played after the same recent titles."""
    return suggestions.next_title_suggestions(Tables(spark, source).activity)


def next_title_accuracy(spark: SparkSession, source: Location) -> DataFrame:
    """Evaluate suggestions on each viewer's held-out last title against a popularity baseline."""
    return suggestions.evaluate_next_title_accuracy(Tables(spark, source).activity)
