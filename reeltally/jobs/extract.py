"""Extract the report's source tables once into a store for downstream jobs."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit, to_date

from reeltally.errors import InputError
from reeltally.filesystem import FileSystem
from reeltally.operators.viewing.catalog import watched_titles
from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.pruning import filter_played_after, filter_played_within
from reeltally.plans.workspace import materialize
from reeltally.settings import DateRange
from reeltally.sinks.store import Store
from reeltally.sources.files import FileSource
from reeltally.sources.schemas import DAY_COLUMNS, OPTIONAL_COLUMNS, SCHEMAS, schema_ddl
from reeltally.sources.tables import FrameSource, Tables

_EXTRACT_SCHEMAS = {
    **{table: schema_ddl(table) for table in SCHEMAS},
    "titles": "title_id bigint, duration double",
}


def extract_sources(
    tables: Tables, store: Store, playback_cutoff: datetime | None
) -> None:
    """Write five extracts named after their source tables, overwriting any previous run.

    Users, payments and commissions are copied in full. Activity is filtered to playbacks after the
    cutoff, and titles are reduced to the distinct durations of the titles played. All columns of
    all five tables are validated before the first write. The store's directory can be used as a
    source by any job that does not need title names or genres.
    """
    _check_target_is_not_source(tables, store)
    tables = tables.needing(*OPTIONAL_COLUMNS)
    users = tables.users
    commissions = tables.commissions
    titles = tables.titles
    payments = _cluster_by_day(tables.payments, "payment_date")
    activity = _cluster_by_day(
        filter_played_after(tables.activity, playback_cutoff), "play_start"
    )

    def extract_activity_and_titles() -> None:
        store.replace("activity", activity)
        playbacks = read_extract(store, "activity")
        store.replace("titles", watched_titles(playbacks, titles, playback_cutoff))

    run_concurrently(
        store.spark,
        extract_activity_and_titles,
        lambda: store.replace("users", users),
        lambda: store.replace("payments", payments),
        lambda: store.replace("commissions", commissions),
    )


def snapshot_tables(tables: Tables, playback_cutoff: datetime | None) -> Tables:
    """Snapshot the input tables to the shared directory for the duration of a run.

    Each table is read once, so the run's outputs stay consistent even if the source changes.
    """
    source_dfs = {table: getattr(tables, table) for table in SCHEMAS}
    source_dfs["payments"] = _cluster_by_day(tables.payments, "payment_date")
    playbacks = filter_played_after(tables.activity, playback_cutoff)
    source_dfs["activity"] = _cluster_by_day(playbacks, "play_start")
    write_tasks = (partial(materialize, df, table) for table, df in source_dfs.items())
    snapshots = dict(zip(source_dfs, run_concurrently(tables.spark, *write_tasks)))
    return Tables(tables.spark, FrameSource(**snapshots))


def with_materialized_playbacks(tables: Tables, *date_ranges: DateRange) -> Tables:
    """Return the inputs with playbacks limited to `date_ranges`, for reuse across reports.

    Filtering playbacks by day requires a full table scan, so the result is materialized once in the
    shared directory. `device` is dropped because no report uses it. Other tables are not copied.
    """
    source_dfs = {table: getattr(tables, table) for table in SCHEMAS}
    playbacks = filter_played_within(tables.activity, *date_ranges).drop("device")
    source_dfs["activity"] = materialize(playbacks, "report-playbacks")
    return Tables(tables.spark, FrameSource(**source_dfs))


def read_extract(store: Store, table: str) -> DataFrame:
    """Read an extract, with only the columns that came from the source."""
    return store.read(table, _EXTRACT_SCHEMAS[table])


def profile_extracts(store: Store) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the stored extracts."""
    profiles = [
        _profile_columns(read_extract(store, table), table)
        for table in _EXTRACT_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, profiles)


def _check_target_is_not_source(tables: Tables, store: Store) -> None:
    if not isinstance(tables.source, FileSource):
        return
    paths = (tables.source.folder, store.root)
    if len({FileSystem(store.spark, path).qualified(path) for path in paths}) == 1:
        raise InputError(
            f"{store.root} is the source and cannot also take the extracts"
        )


def _cluster_by_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the day column and cluster rows by it to enable data skipping on read."""
    day_col = DAY_COLUMNS[timestamp_col]
    dated_df = df.withColumn(day_col, to_date(timestamp_col))
    return dated_df.hint("rebalance", day_col).sortWithinPartitions(day_col)


def _profile_columns(df: DataFrame, table: str) -> DataFrame:
    stats_sql = ", ".join(
        f"('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,"
        f" count(DISTINCT {name}) AS distinct_count)"
        for name in df.columns
    )
    counts = df.agg(expr(f"array({stats_sql}) AS counts"))
    return counts.select(lit(table).alias("table_name"), inline("counts"))
