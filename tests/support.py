"""Helpers for comparing results with SQL definitions, inspecting plans and simulating crashes."""

import io
import itertools
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from reeltally import FileSource, FrameSource, Store, Tables
from reeltally.definitions import load_sql_definition
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.schemas import SCHEMAS
from tests.datasets import write_table


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""


class CrashingStore(Store):
    """A store over the same root that raises SimulatedCrash after a given number of writes."""

    def __init__(self, store: Store, writes: int) -> None:
        super().__init__(store.spark, store.root)
        self._writes_left = itertools.count(writes, -1)

    def _writer(self, *args):
        if next(self._writes_left) <= 0:
            raise SimulatedCrash("stopped for the test")
        return super()._writer(*args)


class LandingZone:
    """A source directory where one table's rows arrive incrementally, one file at a time."""

    def __init__(self, spark, folder, streaming_table, **static_tables):
        self.folder = folder
        self.followed = streaming_table
        source = FileSource(str(folder), stream_options={"maxFilesPerTrigger": "1"})
        self.tables = Tables(spark, source)
        (folder / streaming_table).mkdir(parents=True)
        for table, rows in static_tables.items():
            write_table(folder / f"{table}.parquet", table, rows)

    def add(self, rows):
        table_dir = self.folder / self.followed
        path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        write_table(path, self.followed, rows)
        return path


def count_table_scans(
    spark, folder: Path, run: Callable[[FrameSource], object]
) -> Counter:
    """Count how many times `run` scans each table in `folder`, across all actions and caches."""
    scans = {table: spark.sparkContext.accumulator(0) for table in SCHEMAS}

    def read_instrumented(table: str) -> DataFrame:
        df = FileSource(str(folder)).read(spark, table)
        accumulator = scans[table]

        def count_scan(partition):
            accumulator.add(1)
            return partition

        return spark.createDataFrame(
            df.rdd.coalesce(1).mapPartitions(count_scan), df.schema
        )

    run(FrameSource(**{table: read_instrumented(table) for table in SCHEMAS}))
    return Counter({table: accumulator.value for table, accumulator in scans.items()})


def crash_before_commit(job_class):
    """Return a job subclass that crashes after writing a micro-batch, before Spark commits it."""

    class Uncommitted(job_class):
        def apply(self, df, batch_id):
            super().apply(df, batch_id)
            raise SimulatedCrash("stopped for the test")

    return Uncommitted


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the data files under `folder`. Spark generates new file names on every write."""
    return set(Path(folder).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def record_writes(monkeypatch) -> list[str]:
    """Return a list that captures the executed plan of every subsequently written DataFrame."""
    plans = []
    original_init = DataFrameWriter.__init__
    stdout_lock = threading.Lock()

    def init_spy(writer, df):
        df.collect()
        with stdout_lock:
            plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return plans


def record_reads(monkeypatch) -> list[str]:
    """Return a list that captures every partition directory subsequently read from a store."""
    paths, original_read = [], Store.read

    def read_spy(store, table, schema, folders=None):
        paths.extend(f"{table}/{folder}" for folder in folders or ())
        return original_read(store, table, schema, folders)

    monkeypatch.setattr(Store, "read", read_spy)
    return paths


def connect_duckdb(folder: Path | str):
    """Open an in-process DuckDB connection with the five tables in `folder` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(folder: Path | str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in `folder` and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def run_sql_definition(folder: Path | str, name: str) -> list[tuple]:
    """Run the named SQL definition against the tables in `folder` and return its rows."""
    return run_sql(folder, load_sql_definition(name))


def assert_matches_definition(
    result_df: DataFrame,
    name: str,
    folder: Path | str,
    settings: Settings = PINNED_SETTINGS,
) -> None:
    """Assert that the columns and rows match the named SQL definition, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_sql_definition(name, settings))
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (True, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (True, float(f"{value:.9g}"))
    return (value is not None, value)


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
