"""Incremental batch processing by source arrival time (`recorded_at`)."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, size

from reeltally.functions.dates import wall_clock
from reeltally.plans.pruning import filter_recorded_since
from reeltally.sinks.store import Store
from reeltally.sources.tables import FrameSource, Tables

_WATERMARK_FORMAT = "%Y-%m-%dT%H-%M-%S.%f"


@dataclass(frozen=True)
class Batch:
    """A batch of rows with `recorded_at` in [`start`, `end`). Either side may be unbounded.

    Rows with a null `recorded_at` can arrive at any time. They belong to the open-ended batch,
    which is reprocessed on every run.
    """

    number: int
    start: datetime | None
    end: datetime | None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows in this batch."""
        recorded_at = col("recorded_at")
        if self.end is not None:
            filtered_df = (
                df if self.start is None else filter_recorded_since(df, self.start)
            )
            return filtered_df.filter(recorded_at < wall_clock(self.end))
        if self.start is None:
            return df
        # Null timestamps can be in any file, so one full scan finds both those and the recent rows.
        return df.filter(recorded_at.isNull() | (recorded_at >= wall_clock(self.start)))


class _BatchCommit(NamedTuple):
    """Commit record for a batch. `rows` is its source row count at the time it was applied."""

    sequence: int
    end: datetime
    rows: int


def filter_arrived_before(tables: Tables, cutoff: datetime) -> Tables:
    """Return the input tables as of `cutoff`, keeping all rows with a null arrival time."""
    tables = tables.needing("recorded_at")
    has_arrived = isnull("recorded_at") | (col("recorded_at") < wall_clock(cutoff))
    source = FrameSource(
        users=tables.users,
        payments=tables.payments.filter(has_arrived),
        commissions=tables.commissions,
        activity=tables.activity.filter(has_arrived),
        titles=tables.titles,
    )
    return Tables(tables.spark, source)


def apply_new_batches(
    store: Store,
    job_name: str,
    cutoffs: Iterable[datetime],
    tables: Sequence[DataFrame],
    apply_batch: Callable[[Batch], None],
) -> None:
    """Apply batches in order, from the first that is uncommitted or whose row count has changed.

    Each cutoff closes a batch, whose end time and row count are committed to the store once it is
    applied. Data can arrive late for any cutoff, so every run recounts the closed batches, reading
    only `recorded_at`. Rows after the last cutoff form an open-ended batch. `apply_batch` must be
    idempotent, overwriting any previous output for the same batch number.
    """
    markers = store.marks(job_name)
    commits = {commit.end: commit for commit in map(_parse_commit_marker, markers)}
    batch_ends = sorted(
        {
            *commits,
            *(cutoff for cutoff in cutoffs if not commits or cutoff > max(commits)),
        }
    )
    row_counts = _count_rows_per_batch(tables, batch_ends)
    start = None
    prev_sequence = -1
    sequence_counter = count(len(markers))
    for batch_number, end in enumerate(batch_ends):
        commit = commits.get(end)
        # Each batch depends on earlier ones, so reprocessing one invalidates all later batches.
        if (
            not commit
            or commit.rows != row_counts[batch_number]
            or commit.sequence < prev_sequence
        ):
            apply_batch(Batch(batch_number, start, end))
            commit = _BatchCommit(next(sequence_counter), end, row_counts[batch_number])
            store.mark(
                job_name,
                f"{commit.sequence:09}_{end.strftime(_WATERMARK_FORMAT)}_{commit.rows}",
            )
        start, prev_sequence = end, commit.sequence
    apply_batch(Batch(len(batch_ends), start, None))


def _parse_commit_marker(name: str) -> _BatchCommit:
    sequence, end, row_count = name.split("_")
    return _BatchCommit(
        int(sequence), datetime.strptime(end, _WATERMARK_FORMAT), int(row_count)
    )


def _count_rows_per_batch(
    tables: Sequence[DataFrame], batch_ends: Sequence[datetime]
) -> Counter:
    """Return row counts across all tables, keyed by batch number."""
    if not batch_ends:
        return Counter()
    arrival_times = reduce(
        DataFrame.union, (table.select("recorded_at").dropna() for table in tables)
    )
    preceding_ends = F.filter(
        array(*map(wall_clock, batch_ends)), lambda end: end <= col("recorded_at")
    )
    return Counter(
        dict(
            arrival_times.groupBy(size(preceding_ends).alias("batch")).count().collect()
        )
    )
