"""State storage for incremental jobs that process numbered batches.

Each batch writes to its own directories and reads only those of earlier batches. Batches are
therefore idempotent: rerunning one, whether it completed or failed partway, produces the same
state. Output tables are derived from this state and are never read back as their own input.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, trunc, xxhash64, year

from reeltally.functions.numbers import sum_columns
from reeltally.plans.skew import prefilter_by_keys
from reeltally.sinks.store import Store

# Number of equal-length segments merged by each compaction.
_COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class Journal:
    """A log of the rows each batch added, stored as `<table>/batches=<first>-<last>/<partition>`.

    Each batch writes its own segment. Every fourth batch also compacts the last four into one
    segment, every sixteenth the last sixteen, and so on. A reader therefore needs at most three
    segments per compaction level, computes their paths from the batch IDs, and opens only the
    requested partitions. Each row is rewritten once per level. Superseded segments are retained
    but no longer read.

    Attributes:
        schema: The schema as a DDL string, with the partition column last.
        partition: Optional partition column with bounded cardinality, such as a day.
        fold: Optional transformation applied during compaction, such as aggregating to sums.
    """

    store: Store
    table: str
    schema: str
    partition: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    def length(self) -> int:
        """Return the number of committed batches."""
        return len(self.store.marks(f"{self.table}_entries"))

    def partitions(self, before: int) -> set[str]:
        """Return the partitions, such as `day=2024-11-09`, of batches with IDs below `before`."""
        return {
            partition_dir
            for segment in _runs(0, before)
            for partition_dir in self._folders(segment)
        }

    def read(
        self,
        partitions: Collection[str] | None = None,
        before: int | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Read the journal, optionally limited to `partitions` and batches in `[since, before)`."""
        return self._read(
            _runs(since, self.length() if before is None else before), partitions
        )

    def entry(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self.read(before=batch_id + 1, since=batch_id)

    def record(self, batch_id: int, df: DataFrame) -> list[str]:
        """Write `df` as the batch's entry and return the affected partitions.

        If a batch is rewritten with different rows, all later batches must be rewritten too.
        """
        end, length = batch_id + 1, 1
        batch_segment = range(batch_id, end)
        self._write(batch_segment, df)
        while end % (length * _COMPACTION_FAN_IN) == 0:
            merged_segment = range(end - length * _COMPACTION_FAN_IN, end)
            merged_df = self._read(
                [range(start, start + length) for start in merged_segment[::length]],
                None,
            )
            self._write(
                merged_segment, self.fold(merged_df) if self.fold else merged_df
            )
            length *= _COMPACTION_FAN_IN
        self.store.mark(f"{self.table}_entries", str(batch_id))
        return self._folders(batch_segment)

    def record_unseen(self, batch_id: int, df: DataFrame) -> list[str]:
        """Deduplicate `df` within the batch and against earlier batches, then record it."""
        existing_df = self.read(
            get_affected_partitions(df, self.partition) if batch_id else [],
            before=batch_id,
        )
        return self.record(batch_id, find_new_rows(df, existing_df))

    def _path(self, segment: range) -> str:
        return f"{self.table}/batches={segment[0]}-{segment[-1]}"

    def _folders(self, segment: range) -> list[str]:
        return self.store.folders(self._path(segment), "*=*")

    def _write(self, segment: range, df: DataFrame) -> None:
        self.store.replace(
            self._path(segment), df, [self.partition] if self.partition else []
        )

    def _read(
        self, segments: Sequence[range], partitions: Collection[str] | None
    ) -> DataFrame:
        segment_dfs = [
            self.store.read(self._path(segment), self.schema, partitions)
            for segment in segments
        ]
        if not segment_dfs:
            return self.store.read(self.table, self.schema, [])
        return reduce(DataFrame.unionByName, segment_dfs)


def _runs(start: int, end: int) -> list[range]:
    """Return the fewest stored segments that cover the batch range `[start, end)`."""
    segments = []
    while start < end:
        length = 1
        while (
            start % (length * _COMPACTION_FAN_IN) == 0
            and start + length * _COMPACTION_FAN_IN <= end
        ):
            length *= _COMPACTION_FAN_IN
        segments.append(range(start, start + length))
        start += length
    return segments


def user_bucket(store: Store) -> Column:
    """Return the hash bucket column used to partition state that is looked up by `user_id`."""
    return pmod(xxhash64("user_id"), store.user_buckets).cast("int").alias("bucket")


def get_affected_partitions(df: DataFrame, column: str) -> list[str]:
    """Return the partition directories for the rows in `df`. `column` needs bounded cardinality."""
    values = df.select(col(column).cast("string")).distinct().collect()
    return [f"{column}={value}" for (value,) in values]


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, using null-safe equality."""
    df = df.distinct()
    existing_df = prefilter_by_keys(existing_df, df)
    return df.join(
        existing_df,
        [df[name].eqNullSafe(existing_df[name]) for name in df.columns],
        "anti",
    )


def find_new_user_days(
    store: Store, table: str, batch_id: int, df: DataFrame, partition_grain: str
) -> DataFrame:
    """Record and return the (`user_id`, `day`) pairs first seen in this batch.

    Counting these pairs makes an exact distinct count additive across batches.

    Args:
        partition_grain: The period that stored pairs are partitioned by, 'week' or 'month'.
    """
    journal = Journal(store, table, "user_id bigint, day date, period date", "period")
    user_days_df = df.select(
        "user_id", "day", trunc("day", partition_grain).alias("period")
    ).dropna()
    journal.record_unseen(batch_id, user_days_df)
    return journal.entry(batch_id).drop("period")


def add_to_totals(
    store: Store, table: str, batch_id: int, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's changes to running totals and return the new totals.

    All non-key columns are summed. Each batch writes a full snapshot, so the keys should be
    calendar periods. Batch IDs must be consecutive, starting at 0.
    """
    previous_snapshot = f"{table}/batch={batch_id - 1}"
    if batch_id > 0 and not store.exists(previous_snapshot):
        raise FileNotFoundError(
            f"batch {batch_id} needs the totals in {store.path(previous_snapshot)}"
        )
    sum_exprs = sum_columns(*(name for name in changes_df.columns if name not in keys))
    schema = changes_df.groupBy(*keys).agg(*sum_exprs).schema
    totals_df = (
        store.read(previous_snapshot, schema)
        .unionByName(changes_df)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return store.replace_and_read(f"{table}/batch={batch_id}", totals_df)


def publish_summary(store: Store, table: str, df: DataFrame, date_column: str) -> None:
    """Overwrite a summary table that has one row per calendar period.

    The table is partitioned by year so that readers see the old rows until the new ones are written.
    """
    store.replace_partitions(table, df.withColumn("year", year(date_column)), ["year"])
