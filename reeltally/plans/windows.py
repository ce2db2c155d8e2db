"""Window function helpers shared across operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

# The sorts and aggregations around a window use about 0.5 KB of task memory per row.
ROWS_PER_TASK = 500_000


def estimate_window_partitions(rows: DataFrame) -> int:
    """Estimate partitions for a per-user window over `rows` or their aggregates, using one count.

    Spark sizes a shuffle by compressed bytes and never exceeds the configured partition count,
    which can leave each task sorting millions of rows. An explicit partition count is not
    coalesced, so larger inputs produce more tasks instead of larger ones.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def unpartitioned_window() -> WindowSpec:
    """Return a window over the whole table, which Spark evaluates in a single task.

    Use it only on tables already aggregated to a calendar grain, such as one row per day or per
    cohort and month. Their size depends on the length of the history, not on the data volume.
    """
    return Window.partitionBy()


def preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    """Set the frame of an ordered window to all rows before the current row."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_sum(
    rows: DataFrame, value: str, order: str, chunk: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the `running_sum` of a column without sorting more than one chunk in any task.

    Each chunk is summed independently and offset by the total of the preceding chunks.

    Args:
        order: Sort column, which must be unique within a chunk.
        chunk: Coarser column with the same sort order, such as the day for minute-level rows.
        within: Partition columns; the sum restarts for each combination of their values.
    """
    keys = [*within, chunk]
    # Apply the join's implied not-null filter up front, so that both sides share the same subplan
    # and `rows` is computed once.
    rows = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    preceding_chunks_window = preceding_rows_window(
        Window.partitionBy(*within).orderBy(chunk)
    )
    offsets = (
        rows.groupBy(*keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *keys,
            coalesce(F.sum("total").over(preceding_chunks_window), lit(0)).alias(
                "running_sum"
            ),
        )
    )
    chunk_running_sum = F.sum(value).over(Window.partitionBy(*keys).orderBy(order))
    return rows.join(offsets, keys).withColumn(
        "running_sum", col("running_sum") + chunk_running_sum
    )


def is_first_row_for_user(group_keys: Sequence[str], order: Sequence[str]) -> Column:
    """Flag each user's first row in each group. Rows with a null `user_id` are never flagged.

    Summing the flags gives an exact distinct user count. Groupings with the same order share a
    sort, and all orders share a shuffle. A user's rows are processed in a single task, so they
    must already be aggregated to the finest grain. Each sort buffers all rows of its task, so
    first repartition by user, taking the partition count from `estimate_window_partitions`.

    Args:
        group_keys: Columns or SQL expressions that define a group; all must be non-null.
        order: Sort order in which the rows of each group are adjacent.
    """
    over_clause = f"OVER (PARTITION BY user_id ORDER BY {', '.join(order)})"
    key_changes = [f"{key} != lag({key}) {over_clause}" for key in group_keys]
    is_group_start = " OR ".join([f"row_number() {over_clause} = 1", *key_changes])
    return expr(f"user_id IS NOT NULL AND ({is_group_start})")
