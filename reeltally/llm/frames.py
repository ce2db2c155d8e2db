"""DataFrame helpers shared by several operators."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reeltally.plans.workspace import materialize

# A broadcast table of this many 64-bit keys takes about 100 MB.
BROADCAST_KEYS = 2_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def restoring_settings(spark: SparkSession) -> Iterator[None]:
    """Restore the session settings these helpers change on exit, even if the block raises."""
    names = (_BATCH_BYTES_SETTING, _SHUFFLE_CLEANUP_SETTING)
    original_conf = {name: spark.conf.get(name, None) for name in names}
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a size.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 << 20))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each step's shuffle files once it is materialized.

    They would otherwise stay on executor disks until a later garbage collection.
    """
    with restoring_settings(spark):
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        yield


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to which of them are null."""
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash uniformly to [0, 1). Unlike `rand`, this is stable across task retries."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)


def estimate_num_partitions(
    rows: DataFrame, total_work: int, work_per_task: int
) -> int:
    """Return enough partitions to bound work per task, at least `spark.sql.shuffle.partitions`."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(total_work / work_per_task))


def with_unique_id(rows: DataFrame, column: str, label: str) -> DataFrame:
    """Add a unique row ID that is consecutive within each partition.

    The result is materialized so that the IDs stay stable if an executor is lost.
    """
    return materialize(rows.withColumn(column, monotonically_increasing_id()), label)


def with_position(
    sorted_df: DataFrame, column: str, label: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number in the current row order, restarting for each `within` group.

    A group's rows must be contiguous within each partition. Unlike a window function, this does not
    shuffle a group into one task: partitions are numbered independently, then offset by the
    preceding row counts.
    """
    df = with_unique_id(sorted_df, column, label)
    key = unique_column_name(df, "run")
    offset = unique_column_name(df, "shift")
    # The upper bits of a row ID hold its partition ID.
    run = struct(*within, shiftright(column, 33).alias(column))
    runs = df.groupBy(run.alias("run")).agg(
        F.min(column).alias("first"), count("*").alias("rows")
    )
    window = Window.partitionBy(*(col("run")[name] for name in within)).orderBy("first")
    offsets = runs.select(
        "run", F.sum("rows").over(window) - col("rows") - col("first")
    )
    joined = df.join(materialize(offsets.toDF(key, offset), "offsets"), run == col(key))
    return joined.withColumn(column, col(column) + col(offset)).drop(key, offset)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of one or two 64-bit columns if it is small enough.

    Tables of up to `BROADCAST_KEYS` rows are broadcast to avoid shuffling the wide side of a join.
    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join wide rows against a materialized table of one 64-bit key column."""
    name = unique_column_name(rows, "key")
    return rows.join(broadcast_if_small(keys.toDF(name)), key == col(name), how)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
