"""Join helpers for skewed keys and inputs of very different sizes.

A shared account or a popular title can make up a large fraction of all rows. Most operators avoid
this skew by aggregating before they join. These helpers are for steps that must keep every row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit

# Keys with fewer rows than this are small enough for a single task.
HOT_KEY_ROWS = 20_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the non-null hot keys of an integer column, using a single scan of that column.

    The result only selects between two exact execution paths; it never affects which rows are kept.
    """
    counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    hot_key_counts = counts.filter(col("count") >= HOT_KEY_ROWS).orderBy(
        desc("count"), key
    )
    return [row[key] for row in hot_key_counts.limit(MAX_HOT_KEYS).collect()]


def is_in_null_safe(key: str, values: list[int]) -> Column:
    """Return an IN predicate for an integer column that evaluates to false for nulls."""
    if not values:
        return lit(False)
    return expr(f"{key} IS NOT NULL AND {key} IN ({', '.join(map(str, values))})")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, without shuffling a hot key's rows to one task.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, rows with a
    hot or null key are broadcast-joined to at most `MAX_HOT_KEYS` lookup rows, and only the
    remaining, evenly distributed rows are shuffled.
    """
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    is_hot = is_in_null_safe(key, find_hot_keys(rows, key))
    is_hot_or_null = is_hot | col(key).isNull()
    broadcast_joined = rows.filter(is_hot_or_null).join(
        broadcast(lookup.filter(is_hot)), key, how
    )
    return broadcast_joined.unionByName(
        rows.filter(~is_hot_or_null).join(lookup, key, how)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` to those matching `keys`, when cheap, ahead of a join or aggregation.

    If `keys` fits the broadcast threshold, the scan is filtered with a null-safe semi join.
    Otherwise all rows are returned, so the downstream step must still match on the keys.
    """
    if not _fits_broadcast(keys):
        return rows
    renamed_keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
    join_condition = " AND ".join(f"{name} <=> wanted_{name}" for name in keys.columns)
    return rows.join(broadcast(renamed_keys), expr(join_condition), "left_semi")


def _fits_broadcast(rows: DataFrame) -> bool:
    """Compare Spark's size estimate with `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
