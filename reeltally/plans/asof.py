"""Forward as-of join: match each row to the next event for its key without a many-to-many join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, struct, when

from reeltally.functions.dates import time_bucket
from reeltally.plans.windows import preceding_rows_window

_SLOT_SECONDS = 3600


def with_next_event(
    df: DataFrame, timestamp_col: str, events: DataFrame, key: str
) -> DataFrame:
    """Add the earliest event time at or after `timestamp_col` for each row's `key`, or null.

    `events` contains the key and one timestamp column, whose name is used for the new column.
    Keys and timestamps must be non-null. Rows and events are sorted together in hourly slots, and
    each slot is backfilled with the first event from later slots. A window partition therefore
    holds only one hour of a key's data, or one row per hour, even for a heavily skewed key.
    """
    [event_col] = events.drop(key).columns
    left_rows = df.select(
        key, col(timestamp_col).alias("moment"), struct(*df.columns).alias("row")
    )
    timeline = left_rows.unionByName(
        events.select(key, col(event_col).alias("moment")), allowMissingColumns=True
    ).withColumn("slot", time_bucket(col("moment"), _SLOT_SECONDS))
    first_event = F.min(when(isnull("row"), col("moment")))

    later_slots_window = preceding_rows_window(
        Window.partitionBy(key).orderBy(desc("slot"))
    )
    backfilled_events = (
        timeline.groupBy(key, "slot")
        .agg(first_event.alias("moment"), count("row").alias("rows"))
        .withColumn("moment", F.min("moment").over(later_slots_window))
        .filter("rows > 0 AND moment IS NOT NULL")
        .drop("rows")
    )
    lookahead_window = Window.partitionBy(key, "slot").orderBy(desc("moment"))
    return (
        timeline.unionByName(backfilled_events, allowMissingColumns=True)
        .select("row", first_event.over(lookahead_window).alias(event_col))
        .filter("row IS NOT NULL")
        .select("row.*", event_col)
    )
