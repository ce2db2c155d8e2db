"""Sequential pattern mining for frequent paths of consecutively played titles.

Every subpath of a frequent path is also frequent (the Apriori property). Once the frequent paths of
n titles are known, paths of up to 2n titles can be built from their consecutive occurrences alone.
Each pass therefore doubles the path length on a rapidly shrinking table. Path length is not capped.

Sequences are stored as one row per position and processed in overlapping chunks, never collected
whole, so even a user with a third of all playbacks is distributed across as many tasks as needed.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from reeltally.functions.dates import time_bucket
from reeltally.plans.skew import find_hot_keys, is_in_null_safe, join_lookup
from reeltally.plans.workspace import materialize

# Width of the time slots in which a hot user's playbacks are sorted independently.
_SLOT_SECONDS = 3600

CHUNK_POSITIONS = 4096


def build_title_sequences(activity: DataFrame) -> DataFrame:
    """Build each user's `title_id` sequence with a 1-based `position`, collapsing adjacent repeats.

    Playbacks are ordered by start time, then title id. Most users need a single shuffle. Hot users,
    with too many playbacks for one task, are numbered per hour and then offset by preceding hours.
    """
    playbacks = activity.select("user_id", "title_id", "play_start").dropna()
    hot_users = find_hot_keys(playbacks, "user_id")
    is_hot_user = is_in_null_safe("user_id", hot_users)
    sequences = _assign_positions(playbacks.filter(~is_hot_user), "user_id")
    if not hot_users:
        return sequences
    hot_playbacks = playbacks.filter(is_hot_user).withColumn(
        "slot", time_bucket(col("play_start"), _SLOT_SECONDS)
    )
    return sequences.unionByName(
        _merge_slot_sequences(_assign_positions(hot_playbacks, "user_id", "slot"))
    )


def mine_viewing_paths(
    activity: DataFrame, min_viewers: int = 5, min_share: float = 1e-4
) -> DataFrame:
    """Find all frequent paths of two or more titles in the output of `build_title_sequences`.

    A path needs at least `min_viewers` distinct users and `min_share` of all users with a sequence.
    Its `confidence` is its viewer count divided by that of its prefix (all but the last title).
    """
    sequences = materialize(build_title_sequences(activity), "sequences")
    paths = mine_frequent_paths(sequences, min_viewers, min_share)
    prefixes = paths.selectExpr("path AS beginning", "viewers AS beginning_viewers")
    return (
        paths.withColumn("beginning", F.slice("path", 1, size("path") - 1))
        .join(prefixes, "beginning")
        .selectExpr(
            "array_join(CAST(path AS array<string>), '>') AS path",
            "size(path) AS path_length",
            "element_at(path, -1) AS next_title_id",
            "viewers",
            "viewers / beginning_viewers AS confidence",
        )
    )


def _assign_positions(playbacks: DataFrame, *within: str) -> DataFrame:
    playback_window = Window.partitionBy(*within).orderBy("play_start", "title_id")
    return (
        playbacks.withColumn("previous", lag("title_id").over(playback_window))
        .filter("NOT title_id <=> previous")
        .select(
            *within,
            row_number().over(playback_window).cast("bigint").alias("position"),
            "title_id",
        )
    )


def _merge_slot_sequences(slot_sequences: DataFrame) -> DataFrame:
    """Renumber positions across slots, deduplicating titles repeated at a slot boundary."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    repeat_flag = col("first").eqNullSafe(lag("last").over(user_window)).cast("int")
    slot_stats = (
        slot_sequences.groupBy("user_id", "slot")
        .agg(
            count("*").alias("titles"),
            min_by("title_id", "position").alias("first"),
            max_by("title_id", "position").alias("last"),
        )
        .withColumn("repeats", repeat_flag)
        .withColumn("reached", F.sum(col("titles") - col("repeats")).over(user_window))
    )
    return (
        slot_sequences.join(slot_stats, ["user_id", "slot"])
        .filter("position > repeats")
        .selectExpr("user_id", "reached - titles + position AS position", "title_id")
    )


def mine_frequent_paths(
    sequences: DataFrame, min_viewers: int, min_share: float
) -> DataFrame:
    """Find each frequent `path` and its `viewers` in materialized sequences, including single titles."""
    num_users = sequences.filter("position = 1").count()
    min_support = max(min_viewers, math.ceil(num_users * Fraction(str(min_share))))
    candidates = sequences.select(
        "user_id", "position", array("title_id").alias("path")
    )
    results, previous_length, length = [], 0, 1
    while True:
        frequent_paths = materialize(
            _count_frequent_prefixes(candidates, previous_length, min_support), "paths"
        )
        results.append(frequent_paths)
        is_full_length = size("path") == length
        frequent_keys = frequent_paths.filter(is_full_length).select(_path_key())
        if frequent_keys.isEmpty():
            return reduce(DataFrame.unionByName, results)
        # Hash collisions are harmless: they only retain a few extra candidates.
        keyed_candidates = candidates.filter(is_full_length).select("*", _path_key())
        occurrences = join_lookup(
            keyed_candidates, frequent_keys, "path_key", "left_semi"
        ).drop("path_key")
        candidates = materialize(_extend_paths(occurrences, length), "reaches")
        previous_length, length = length, 2 * length


def _path_key() -> Column:
    return xxhash64("path").alias("path_key")


def _count_frequent_prefixes(
    candidates: DataFrame, previous_length: int, least: int
) -> DataFrame:
    """Count viewers per prefix longer than `previous_length`, using `least` as the minimum support."""
    return (
        candidates.withColumn(
            "length", explode(sequence(lit(previous_length + 1), size("path")))
        )
        .groupBy(F.slice("path", 1, col("length")).alias("path"))
        .agg(count_distinct("user_id").alias("viewers"))
        .filter(col("viewers") >= least)
    )


def _extend_paths(places: DataFrame, length: int) -> DataFrame:
    """Extend each path occurrence with the last titles of up to `length` consecutive successors.

    The leading rows of each chunk are replicated to the previous chunk so that paths can cross
    chunk boundaries. Occurrences that cannot be extended are dropped.
    """
    chunk_size = max(CHUNK_POSITIONS, length)
    primary_chunk_sql = f"position div {chunk_size:d}"
    chunk_ids_sql = f"sequence(greatest(position - {length:d}, 0) div {chunk_size:d}, {primary_chunk_sql})"
    lookahead_window = (
        Window.partitionBy("user_id", "chunk")
        .orderBy("position")
        .rowsBetween(1, length)
    )
    step = struct("position", element_at("path", -1).alias("title_id"))
    consecutive_steps = F.filter(
        "ahead", lambda x, i: x["position"] == col("position") + i + 1
    )
    return (
        places.withColumn("chunk", explode(expr(chunk_ids_sql)))
        .withColumn("ahead", collect_list(step).over(lookahead_window))
        .filter(f"chunk = {primary_chunk_sql}")
        .select(
            "user_id",
            "position",
            concat("path", consecutive_steps["title_id"]).alias("path"),
        )
        .filter(size("path") > length)
    )
