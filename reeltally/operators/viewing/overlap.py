"""Audience overlap between titles.

Shared viewer counts form the co-occurrence matrix of the user-by-title matrix. It is computed in
tiles: titles are hashed into blocks, and each task counts a block pair for one bucket of users.
Only title arrays and partial aggregates are shuffled, never per-user title pairs. This limits skew:
a user who played everything is spread across all tiles, and a popular title across all buckets.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reeltally.plans.skew import join_lookup
from reeltally.plans.workspace import materialize

# Target number of title co-occurrences counted per task.
COUNTS_PER_TASK = 50_000_000


def compute_audience_overlap(
    activity: DataFrame, titles: DataFrame, places: int = 10, block_titles: int = 512
) -> DataFrame:
    """Return the top `places` other titles by audience similarity for each catalog title.

    An audience is the set of users who ever started the title, and `similarity` is the exact
    Jaccard index of two audiences. Ties are broken by most `shared_viewers`, then by lowest id.
    Pairs with no shared viewers are omitted. `block_titles` is the target block size: its square
    bounds the number of counters per tile, and it does not affect the result.
    """
    playbacks = activity.filter("user_id IS NOT NULL AND play_start IS NOT NULL")
    catalog = titles.select("title_id").distinct()
    catalog_playbacks = join_lookup(
        playbacks.select("user_id", "title_id"), catalog, "title_id", "inner"
    )
    # Each user's title set is bounded by the catalog size, regardless of their playback count.
    histories = catalog_playbacks.groupBy("user_id").agg(
        collect_set("title_id").alias("titles")
    )
    histories = materialize(histories, "histories")
    audiences = (
        histories.select(
            size("titles").alias("played"), explode("titles").alias("title_id")
        )
        .groupBy("title_id")
        .agg(count("*").alias("viewers"), F.sum(col("played") - 1).alias("meetings"))
    )
    audiences = materialize(audiences, "audiences")
    num_titles, num_ordered_pairs = audiences.agg(count("*"), F.sum("meetings")).first()

    num_blocks = max(1, math.ceil(num_titles / block_titles))
    shuffle_partitions = int(
        activity.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, math.ceil((num_ordered_pairs or 0) / 2 / COUNTS_PER_TASK)
    )
    symmetric_pairs = _count_shared_viewers(
        _build_block_pairs(histories, num_blocks, num_partitions)
    ).selectExpr(
        "stack(2, one, other, other, one) AS (title_id, other_title_id)",
        "shared_viewers",
    )

    audience_sizes = audiences.select("title_id", "viewers")
    union_size = col("viewers") + col("other_viewers") - col("shared_viewers")
    rank_window = Window.partitionBy("title_id").orderBy(
        desc("similarity"), desc("shared_viewers"), "other_title_id"
    )
    return (
        symmetric_pairs.join(audience_sizes, "title_id")
        .join(audience_sizes.toDF("other_title_id", "other_viewers"), "other_title_id")
        .withColumn("similarity", col("shared_viewers") / union_size)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("title_id", "place", "other_title_id", "shared_viewers", "similarity")
    )


def _build_block_pairs(
    histories: DataFrame, num_blocks: int, num_partitions: int
) -> DataFrame:
    """Pair each user's title blocks (`low` <= `high`) and repartition by tile and user bucket."""

    def get_block_id(title_id: Column) -> Column:
        return pmod(xxhash64(title_id), num_blocks)

    def build_block(block_id: Column) -> Column:
        titles_in_block = F.filter(
            "titles", lambda title_id: get_block_id(title_id) == block_id
        )
        return struct(block_id.alias("block"), titles_in_block.alias("titles"))

    user_blocks = transform(
        sort_array(array_distinct(transform("titles", get_block_id))), build_block
    )
    remaining_blocks = F.slice("parts", col("position") + 1, num_blocks)
    num_buckets = math.ceil(num_partitions / math.comb(num_blocks + 1, 2))
    tile_id = expr("high.block * (high.block + 1) div 2 + low.block")
    partition_id = pmod(
        tile_id * num_buckets + pmod(xxhash64("user_id"), num_buckets), num_partitions
    )
    return (
        histories.select("user_id", user_blocks.alias("parts"))
        .select("*", posexplode("parts").alias("position", "low"))
        .select("user_id", "low", explode(remaining_blocks).alias("high"))
        .repartitionById(num_partitions, partition_id.cast("int"))
    )


def _count_shared_viewers(block_pairs: DataFrame) -> DataFrame:
    """Count shared viewers for each unordered title pair (`one`, `other`) that has any."""
    return (
        block_pairs.withColumn("one", explode("low.titles"))
        .withColumn("other", explode("high.titles"))
        .filter("low.block < high.block OR one < other")
        .groupBy("one", "other")
        .agg(count("*").alias("shared_viewers"))
    )
