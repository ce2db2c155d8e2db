"""Pre-cluster large near-duplicate groups for Jaccard joins that need components, not every link.

Comparing all pairs in such a group is quadratic, so members are first compared with a few leaders.
The nodes connected by these exact links form a cluster (the `crowd` column). Additional links
within a cluster cannot change the components, so the full search skips exactly those pairs. A poor
choice of leaders affects run time but never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
)

from reeltally.llm.components import connected_components
from reeltally.plans.workspace import materialize

# Sentinel `crowd` value for nodes that belong to no cluster.
UNCLUSTERED = -1

_LEADERS_PER_NODE = 8
_LEADERS_SHARD = -1


def assign_leader_cells(shards: DataFrame, min_size: int) -> DataFrame | None:
    """Return the cells that pair each shard with its nodes' leaders, or None if no leaders exist.

    Nodes are bucketed by MinHash of their lists, and each bucket of at least `min_size` nodes gets
    a pseudo-random leader. A query only matches smaller nodes, so each shard has two cells, one
    per query direction.
    """

    def minhash_entry(seed: int) -> Column:
        key = array_min(
            transform("lists", lambda list_id: xxhash64(lit(seed), list_id))
        )
        return struct(key.alias("key"), xxhash64(lit(seed), "node").alias("lot"))

    minhash_entries = array(*map(minhash_entry, range(_LEADERS_PER_NODE)))
    buckets = shards.select("shard", "node", inline(minhash_entries))
    leaders = buckets.groupBy("key").agg(
        min_by("node", "lot").alias("leader"), count("*").alias("led")
    )
    leaders = materialize(leaders.filter(col("led") >= min_size), "leaders")
    if leaders.isEmpty():
        return None

    def assign_cell(node_col: str, query_from_leaders: bool) -> Column:
        shard = col("shard")
        leader_shard = lit(_LEADERS_SHARD).cast("long")
        query, index = (
            (leader_shard, shard) if query_from_leaders else (shard, leader_shard)
        )
        return struct(
            query.alias("query_shard"),
            index.alias("index_shard"),
            col(node_col).alias("node"),
            lit(query_from_leaders == (node_col == "leader")).alias("is_query"),
        )

    cells = array(
        *(assign_cell(c, swap) for c in ("node", "leader") for swap in (False, True))
    )
    return materialize(
        buckets.join(leaders, "key").select(inline(cells)).distinct(), "seats"
    )


def assign_clusters(
    nodes: DataFrame, link_summary: DataFrame, min_size: int
) -> DataFrame:
    """Set `crowd` to each node's component root, for components of at least `min_size` nodes.

    `link_summary` must be materialized.
    """
    roots = connected_components(link_summary.filter("node != target")).distinct()
    large = roots.groupBy("root").count().filter(col("count") + 1 >= min_size)
    large = materialize(large.select("root"), "crowds")
    members = (
        roots.join(large, "root")
        .select("node", "root")
        .union(large.select("root", "root"))
    )
    joined = nodes.join(
        materialize(members.toDF("node", "root"), "members"), "node", "left"
    )
    return joined.withColumn("crowd", coalesce("root", lit(UNCLUSTERED))).drop("root")


def meet_across_crowds(queries: DataFrame, indexed: DataFrame) -> DataFrame:
    """Join on `list` without generating intra-cluster pairs."""
    targets = indexed.select("list", "index_crowd").distinct()
    keep = (col("query_crowd") != col("index_crowd")) | (
        col("index_crowd") == UNCLUSTERED
    )
    return (
        queries.join(targets, "list")
        .filter(keep)
        .join(indexed, ["list", "index_crowd"])
    )
