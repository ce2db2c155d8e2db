"""Build duplicate groups from the links found in each cell of a similarity join.

A node represents all rows with identical content. Instead of emitting pairs, a cell emits one row
per node: the number of rows it links to and the smallest node reachable from it within the cell.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reeltally.plans.workspace import materialize

LINK_SUMMARY_SCHEMA = "node long, target long, links long"


def summarize_cell_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate a cell's links (unique index pairs into `nodes`) to `LINK_SUMMARY_SCHEMA` rows."""
    links = np.bincount(left, copies[right], len(nodes))
    links += np.bincount(right, copies[left], len(nodes))
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    root = np.arange(len(node_ids))
    left, right = inverse[left], inverse[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    linked = links > 0
    columns = [
        nodes[linked],
        node_ids[root[inverse]][linked],
        links[linked].astype(np.int64),
    ]
    return pa.record_batch(columns, names=["node", "target", "links"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Edges must satisfy `node` > `target`. Each iteration makes a node's smallest neighbour its
    parent, redirects that edge to the grandparent, and rewires all other edges to the parents of
    their endpoints. Path lengths halve, the edge count never grows, and each iteration reads
    materialized tables. Adaptive query execution splits the skewed partitions of high-degree nodes.
    """
    edges = materialize(edges.select("node", "target").distinct(), "edges")
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("target").alias("parent")), "parents"
        )
        joined = edges.join(parents, "node")
        joined = joined.join(parents.toDF("target", "beyond"), "target", "left")
        is_parent_edge = col("target") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("beyond", "target")
        rewired = joined.filter(src != dst).select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("target"),
            (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
        )
        rewired = materialize(rewired, "edges")
        edges = rewired.drop("moved")
        if rewired.filter("moved").isEmpty():
            return edges.toDF("node", "root")


def assign_components(nodes: DataFrame, link_summary: DataFrame) -> DataFrame:
    """Add component columns to materialized nodes that have `node`, `first_id` and `copies`.

    `component` is the smallest node in the component, and `component_id` the smallest `first_id`.
    `n_links` counts the node's other copies plus all copies of its direct neighbours.
    """
    link_summary = materialize(link_summary, "findings")
    roots = connected_components(link_summary.filter("node != target"))
    combined = nodes.select("node", "first_id").unionByName(
        roots, allowMissingColumns=True
    )
    combined = combined.unionByName(
        link_summary.select("node", "links"), allowMissingColumns=True
    )
    linked = combined.groupBy("node").agg(
        F.min("first_id").alias("first_id"),
        coalesce(F.min("root"), "node").alias("root"),
        F.sum("links").alias("links"),
    )
    linked = materialize(linked.filter(col("links").isNotNull()), "linked")
    labels = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("least")), "labels"
    )
    labelled = nodes.join(linked.drop("first_id").join(labels, "root"), "node", "left")
    grouped = labelled.select(
        *nodes.columns,
        coalesce("root", "node").alias("component"),
        coalesce("least", "first_id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return materialize(grouped, "groups")
