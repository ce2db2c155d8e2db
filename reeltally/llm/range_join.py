"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Pivots partition each label's vectors into Voronoi cells. If x has a match in the cell of pivot p,
the triangle inequality gives d(x, p) <= d(x, nearest pivot) + 2r. The segment to that match also
crosses the hyperplane bisecting the two pivots, so x is within r of it. Only such boundary vectors
are replicated to that cell. Replication between two cells is one-way, so each pair is compared once.

Cells are joined independently. A cell larger than one block is split into tiles of two blocks each,
so a skewed label or a dense cluster becomes many tasks of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.batches import iter_sorted_groups
from reeltally.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarize_cell_links,
    assign_components,
)
from reeltally.llm.frames import with_unique_id, estimate_num_partitions
from reeltally.llm.pivots import map_with_pivots, choose_pivots
from reeltally.llm.vectors import as_matrix, is_valid_vector, squared_distances
from reeltally.plans.workspace import materialize

_CELL_KEYS = ["space", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "left", "right"]
_TILES_PER_TASK = 64

# Allows for floating-point error in pivot distances. It can only add replicas.
_TOLERANCE = 1e-6


def cosine_range_join(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_size: int = 1024,
    max_pivots: int = 1024,
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with equal labels and high cosine similarity.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows with a similarity
    of at least `threshold`), `component_id` (the smallest id in the connected component) and `kept`
    (whether the row has that id).

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite
    element. Vectors of different lengths never link. Duplicate rows link to each other. A row with
    a null id links normally, but never supplies a component id and is not kept. Other columns are
    ignored, and empty input gives empty output.

    Each label gets one pivot per `block_size` distinct vectors, up to `max_pivots`, chosen from a
    sample of about four of its rows per pivot. Neither parameter affects the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    rows = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
    rows = rows.toDF("vec_id", "vector", "label")
    is_valid = col("label").isNotNull() & is_valid_vector(col("vector"))
    hashes = [
        xxhash64(lit(name), "label", "vector").alias(name) for name in ("high", "low")
    ]
    rows = rows.withColumn("digest", when(is_valid, struct(*hashes)))

    distinct = rows.filter(is_valid).groupBy("digest", "label", "vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = with_unique_id(
        distinct.withColumn("length", size("vector")), "node", "vectors"
    )
    radius = math.sqrt(2 - 2 * threshold)
    tiles = _cut_tiles(_assign_cells(nodes, radius, block_size, max_pivots), block_size)
    link_summary = tiles.mapInArrow(
        partial(_join_tiles, threshold=threshold), LINK_SUMMARY_SCHEMA
    )

    components = assign_components(
        nodes.select("node", "digest", "first_id", "copies"), link_summary
    )
    component_id = coalesce("component_id", "vec_id")
    joined = rows.filter(is_valid).join(components, "digest")
    return joined.unionByName(rows.filter(~is_valid), allowMissingColumns=True).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _assign_cells(
    nodes: DataFrame, radius: float, block_size: int, max_pivots: int
) -> DataFrame:
    """Assign each node its `space` (label and vector length) and `cells`, primary cell first."""
    num_pivots = least(ceil(count("*") / block_size), lit(max_pivots)).alias("wanted")
    spaces = nodes.groupBy("label", "length").agg(num_pivots, count("*").alias("rows"))
    spaces = with_unique_id(spaces, "space", "spaces")
    members = nodes.join(spaces, ["label", "length"]).selectExpr(
        "space", "node", "copies", "vector", "digest.high AS lot", "wanted"
    )

    def assign_batch(batch: pa.RecordBatch, pivots: np.ndarray) -> dict[str, pa.Array]:
        return {
            "cells": pa.array(
                find_candidate_cells(
                    _l2_normalize(as_matrix(batch["vector"])), pivots, radius
                )
            )
        }

    multi_pivot = members.filter("wanted > 1")
    pivots = choose_pivots(multi_pivot, spaces, _l2_normalize)
    placed = map_with_pivots(
        multi_pivot, pivots, assign_batch, "cells array<int>"
    ).unionByName(members.filter("wanted = 1").withColumn("cells", lit([0])))
    return materialize(placed.drop("lot", "wanted"), "placed")


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each point's primary cell (nearest pivot), then the cells it is replicated to."""
    distances = np.sqrt(squared_distances(points, pivots))
    primary = distances.argmin(axis=1)[:, None]
    cells = np.arange(len(pivots))
    min_distances = distances.min(axis=1, keepdims=True)
    pivot_distances = np.sqrt(squared_distances(pivots[primary[:, 0]], pivots))
    in_range = distances <= min_distances + 2 * radius + _TOLERANCE
    in_range &= (
        distances**2 - min_distances**2 <= 2 * pivot_distances * radius + _TOLERANCE
    )

    # Parity sets the replication direction, so each cell receives from about half its neighbours.
    masks = (
        in_range
        & (cells != primary)
        & ((cells > primary) == ((cells + primary) % 2 == 0))
    )
    return [
        np.append(cell, cells[mask]).astype(np.int32)
        for cell, mask in zip(primary, masks)
    ]


def _cut_tiles(placed: DataFrame, block_size: int) -> DataFrame:
    """Hash each cell's primary vectors, then its replicas, into blocks and pair those into tiles.

    A tile's `left` block holds primary vectors; its `right` block is the same or any later block.
    """
    members = placed.select("*", posexplode("cells").alias("visit", "cell")).drop(
        "cells"
    )
    is_primary = col("visit") == 0
    block_counts = members.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(is_primary) / block_size).alias("homes"),
        ceil(count_if(~is_primary) / block_size).alias("guests"),
    )
    block_counts = materialize(block_counts.filter("homes > 0"), "cells")
    primary_blocks = col("homes")
    replica_blocks = col("guests")
    block = col("block")
    num_tiles = (
        block_counts.agg(
            F.sum(primary_blocks * ((primary_blocks + 1) / 2 + replica_blocks))
        ).first()[0]
        or 0
    )

    salt = xxhash64("node")
    block_id = when(is_primary, pmod(salt, primary_blocks)).otherwise(
        primary_blocks + pmod(salt, replica_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_primary, primary_blocks + replica_blocks).otherwise(primary_blocks) - 1,
    )
    salted = members.join(block_counts, _CELL_KEYS).withColumn("block", block_id)
    tiles = salted.withColumn("partner", explode(paired_blocks)).select(
        *_CELL_KEYS,
        least(block, "partner").alias("left"),
        greatest(block, "partner").alias("right"),
        (block > col("partner")).alias("on_right"),
        "node",
        "copies",
        "vector",
    )
    partitions = estimate_num_partitions(placed, int(num_tiles), _TILES_PER_TASK)
    return tiles.repartition(partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "on_right"
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, *_TILE_KEYS):
        points = _rescale_points(as_matrix(tile["vector"]))
        squared_norms = np.square(points).sum(axis=1)
        is_self_join = tile["left"][0] == tile["right"][0]
        left_end = tile["on_right"].false_count
        right_start = 0 if is_self_join else left_end
        cosines = points[:left_end] @ points[right_start:].T
        cosines /= np.sqrt(
            np.outer(squared_norms[:left_end], squared_norms[right_start:])
        )
        is_match = cosines >= threshold
        left, right = np.nonzero(np.triu(is_match, 1) if is_self_join else is_match)
        if len(left):
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            yield summarize_cell_links(nodes, copies, left, right + right_start)


def _rescale_points(points: np.ndarray) -> np.ndarray:
    """Scale each point losslessly by a power of two to avoid overflow when squaring."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale_points(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
