"""Approximate nearest neighbours by a permutation index (Amato and Savino's metric inverted file).

Nearby vectors rank the pivots in a similar order. Each vector is therefore represented by its
nearest pivots, nearest first, and added with that position to those pivots' posting lists. A query
reads the posting lists of its own nearest pivots within a window of positions, ranks candidates by
Spearman's footrule and then reranks them by exact distance.

Postings are partitioned into cells by the nearest of the first few pivots. A query probes its two
nearest cells, then quadruples the probe count for as long as its neighbours improve. A cell is
pruned if its separating hyperplane is farther away than the current neighbours. Large cells are
split into shards and their queries into blocks, so a task holds one shard-block pair (a tile).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from reeltally.llm.batches import concat_ranges, iter_sorted_groups
from reeltally.llm.frames import estimate_num_partitions, with_position
from reeltally.llm.pivots import map_with_pivots, choose_pivots
from reeltally.llm.vectors import as_matrix, is_valid_vector, squared_distances
from reeltally.plans.workspace import materialize

_CELL_KEY = ["space", "cell"]
_TILE_KEY = [*_CELL_KEY, "shard", "block"]
_PROBES_PER_TASK = 20_000

_NEIGHBOURS_DDL = "array<struct<score: double, vec_id: long>>"
_NEIGHBOUR_ARROW_TYPE = pa.struct({"score": pa.float64(), "vec_id": pa.int64()})

# Initial reranking depth: a fraction of the shard, with a minimum number of rows per neighbour.
_INITIAL_FRACTION = 1 / 6
_INITIAL_ROWS = 4


@dataclass(frozen=True)
class PermutationIndex:
    """Materialized tables holding one index per vector dimension (`space`).

    Attributes:
        spaces: The number of `cells` in each space.
        pivots: The pivots of each space.
        entries: Each distinct `vec_id` and `vector` with its duplicate count (`copies`), `cell`,
            `permutation`, and the number of smaller ids with the same vector (`twin`).
    """

    spaces: DataFrame
    pivots: DataFrame
    entries: DataFrame
    prefix: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, pivots: int = 1024, prefix: int = 32
    ) -> "PermutationIndex":
        """Index every row of `vec_id` and `embedding` by its `prefix` nearest of `pivots` pivots.

        Each dimension's pivots are chosen from a sample of about four rows per pivot. A space with
        n rows gets sqrt(n) cells, capped at the number of pivots. Rows are skipped if the id is
        null, or the vector is null, zero or has a null or non-finite component. Other columns are
        ignored, and empty input produces an index that returns no results.
        """
        if not 0 < prefix <= pivots <= 1 << 16:
            raise ValueError(
                "the prefix must be from 1 to the number of pivots, at most 65,536"
            )
        vectors_df = _prepare_valid_embeddings(embeddings)
        distinct_df = vectors_df.groupBy(*vectors_df.columns).agg(
            count("*").alias("copies")
        )
        sorted_df = distinct_df.withColumn("digest", xxhash64("vector")).orderBy(
            "digest", "vec_id"
        )
        vectors_df = with_position(
            sorted_df, "twin", "vectors", within=["digest"]
        ).drop("digest")

        spaces_df = vectors_df.groupBy("space").agg(
            count("*").alias("rows"), lit(pivots).alias("wanted")
        )
        num_cells = least(ceil(sqrt("rows")), "wanted")
        spaces_df = materialize(spaces_df.withColumn("cells", num_cells), "spaces")
        pivots_df = choose_pivots(vectors_df, spaces_df)
        entries_df = _assign_nearest_pivots(
            vectors_df, spaces_df, pivots_df, prefix
        ).withColumn("cell", col("route.cell")[0])
        return cls(
            spaces_df,
            pivots_df,
            materialize(entries_df.drop("route"), "permutations"),
            prefix,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        window: int = 24,
        shard_size: int = 8192,
        block_size: int = 8192,
    ) -> DataFrame:
        """Find each query's `k` approximate nearest neighbours among vectors of its dimension.

        Returns `query_id`, `rank`, `vec_id`, `score` and the number of `postings` the query read.
        For each pivot, a query reads the postings within `window` positions of its own.

        Queries have `vec_id` and `embedding`, and are skipped under the same conditions as indexed
        rows. The score is the Euclidean distance between the original vectors in double precision,
        with ties broken by the smaller id. Rows with the query's own id are excluded. Duplicate
        indexed rows count as separate neighbours, while queries are deduplicated.
        """
        routed_df = _assign_nearest_pivots(
            _prepare_valid_embeddings(queries).distinct(),
            self.spaces,
            self.pivots,
            self.prefix,
        )
        initial_state = {
            "found": array().cast(_NEIGHBOURS_DDL),
            "postings": lit(0).cast("long"),
        }
        active_df = materialize(routed_df.withColumns(initial_state), "queries")

        # Among rows with the same vector, only those with the smallest ids can ever be returned.
        entries_df = self.entries.filter(col("twin") <= k)
        search_tiles = partial(_search_tiles, k=k, window=window)
        completed_dfs = [active_df.limit(0)]
        num_probed = 0
        while not active_df.isEmpty():
            probe_limit = max(2, 4 * num_probed)
            tiles_df = _cut_tiles(
                entries_df,
                _plan_cell_probes(active_df, num_probed, probe_limit, k),
                shard_size,
                block_size,
            )
            results_df = tiles_df.mapInArrow(
                search_tiles, f"lot long, fresh {_NEIGHBOURS_DDL}, read long"
            )
            merged_df = materialize(
                _merge_probe_results(active_df, results_df, probe_limit, k),
                "neighbours",
            )
            completed_dfs.append(merged_df.filter("NOT goes_on").drop("goes_on"))
            active_df = merged_df.filter("goes_on").drop("goes_on")
            num_probed = probe_limit
        return (
            reduce(DataFrame.unionByName, completed_dfs)
            .selectExpr("vec_id AS query_id", "posexplode(found)", "postings")
            .selectExpr(
                "query_id", "pos + 1 AS rank", "col.vec_id", "col.score", "postings"
            )
        )


class InvertedFiles:
    """Per-pivot posting lists of the shard rows with that pivot in their prefix, by position."""

    def __init__(self, permutations: np.ndarray) -> None:
        self._size, self._prefix = permutations.shape
        keys = (
            permutations.astype(np.int32) * self._prefix + np.arange(self._prefix)
        ).ravel()
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._rows, self._places = np.divmod(sort_order, self._prefix)

    def footrule(self, permutation: np.ndarray, window: int) -> tuple[np.ndarray, int]:
        """Return each row's footrule distance and the total number of postings read.

        A pivot outside the prefix or the window is ranked immediately after the prefix. Rows thus
        start at the distance between two disjoint prefixes, and each posting read reduces it.
        """
        positions = np.arange(self._prefix)
        base_keys = permutation.astype(np.int64) * self._prefix
        starts = self._keys.searchsorted(base_keys + np.maximum(positions - window, 0))
        ends = self._keys.searchsorted(
            base_keys + np.minimum(positions + window + 1, self._prefix)
        )
        postings = concat_ranges(starts, ends - starts)
        max_positions = np.maximum(
            self._places[postings], np.repeat(positions, ends - starts)
        )
        reductions = np.bincount(
            self._rows[postings], self._prefix - max_positions, self._size
        )
        return self._prefix * (self._prefix + 1) - 2 * reductions.astype(np.int64), len(
            postings
        )


def _prepare_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "vector"
    )
    df = df.filter(col("vec_id").isNotNull() & is_valid_vector(col("vector")))
    return df.selectExpr(
        "*", "bigint(size(vector)) AS space", "xxhash64(vec_id, vector) AS lot"
    )


def _assign_nearest_pivots(
    vectors_df: DataFrame, spaces_df: DataFrame, pivots_df: DataFrame, prefix: int
) -> DataFrame:
    """Add the nearest pivots as a packed `permutation`, and all cells in probe order as `route`.

    A cell's `gap`, the distance to the hyperplane between it and the first cell, is a lower bound
    on the distance to any of its rows.
    """

    def rank_pivots(
        batch: pa.RecordBatch, pivot_vectors: np.ndarray
    ) -> dict[str, pa.Array]:
        pivot_sq_dists = squared_distances(as_matrix(batch["vector"]), pivot_vectors)
        pivot_order = np.argsort(pivot_sq_dists, axis=1)
        packed = [
            nearest.tobytes() for nearest in pivot_order[:, :prefix].astype("<u2")
        ]

        centres = pivot_vectors[: batch["cells"][0].as_py()]
        cells = pivot_order[pivot_order < len(centres)].reshape(len(pivot_order), -1)
        cell_sq_dists = np.take_along_axis(pivot_sq_dists, cells, axis=1)
        inter_centre_sq_dists = np.take_along_axis(
            squared_distances(centres[cells[:, 0]], centres), cells, axis=1
        )
        lower_bounds = (cell_sq_dists - cell_sq_dists[:, :1]) / np.where(
            inter_centre_sq_dists > 0, 2 * np.sqrt(inter_centre_sq_dists), np.inf
        )
        probes = pa.StructArray.from_arrays(
            [cells.ravel(), lower_bounds.ravel()], ["cell", "gap"]
        )
        routes = pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, len(centres)), probes
        )
        return {"permutation": pa.array(packed, pa.binary()), "route": routes}

    vectors_df = vectors_df.join(spaces_df.select("space", "cells"), "space")
    columns_ddl = "permutation binary, route array<struct<cell: long, gap: double>>"
    return map_with_pivots(vectors_df, pivots_df, rank_pivots, columns_ddl).drop(
        "cells"
    )


def _plan_cell_probes(
    active_df: DataFrame, num_probed: int, probe_limit: int, k: int
) -> DataFrame:
    """Return a row per query and cell to probe next, with the distance `bound` for new results."""
    probes_df = active_df.select(
        "space",
        inline(F.slice("route", num_probed + 1, probe_limit - num_probed)),
        "lot",
        "vec_id",
        "vector",
        "permutation",
        coalesce(get("found", k - 1)["score"], lit(float("inf"))).alias("bound"),
    )
    return probes_df.filter("nanvl(gap, 0D) <= bound").drop("gap")


def _cut_tiles(
    entries_df: DataFrame, probes_df: DataFrame, shard_size: int, block_size: int
) -> DataFrame:
    """Pair each probed cell's shards with its query blocks. Other cells are not shuffled."""
    entry_keys_df = entries_df.select(*_CELL_KEY, lit(False).alias("visits"))
    cell_sizes_df = (
        entry_keys_df.union(probes_df.select(*_CELL_KEY, lit(True)))
        .groupBy(*_CELL_KEY)
        .agg(
            count_if("visits").alias("visitors"),
            ceil(count_if(~col("visits")) / shard_size).alias("shards"),
        )
        .filter("visitors > 0 AND shards > 0")
    )
    cell_sizes_df = materialize(
        cell_sizes_df.withColumn("blocks", ceil(col("visitors") / block_size)), "cells"
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(cell_sizes_df, _CELL_KEY).selectExpr(
            *df.columns,
            f"pmod(lot, {salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )

    tiles_df = salt_and_replicate(entries_df, "shard", "block").unionByName(
        salt_and_replicate(probes_df, "block", "shard"), allowMissingColumns=True
    )
    total_probes = cell_sizes_df.selectExpr("sum(visitors * shards)").first()[0] or 0
    tiles_df = tiles_df.repartition(
        estimate_num_partitions(tiles_df, total_probes, _PROBES_PER_TASK), *_TILE_KEY
    )
    return tiles_df.sortWithinPartitions(*_TILE_KEY, "bound", "vec_id")


def _merge_probe_results(
    active_df: DataFrame, results_df: DataFrame, probe_limit: int, k: int
) -> DataFrame:
    """Update each query's top `k`. Set `goes_on` if it improved or is short, and cells remain."""
    candidates_df = results_df.groupBy("lot").agg(
        flatten(collect_list("fresh")).alias("fresh"), F.sum("read").alias("read")
    )
    top_k = F.slice(sort_array(concat("found", coalesce("fresh", array()))), 1, k)
    not_converged = (top_k != col("found")) | (size(top_k) < k)
    updates = {
        "found": top_k,
        "postings": expr("postings + coalesce(read, 0)"),
        "goes_on": not_converged & (size("route") > probe_limit),
    }
    return (
        active_df.join(candidates_df, "lot", "left")
        .withColumns(updates)
        .drop("fresh", "read")
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Run each tile's queries against its shard. Shard rows must come first, sorted by id."""
    for tile in iter_sorted_groups(batches, *_TILE_KEY):
        num_entries = tile["bound"].null_count
        if num_entries in (0, len(tile)):
            continue
        ids = tile["vec_id"].to_numpy()
        points = as_matrix(tile["vector"])
        duplicate_counts = np.minimum(tile["copies"][:num_entries].to_numpy(), k)
        permutations = np.frombuffer(b"".join(tile["permutation"].to_pylist()), "<u2")
        permutations = permutations.reshape(len(tile), -1)
        inverted_index = InvertedFiles(permutations[:num_entries])

        neighbours, posting_counts = [], []
        for query_idx, max_distance in enumerate(
            tile["bound"][num_entries:].to_pylist(), start=num_entries
        ):
            footrule, postings_read = inverted_index.footrule(
                permutations[query_idx], window
            )
            ranking = (
                np.sort(footrule * num_entries + np.arange(num_entries)) % num_entries
            )
            ranking = ranking[ids[ranking] != ids[query_idx]]
            row_indices, distances = _rerank(
                points, points[query_idx], ranking, k, max_distance
            )
            top_k = np.repeat(
                np.arange(len(row_indices)), duplicate_counts[row_indices]
            )[:k]
            neighbours.append(
                list(zip(distances[top_k].tolist(), ids[row_indices[top_k]].tolist()))
            )
            posting_counts.append(postings_read)
        candidates = pa.array(neighbours, pa.list_(_NEIGHBOUR_ARROW_TYPE))
        yield pa.record_batch(
            {
                "lot": tile["lot"][num_entries:],
                "fresh": candidates,
                "read": posting_counts,
            }
        )


def _rerank(
    points: np.ndarray,
    query: np.ndarray,
    ranking: np.ndarray,
    k: int,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank candidates by exact distance, doubling the depth until the top `k` stops changing.

    The number of candidates is adaptive: where the footrule discriminates poorly, such as inside a
    tight cluster, the search continues and may scan the whole shard.
    """
    row_indices = np.empty(0, np.int64)
    distances = np.empty(0)
    start = 0
    end = max(_INITIAL_ROWS * k, int(_INITIAL_FRACTION * len(ranking)))
    while start < len(ranking):
        previous_count = len(row_indices)
        candidates = ranking[start:end]
        candidate_dists = np.sqrt(np.square(points[candidates] - query).sum(axis=1))
        row_indices = np.append(
            row_indices, candidates[candidate_dists <= max_distance]
        )
        distances = np.append(
            distances, candidate_dists[candidate_dists <= max_distance]
        )
        top_k = np.lexsort((row_indices, distances))[:k]
        row_indices = row_indices[top_k]
        distances = distances[top_k]
        if top_k.max(initial=-1) < previous_count:
            break
        start, end = end, 2 * end
    return row_indices, distances
