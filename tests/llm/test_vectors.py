"""Test the permutation index and the range join against brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from reeltally.llm import queries, range_join
from reeltally.llm.permutation_index import InvertedFiles, PermutationIndex
from reeltally.llm.range_join import find_candidate_cells, cosine_range_join
from tests.llm.corpus import (
    brute_force_components,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 0.0],
    [math.nan, 1.0, 0.0],
    [-math.inf, 1.0, 0.0],
]


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.stack([rng.permutation(12)[:5] for _ in range(30)]).astype(
        np.uint16
    )
    ranks = np.full((30, 12), 5)
    np.put_along_axis(ranks, permutations.astype(int), np.arange(5), axis=1)

    index = InvertedFiles(permutations)
    distances, postings = index.footrule(permutations[0], window=4)

    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()
    assert postings == np.isin(permutations, permutations[0]).sum()
    assert (
        index.footrule(permutations[0], window=0)[1]
        == (permutations == permutations[0]).sum()
    )


def compute_recall(results, points: dict[int, np.ndarray]) -> float:
    """Return recall@10: the fraction of results no farther than the true tenth neighbour."""
    all_points = np.stack(list(points.values()))
    assert set(results.groupby("query_id").size()) == {10}
    max_distances = {
        query_id: np.sort(np.linalg.norm(all_points - points[query_id], axis=1))[10]
        + 1e-12
        for query_id in set(results.query_id)
    }
    return (results.score <= results.query_id.map(max_distances)).mean()


def test_search_on_clustered_vectors_reads_far_fewer_postings_than_rows(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.standard_normal((200, 32)), 100, axis=0)
    points += 0.3 * rng.standard_normal(points.shape)
    df = spark.createDataFrame(
        [(n, p.tolist(), 0) for n, p in enumerate(points)], EMBEDDING_SCHEMA
    )

    results = PermutationIndex.build(df).search(df.where("vec_id % 99 = 0")).toPandas()

    assert compute_recall(results, dict(enumerate(points))) >= 0.95
    assert results.postings.mean() < len(points) / 2


def test_query_finds_neighbours_of_every_hundredth_sample_vector(spark, large_sample):
    rows = read_sample_rows(large_sample, "embeddings", "vec_id", "embedding")
    points = {vec_id: np.array(vector, float) for vec_id, vector in rows}

    result_df = queries.nearest_embeddings(spark, str(large_sample))

    results = result_df.toPandas()
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_dtypes.items())
    assert set(results.query_id) == {vec_id for vec_id in points if vec_id % 100 == 0}
    assert compute_recall(results, points) >= 0.95


def test_index_is_partitioned_by_dimension_and_breaks_ties_by_id(spark):
    rows = [(n, [1.0, 1.0, 1.0], 0) for n in range(3000)] + [(1, [1.0, 1.0, 1.0], 0)]
    rows += [(5000, [1.0, 0.0], 0), (5001, [4.0, 4.0], 0), (6000, [1.0], 0)]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    query_df = df.where("vec_id IN (1, 2999, 5000, 6000)")

    actual = PermutationIndex.build(df).search(query_df, k=3).drop("postings").collect()

    expected = [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0), (5000, 1, 5001, 5.0)]
    assert_same_rows(
        actual, [*expected, (2999, 1, 0, 0.0), (2999, 2, 1, 0.0), (2999, 3, 1, 0.0)]
    )


def test_recall_on_scattered_vectors_and_within_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((6000, 64))
    points[4000:] = points[4000] + 0.01 * rng.standard_normal((2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    df = spark.createDataFrame(
        [(n, p.tolist(), 0) for n, p in enumerate(points)], EMBEDDING_SCHEMA
    )

    index = PermutationIndex.build(df)
    results = index.search(
        df.where("vec_id % 50 = 0"), shard_size=3000, block_size=50
    ).toPandas()

    recalls = {}
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert neighbours["rank"].tolist() == list(range(1, 11))
        assert neighbours.score.is_monotonic_increasing
        assert neighbours.score.to_numpy() == pytest.approx(
            distances[neighbours.vec_id], rel=1e-12
        )
        recalls[query_id] = (
            len(set(neighbours.vec_id) & set(np.argsort(distances)[1:11])) / 10
        )
    assert np.mean([recalls[query_id] for query_id in range(0, 4000, 50)]) >= 0.95
    assert np.mean([recalls[query_id] for query_id in range(4000, 6000, 50)]) >= 0.9


def test_search_handles_ties_duplicates_and_excluded_rows(spark):
    valid_rows = [(1, [1.0, 0.0, 0.0]), (3, [1.0, 2.0, 0.0]), (2, [1.0, -2.0, 0.0])]
    excluded_rows = [
        *enumerate(INVALID_VECTORS, 10),
        (None, [1.0, 0.0, 0.0]),
        (20, [1.0, 0.0]),
    ]
    rows = [(*row, None) for row in valid_rows + valid_rows[:2] + excluded_rows]
    rows = with_extra_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "vector shard query score"
    )

    result_df = PermutationIndex.build(rows).search(rows)

    assert {row.query_id for row in result_df.collect()} == {1, 2, 3}
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 3, 2.0)]
    assert_same_rows(
        result_df.where("query_id = 1").drop("postings").collect(), expected
    )


def test_boundary_replication_colocates_each_close_pair_once_and_prunes_cells():
    points = np.random.default_rng(2).uniform(size=(300, 2))
    cells = find_candidate_cells(points, points[:20], radius=0.05)

    is_close = np.linalg.norm(points[:, None] - points, axis=2) <= 0.05
    for left, right in (
        (cells[a], cells[b]) for a, b in np.argwhere(np.triu(is_close, 1))
    ):
        assert (
            sum([left[0] == right[0], left[0] in right[1:], right[0] in left[1:]]) == 1
        )
    assert np.mean([len(point_cells) for point_cells in cells]) < 3


def test_loosely_clustered_vectors_are_rarely_replicated():
    rng = np.random.default_rng(4)
    centroids = np.eye(64)[:16]
    points = np.repeat(centroids, 50, axis=0) + 0.1 * rng.standard_normal((800, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    cells = find_candidate_cells(points, centroids, radius=math.sqrt(2 - 2 * 0.93))

    assert np.mean([len(point_cells) for point_cells in cells]) < 1.1


def test_pivots_are_sampled_per_label(spark, monkeypatch):
    rng = np.random.default_rng(6)
    points = np.repeat(np.eye(64)[:32], 50, axis=0) + 0.05 * rng.standard_normal(
        (1600, 64)
    )
    rows = [(n, point.tolist(), n // 200) for n, point in enumerate(points)]
    assignments = []
    original_cut_tiles = range_join._cut_tiles

    def cut_tiles_spy(members, block_size):
        assignments.extend(members.select("space", "cells").collect())
        return original_cut_tiles(members, block_size)

    monkeypatch.setattr(range_join, "_cut_tiles", cut_tiles_spy)
    cosine_range_join(spark.createDataFrame(rows, EMBEDDING_SCHEMA), block_size=50)

    assert len({(space, cells[0]) for space, cells in assignments}) == 32
    assert np.mean([len(cells) for _, cells in assignments]) < 1.05


def test_range_join_matches_brute_force_with_many_tiles_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate(
        [rng.standard_normal((120, 3)), 5 + rng.standard_normal((60, 3))]
    )
    vectors = points.tolist() + [points[0].tolist()] * 9 + INVALID_VECTORS * 2
    vectors += [[1.0, 1.0], [2.0, 2.1], [1e300] * 3, [1e-300] * 3]
    rows = [
        (n, vector, (0, 0, 0, 0, 1, None)[n * n % 6])
        for n, vector in enumerate(vectors)
    ]
    rows += [(1000 + n, vector, None) for n, vector in enumerate(vectors[170:185])]
    rows += rows[:2] + [(None, vectors[150], 0)]

    def is_match(left, right) -> bool:
        (_, a, label_a), (_, b, label_b) = left, right
        if (
            label_a is None
            or label_a != label_b
            or a in INVALID_VECTORS
            or b in INVALID_VECTORS
        ):
            return False
        unit_vectors = [np.divide(vector, math.hypot(*vector)) for vector in (a, b)]
        return len(a) == len(b) and np.dot(*unit_vectors) >= 0.93

    ids = [row[0] for row in rows]
    expected = [
        (vec_id, degree, component, vec_id is not None and vec_id == component)
        for vec_id, (component, degree) in zip(
            ids, brute_force_components(ids, rows, is_match)
        )
    ]
    df = with_extra_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "vector cell kept"
    )
    assert_same_rows(cosine_range_join(df, block_size=12).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert PermutationIndex.build(empty_df).search(empty_df).collect() == []
    assert cosine_range_join(empty_df).collect() == []
