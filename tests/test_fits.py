"""Fitted models are compared with brute-force solutions of the same problems."""

import numpy as np
import pandas as pd
import pytest

from reeltally.models import queries
from reeltally.models.subscribers import fit_beta_geometric
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql_definition


def survival_curve(alpha, beta, months: int) -> list:
    curve = [np.ones_like(alpha + beta)]
    for month in range(1, months + 1):
        curve.append(curve[-1] * (beta + month - 1) / (alpha + beta + month - 1))
    return curve


def log_likelihood(alpha, beta, tenure_counts):
    curve = survival_curve(alpha, beta, max(tenure for tenure, _, _ in tenure_counts))
    return sum(
        churned * np.log(curve[tenure - 1] - curve[tenure])
        + censored * np.log(curve[tenure - 1])
        for tenure, churned, censored in tenure_counts
    )


def grid_search_max_log_likelihood(tenure_counts) -> float:
    shape_grid = np.geomspace(0.01, 100, 700)
    return log_likelihood(shape_grid[:, None], shape_grid[None, :], tenure_counts).max()


@pytest.mark.parametrize("data", ["sample", "messy", "example"])
def test_retention_curve_maximizes_likelihood(spark, request, data):
    folder = request.getfixturevalue(data)
    tenure_counts = [
        (row[0], *row[2:4]) for row in run_sql_definition(folder, "subscriber_survival")
    ]
    rows = sorted(queries.retention_curve_fit(spark, folder).collect())
    [(payers, alpha, beta, fitted_loglik)] = {row[1:5] for row in rows}

    assert payers == sum(churned + censored for _, churned, censored in tenure_counts)
    assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 100
    assert fitted_loglik == pytest.approx(log_likelihood(alpha, beta, tenure_counts))
    assert fitted_loglik >= grid_search_max_log_likelihood(tenure_counts) - 1e-6
    curve = survival_curve(alpha, beta, 24)
    assert [row.survival for row in rows] == pytest.approx(curve[1:])
    assert [row.revenue_per_payer for row in rows] == pytest.approx(
        299 * np.cumsum(curve[:-1])
    )


@pytest.mark.parametrize(
    "runs",
    [
        [(1, 50, 0)],
        [(1, 0, 50)],
        [(12, 0, 9)],
        [(tenure, int(10**7 * 0.8**tenure), 10) for tenure in range(1, 30)],
    ],
    ids=["all leave at once", "all just began", "nobody leaves", "constant hazard"],
)
def test_beta_geometric_fit_finds_boundary_optima(runs):
    _, _, fitted_loglik = fit_beta_geometric(*np.array(runs).T)

    assert fitted_loglik >= grid_search_max_log_likelihood(runs) - 1e-6


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_title_effects_match_closed_form_ridge_solution(spark, request, data):
    folder = request.getfixturevalue(data)
    users, titles, completion = map(
        np.array, zip(*run_sql_definition(folder, "capped_completions"))
    )
    title_ids, title_idx = np.unique(titles, return_inverse=True)
    user_idx = len(title_ids) + np.unique(users, return_inverse=True)[1]
    normal_matrix = 10 * np.eye(user_idx.max() + 1)
    rhs = np.zeros(user_idx.max() + 1)
    for row_idx in (title_idx, user_idx):
        np.add.at(rhs, row_idx, completion - completion.mean())
        for col_idx in (title_idx, user_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    expected = completion.mean() + np.linalg.solve(normal_matrix, rhs)[: len(title_ids)]

    result = (
        queries.adjusted_title_completion(spark, folder).orderBy("title_id").toPandas()
    )

    assert list(result.title_id) == list(title_ids)
    assert list(result.views) == list(np.bincount(title_idx))
    assert np.allclose(
        result.avg_completion,
        np.bincount(title_idx, completion) / np.bincount(title_idx),
    )
    assert np.allclose(result.adjusted_completion, expected, rtol=5e-4, atol=0)


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_segments_are_compact_and_converged(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = queries.viewer_segments(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_sql_definition(folder, "viewing_habits")
    )

    _, views, minutes, weekend, segment = map(np.array, zip(*rows))
    features = np.column_stack([np.log(views), np.log1p(minutes), weekend])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(segment).mean()
    distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert distances[np.arange(len(rows)), segment].sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize(
    ("ends", "segments"), [([11, 11, 11], [0, 0, 0]), ([11, 12, 11], [0, 1, 0])]
)
def test_fewer_distinct_viewers_than_segments(spark, tmp_path, ends, segments):
    activity = [
        (user, 1, "2024-10-01 10:00", f"2024-10-01 {hour}:00")
        for user, hour in enumerate(ends)
    ]

    result_df = queries.viewer_segments(
        spark, write_tables(tmp_path, activity=activity)
    )

    assert [row.segment for row in sorted(result_df.collect())] == segments


@pytest.mark.parametrize(
    "model",
    [
        queries.retention_curve_fit,
        queries.adjusted_title_completion,
        queries.viewer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []
