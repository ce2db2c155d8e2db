"""Test quality classifier components against direct solutions, and end to end on unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.quality import (
    FourierMap,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    filter_by_quality_score,
    score_quality,
)
from reeltally.llm.queries import document_quality, read_table
from reeltally.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import prose, with_extra_columns
from tests.support import assert_same_rows

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def examples(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Generate synthetic (doc_id, text, label) rows, deliberately corrupting every third text."""
    rng = random.Random(seed)
    corruptors = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 60,
    ]
    texts = [prose(rng, rng.randint(30, 300)) for _ in range(count)]
    return [
        (n, t, 1) if n % 3 else (n, rng.choice(corruptors)(t), 0)
        for n, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = examples(240, seed=0)
    docs_df = spark.createDataFrame([row[:2] for row in rows] + [(900, None)], TEXTS)
    labels = [(n, label) for n, _, label in rows] * 2 + [
        (1, None),
        (None, 0),
        (900, 1),
        (901, 0),
    ]
    return fit_quality_model(
        compute_document_statistics(docs_df), spark.createDataFrame(labels, LABELS)
    )


def test_text_statistics_match_expected_values():
    rows = text_statistics(pa.array(["other text", "Go go go 42!\nend.\n\nend.", ""]))
    expected = {
        "capitals": 1 / 23,
        "digits": 2 / 23,
        "words_without_letters": 1 / 6,
        "commonest_word": 2 / 6,
        "stuttered_words": 3 / 6,
        "repeated_word_pairs": 1 / 6,
        "repeated_lines": 1 / 3,
        "finished_lines": 1,
    }
    assert {
        name: rows[1, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert ((rows >= 0) & (rows <= 1)).all()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).uniform(size=(10, 3))
    bandwidths = np.array([0.3, 0.5, 2.0])
    features = FourierMap.draw(bandwidths, 40_000, seed=1)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    pooled = fit_isotonic_regression(
        np.array([0.1, 0.6, 0.9, 0.1, 1.0]), np.array([1, 1, 1, 3, 1])
    )
    assert pooled == pytest.approx([0.1, 0.36, 0.36, 0.36, 1.0])


def test_aggregated_normal_equations_match_direct_ridge_solution(model):
    _, texts, labels = zip(*examples(240, seed=0))
    features = model.fourier(text_statistics(pa.array(texts)))
    centred = np.array(labels) - np.mean(labels)
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(256), features.T @ centred
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()


def test_classifies_and_filters_unseen_texts_and_edge_cases(spark, model):
    rows = examples(45, seed=1)
    rows += [(None, *rows[1][1:]), rows[2], (50, None, 0), (51, "", 0), (52, " \n", 0)]
    rows += [(53, rows[1][1] + " SPAM" * 400_000, 0)]
    docs_df = spark.createDataFrame([row[:2] for row in rows], TEXTS)
    docs_df = with_extra_columns(docs_df, "statistics score label")

    scored = score_quality(compute_document_statistics(docs_df), model).collect()
    filtered_df = filter_by_quality_score(docs_df, model)

    assert all(0 <= row.score <= 1 for row in scored)
    predictions = [(row.doc_id, row.predicted) for row in scored]
    assert_same_rows(predictions, [(n, label) for n, _, label in rows])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id").collect(), [r[:1] for r in scored if r.predicted]
    )


def test_handles_no_labels_single_label_and_empty_input(spark):
    stats_df = compute_document_statistics(
        spark.createDataFrame([(1, "a b"), (2, "c")], TEXTS)
    )
    for labels, expected in (([], 0.5), ([(1, 0)], 0.0)):
        model = fit_quality_model(stats_df, spark.createDataFrame(labels, LABELS))
        assert [row.score for row in score_quality(stats_df, model).collect()] == [
            expected
        ] * 2
    assert score_quality(stats_df.limit(0), model).collect() == []


def test_held_out_accuracy_on_sample(spark, sample):
    held_out_df = document_quality(spark, str(sample)).where("held_out")
    joined = held_out_df.join(
        read_table(spark, str(sample), "labels"), "doc_id"
    ).toPandas()
    assert (joined.predicted == joined.quality).groupby(
        joined.quality
    ).mean().min() > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    # Deliberately flip the held-out labels.
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    labels_df = read_table(spark, str(sample), "labels").selectExpr("doc_id", flip_expr)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(sample / "documents.parquet")

    assert_same_rows(
        *(document_quality(spark, str(path)).collect() for path in (sample, tmp_path))
    )
