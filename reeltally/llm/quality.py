"""A calibrated quality classifier using Gaussian kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht) approximate the kernel with a fixed-size linear model.
Each partition computes partial sums of the normal equations and Spark aggregates them, so every
labelled row is used and only one small matrix per fold is collected to the driver. Isotonic
regression on the out-of-fold scores then maps scores to probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, pmod, xxhash64

from reeltally.llm.batches import iter_text_slices
from reeltally.llm.text_statistics import STATISTICS, text_statistics
from reeltally.llm.vectors import as_matrix
from reeltally.plans.workspace import materialize

_NUM_FOLDS = 4
_ROW_BATCH_SIZE = 2048

# Bin width for calibrating ridge scores. Every labelled row contributes to a bin.
_SCORE_STEP = 1 / 256

# Added to each statistic's standard deviation so that near-constant ones do not amplify noise.
_MIN_SPREAD = 0.02


class FourierMap(NamedTuple):
    """Random features whose inner products approximate a Gaussian kernel on scaled statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, features: int, seed: int) -> "FourierMap":
        """Sample a feature map for the kernel exp(-|(x - y) / bandwidths|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on Fourier features, and the isotonic curve from scores to probabilities."""

    fourier: FourierMap
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 for a statistics column, or 0 where it is null."""

        @arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            scores = np.zeros(len(rows))
            valid_indices = np.flatnonzero(rows.is_valid())
            for start in range(0, len(valid_indices), _ROW_BATCH_SIZE):
                batch_indices = valid_indices[start : start + _ROW_BATCH_SIZE]
                raw_scores = (
                    self.fourier(as_matrix(rows.take(batch_indices))) @ self.weights
                )
                scores[batch_indices] = np.interp(
                    raw_scores, self.scores, self.probabilities
                )
            return pa.array(scores.round(9))

        return probability(statistics)


def text_statistics_column(text: Column) -> Column:
    """Compute the `STATISTICS` array over a full text of any length; null if null or blank."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        rows = [
            np.empty((0, len(STATISTICS))),
            *map(text_statistics, iter_text_slices(texts)),
        ]
        rows = np.concatenate(rows)
        is_blank = pa.array(rows[:, STATISTICS.index("brevity")] == 1)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, rows.ravel(), mask=is_blank)

    return compute_statistics(text.cast("string"))


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `statistics` so that fitting and scoring share one text scan."""
    statistics = documents.select(
        "doc_id", text_statistics_column(col("text")).alias("statistics")
    )
    return materialize(statistics, "statistics")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    features: int = 256,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all `compute_document_statistics` rows with a `quality` label of 0 or 1.

    Multiple labels for one `doc_id` are averaged. Null ids, null labels and texts without words are
    ignored. With no labels, every text with words scores 0.5; with labels from a single class, it
    scores that class.
    """
    labels = labels.select("doc_id", col("quality").cast("double").alias("label"))
    labels = labels.dropna().groupBy("doc_id").agg(avg("label").alias("label"))
    examples = statistics.dropna().join(materialize(labels, "labels"), "doc_id")

    # Duplicates have equal statistics and hash to the same fold, which prevents label leakage.
    fold = pmod(xxhash64(col("statistics").cast("array<float>")), _NUM_FOLDS).alias(
        "fold"
    )
    examples = materialize(examples.select("statistics", "label", fold), "examples")
    stddev_expr = vector_to_array(Summarizer.std(array_to_vector(col("statistics"))))
    if examples.isEmpty():
        fourier = FourierMap.draw(np.ones(len(STATISTICS)), features, seed)
        return QualityModel(fourier, np.zeros(features), np.zeros(1), np.full(1, 0.5))
    prior, stddevs = examples.agg(avg("label"), stddev_expr).first()
    bandwidths = (np.array(stddevs) + _MIN_SPREAD) * np.sqrt(len(STATISTICS))
    fourier = FourierMap.draw(bandwidths, features, seed)

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:-1] + reg_param * np.eye(features), equations[-1]
        )

    equations_by_fold = _build_normal_equations(examples, fourier, prior)
    total = equations_by_fold.sum(axis=0)
    cv_weights = np.stack(
        [solve_ridge(total - held_out) for held_out in equations_by_fold]
    )
    return QualityModel(
        fourier, solve_ridge(total), *_calibrate(examples, fourier, cv_weights)
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for each `compute_document_statistics` row.

    `predicted` is 1 for scores of at least 0.5. Null or blank texts score 0. Null ids and duplicate
    rows are preserved, other document columns are ignored, and empty input gives empty output.
    """
    scored = statistics.select("doc_id", model.score(col("statistics")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score`, with all columns and no shuffle."""
    return documents.filter(
        model.score(text_statistics_column(col("text"))) >= min_score
    )


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] >= value:
            prev_value, prev_weight, prev_size = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            size = size + prev_size
        pools.append((value, weight, size))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _build_normal_equations(
    examples: DataFrame, fourier: FourierMap, prior: float
) -> np.ndarray:
    """Return each fold's normal equations as the rows of Z'Z followed by Z'(y - prior)."""
    partial_sums = examples.mapInArrow(
        partial(_sum_partition, fourier=fourier, prior=prior),
        "line long, sums array<double>",
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
    rows = partial_sums.groupBy("line").agg(total).toArrow().sort_by("line")
    return as_matrix(rows["sums"].combine_chunks()).reshape(
        _NUM_FOLDS, -1, len(fourier.phases)
    )


def _sum_partition(
    batches: Iterable[pa.RecordBatch], fourier: FourierMap, prior: float
) -> Iterator[pa.RecordBatch]:
    features = len(fourier.phases)
    sums = np.zeros((_NUM_FOLDS, features + 1, features))
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch[start : start + _ROW_BATCH_SIZE]
            design_matrix = fourier(as_matrix(chunk["statistics"]))
            augmented = np.column_stack(
                [design_matrix, chunk["label"].to_numpy() - prior]
            )
            for fold in range(_NUM_FOLDS):
                in_fold = chunk["fold"].to_numpy() == fold
                sums[fold] += augmented[in_fold].T @ design_matrix[in_fold]
    rows = sums.reshape(-1, features)
    yield pa.record_batch({"line": np.arange(len(rows)), "sums": list(rows)})


def _calibrate(
    examples: DataFrame, fourier: FourierMap, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the labels using binned out-of-fold scores."""

    @arrow_udf("double")
    def held_out_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = fourier(as_matrix(statistics)) @ cv_weights.T
        return pa.array(scores[np.arange(len(folds)), folds.to_numpy()])

    score = F.round(held_out_score("statistics", "fold") / _SCORE_STEP) * _SCORE_STEP
    bins = examples.select(score.alias("score"), "label").groupBy("score")
    scores, means, counts = np.array(
        sorted(bins.agg(avg("label"), count("*")).collect())
    ).T
    return scores, np.clip(fit_isotonic_regression(means, counts), 0, 1)
