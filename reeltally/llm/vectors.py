"""Shared helpers for the vector operators: validation, matrix conversion and distances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column) -> Column:
    """Return false for a null, empty or zero vector, or one with a null or non-finite component."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def squared_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute squared distances from points (rows) to pivots (columns) with one matrix product."""
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.maximum(squared_norm_sums - 2 * points @ pivots.T, 0)
