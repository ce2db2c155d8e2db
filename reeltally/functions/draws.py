"""Deterministic hash-based sampling, so task retries and reruns get the same value for each key."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    element_at,
    expr,
    greatest,
    lit,
    log,
    rint,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

# Poisson sampling uses the exact inverse CDF for means up to this value.
_TABULATED_MEANS = 16


def uniform(*key_cols: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / float(1 << 52)


def poisson(mean: Column, *key_cols: Column | str) -> Column:
    """Return a Poisson sample for a positive integer mean.

    Means above `_TABULATED_MEANS` use a normal approximation with a Cornish-Fisher skewness
    correction, whose variance is within 1% of the true variance.
    """
    uniform_sample = uniform(*key_cols)
    cdf_rows = (
        ", ".join(f"{p!r}D" for p in _cumulative_probabilities(n + 1))
        for n in range(_TABULATED_MEANS)
    )
    cdf_table = expr(f"array({', '.join(f'array({row})' for row in cdf_rows)})")
    exact_sample = size(
        F.filter(
            element_at(cdf_table, mean.cast("int")), lambda cdf: cdf < uniform_sample
        )
    )
    z = sqrt(-2 * log(uniform_sample)) * cos(2 * math.pi * uniform(*key_cols, lit(1)))
    approx_sample = rint(mean + sqrt(mean) * z + (z * z - 1) / 6)
    return when(mean <= _TABULATED_MEANS, exact_sample).otherwise(
        greatest(approx_sample, lit(0)).cast("long")
    )


def _cumulative_probabilities(mean: int) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated at a tail probability of 1e-9."""
    pmf = (math.exp(-mean) * mean**k / math.factorial(k) for k in range(4 * mean + 12))
    return [cdf for cdf in accumulate(pmf) if cdf < 1 - 1e-9]
