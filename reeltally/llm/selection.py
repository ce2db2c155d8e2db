"""Exact selection of a table's k-th smallest key by weighted median of medians (Saukas and Song).

Each block of a partition emits the median and count of its remaining keys. The pivot is the median
of these medians, weighted by block size. At least half of the keys are in blocks whose median is
<= the pivot, so at least a quarter of all keys are <= the pivot. By symmetry, at least a quarter
are >= the pivot. Each pass therefore discards at least a quarter of the keys, whichever side the
target is on.

Keys are never shuffled or sorted, and each pass collects at most three rows per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from reeltally.llm.batches import rebatch_by_size
from reeltally.plans.workspace import materialize

Key = tuple[int, ...]

_BELOW, _EQUAL, _ABOVE = -1, 0, 1

# Rematerialize the remaining keys once the ratio of scanned to remaining keys exceeds this factor.
_REREAD_FACTOR = 16


class BlockMedian(NamedTuple):
    """The median of a block of `size` keys."""

    key: Key
    size: int


def select_key(keys: DataFrame, rank: int, block_size: int = 1 << 20) -> Key:
    """Return the row at the 1-based `rank` in ascending order of all columns.

    Columns must be non-null integers, and duplicate rows are counted separately. The input is
    scanned several times, so it should be materialized. `block_size` does not affect the result.
    """
    medians = _medians_by_side(keys, lit(_EQUAL), block_size)[_EQUAL]
    num_stored = _size(medians)
    if not 1 <= rank <= num_stored:
        raise ValueError(f"there is no place {rank} among {num_stored} keys")
    while True:
        pivot = weighted_median(medians)
        side = compare_to_key(map(col, keys.columns), pivot)
        side_medians = _medians_by_side(keys, side, block_size)
        num_below = _size(side_medians[_BELOW])
        num_equal = _size(side_medians[_EQUAL])
        if num_below < rank <= num_below + num_equal:
            return pivot
        target_side = _BELOW if rank <= num_below else _ABOVE
        if target_side == _ABOVE:
            rank -= num_below + num_equal
        keys = keys.filter(side == target_side)
        medians = side_medians[target_side]
        if num_stored > max(block_size, _REREAD_FACTOR * _size(medians)):
            keys = materialize(keys, "remaining-keys")
            num_stored = _size(medians)


def compare_to_key(columns: Iterable[Column], key: Key) -> Column:
    """Compare `columns` to `key` lexicographically: -1 if less, 0 if equal and 1 if greater."""
    comparison = lit(_EQUAL)
    for column, value in reversed(list(zip(columns, key))):
        comparison = (
            when(column < value, _BELOW)
            .when(column > value, _ABOVE)
            .otherwise(comparison)
        )
    return comparison


def weighted_median(medians: Sequence[BlockMedian]) -> Key:
    """Return the smallest key at which the cumulative size reaches half of the total."""
    ordered, total = sorted(medians), _size(medians)
    cumulative_sizes = accumulate(median.size for median in ordered)
    return next(
        median.key
        for median, size in zip(ordered, cumulative_sizes)
        if 2 * size >= total
    )


def _size(medians: Iterable[BlockMedian]) -> int:
    return sum(median.size for median in medians)


def _medians_by_side(
    keys: DataFrame, side: Column, block_size: int
) -> dict[int, list[BlockMedian]]:
    """Collect the block medians on each side of a pivot.

    A single pass provides both the per-side counts and the candidates for the next pivot.
    """
    summaries = keys.select(
        side.alias("side"), array(*keys.columns).alias("key")
    ).mapInArrow(
        partial(_block_medians, block_size=block_size),
        "side long, key array<long>, size long",
    )
    side_medians = {_BELOW: [], _EQUAL: [], _ABOVE: []}
    for row in summaries.collect():
        side_medians[row.side].append(BlockMedian(tuple(row.key), row.size))
    return side_medians


def _block_medians(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(
        batches, lambda batch: np.ones(len(batch)), block_size
    ):
        sides = block["side"].to_numpy()
        keys = block["key"].flatten().to_numpy().reshape(len(block), -1)
        for side in np.unique(sides).tolist():
            side_keys = keys[sides == side]
            yield pa.record_batch(
                {"side": [side], "key": [_median(side_keys)], "size": [len(side_keys)]}
            )


def _median(keys: np.ndarray) -> list[int]:
    """Select the lexicographic median row in linear time, one column at a time."""
    rank = (len(keys) - 1) // 2
    for column in range(keys.shape[1]):
        values = keys[:, column]
        pivot = np.partition(values, rank)[rank]
        rank -= np.count_nonzero(values < pivot)
        keys = keys[values == pivot]
    return keys[0].tolist()
