"""Arrow batch helpers for tasks: size-bounded slicing, sorted grouping and packed shuffles."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses tens of times the input size, so small slices bound memory and fit in cache.
SLICE_BYTES = 1 << 20


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a string or binary array into row ranges of at most `max_bytes` plus one row."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return run_bounds((np.cumsum(sizes) - sizes) // max_bytes)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield size-bounded slices of `texts`, replacing nulls with empty strings."""
    for start, end in slice_bounds(texts):
        yield texts[start:end].fill_null("")


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches so row sizes from `size_fn` sum to `target_size`, within one row."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_size = 0
        for batch in batches:
            row_sizes = size_fn(batch).astype(np.int64)
            group_ids = (total_size + np.cumsum(row_sizes) - row_sizes) // target_size
            total_size += int(row_sizes.sum())
            for start, end in run_bounds(group_ids):
                yield group_ids[start], batch[start:end]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end indices of each run of equal consecutive keys."""
    return pairwise([*run_starts(*keys).tolist(), len(keys[0])])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from a partition already sorted by the integer key columns."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in run_bounds(*key_columns):
                yield tuple(column[start] for column in key_columns), batch[start:end]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def pack_by_partition(
    keys: np.ndarray, partitions: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition small records by key and pack them into one row of binary columns per `partition`.

    Shuffling packed rows moves only the raw bytes and avoids Spark's row overhead for each record.
    """
    partition_ids = (keys % partitions).astype(np.min_scalar_type(partitions))
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    bounds = list(run_bounds(partition_ids))
    packed = {
        "partition": pa.array(
            [int(partition_ids[start]) for start, _ in bounds], pa.int32()
        )
    }
    for name, column in columns.items():
        column = column[order]
        packed[name] = pa.array(
            [column[start:end].tobytes() for start, end in bounds], pa.binary()
        )
    return pa.record_batch(packed)


def unpack_partition(
    batches: Iterable[pa.RecordBatch], **dtypes: type
) -> list[np.ndarray]:
    """Unpack the named columns of all records that `pack_by_partition` sent to this partition."""
    buffers = {name: bytearray() for name in dtypes}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += b"".join(batch[name].to_pylist())
    return [np.frombuffer(buffers[name], dtype) for name, dtype in dtypes.items()]
