"""Encode tables of small integers as compressed varints for shuffles and intermediate storage.

An encoded word id takes less than two bytes, compared with tens of bytes for a Spark row.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def compress_parts(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a byte array into parts of the given sizes and compress each part."""
    compressor = zstandard.ZstdCompressor(level=1)
    bounds = [0, *np.cumsum(sizes).tolist()]
    parts = [compressor.compress(data[start:end]) for start, end in pairwise(bounds)]
    return pa.array(parts, pa.binary())


def decompress_parts(parts: pa.Array) -> np.ndarray:
    """Decompress the parts and concatenate them into one byte array."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, parts.to_pylist())), np.uint8)


def encode_runs(columns: Sequence[np.ndarray], lengths: np.ndarray) -> pa.Array:
    """Encode non-negative integer columns as one column-major binary value per run of rows."""
    values = np.empty(len(columns) * int(lengths.sum()), np.int64)
    offsets, strides = _offsets_and_strides(lengths, len(columns))
    for column in columns:
        values[offsets] = column
        offsets += strides

    # Each byte holds seven bits, least significant first. The high bit is the continuation flag.
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = np.cumsum(sizes, dtype=np.int64)
    run_sizes = np.diff(byte_offsets[np.cumsum(lengths) * len(columns) - 1], prepend=0)
    data = np.empty(run_sizes.sum(), np.uint8)
    byte_offsets -= sizes
    while len(values):
        has_more = values > 127
        data[byte_offsets] = values.astype(np.uint8) | has_more * np.uint8(128)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        byte_offsets = byte_offsets[pending] + 1
    return compress_parts(data, run_sizes)


def decode_runs(runs: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    """Decode the output of `encode_runs` back into columns. Every run must be non-empty."""
    data = decompress_parts(runs)
    byte_offsets = np.flatnonzero(data < 128)
    values = data[byte_offsets].astype(np.int64)
    pending = np.flatnonzero(data[byte_offsets - 1] > 127)
    byte_offsets = byte_offsets[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[byte_offsets] & 127
        remaining = np.flatnonzero(data[byte_offsets - 1] > 127)
        pending = pending[remaining]
        byte_offsets = byte_offsets[remaining] - 1
    width = len(values) // int(lengths.sum())
    offsets, strides = _offsets_and_strides(lengths, width)
    return [values[offsets + column * strides] for column in range(width)]


def delta_encode(
    columns: Sequence[np.ndarray], lengths: np.ndarray
) -> list[np.ndarray]:
    """Delta-encode the sorted rows of each run.

    A row stores differences from the previous row up to and including the first changed column.
    """
    deltas = []
    is_delta = _run_continuation_mask(lengths)
    for column in columns:
        deltas.append(np.where(is_delta, np.diff(column, prepend=0), column))
        is_delta &= deltas[-1] == 0
    return deltas


def delta_decode(deltas: Sequence[np.ndarray], lengths: np.ndarray) -> list[np.ndarray]:
    """Restore the original columns from the output of `delta_encode`."""
    columns = []
    is_delta = _run_continuation_mask(lengths)
    for column in deltas:
        prefix_sums = np.cumsum(column)
        columns.append(
            prefix_sums
            - np.maximum.accumulate(np.where(is_delta, 0, prefix_sums - column))
        )
        is_delta &= column == 0
    return columns


def _run_continuation_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every row except the first of each run."""
    mask = np.ones(lengths.sum(), bool)
    mask[np.cumsum(lengths) - lengths] = False
    return mask


def _offsets_and_strides(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's offset in the flattened array and the stride between its columns."""
    run_starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.arange(len(run_starts)) + run_starts * (width - 1), np.repeat(
        lengths, lengths
    )
