"""The corpus-wide inverted index for the Jaccard join, mapping each document to its posting lists.

Most shingles occur in only one text and cannot contribute to an overlap, so they are counted and
then pruned. Shingles that occur in exactly the same texts have identical posting lists, which are
merged into one list weighted by the number of shingles. The result is a small fraction of the corpus.

Shingles, posting lists and owners (the shingle sets that postings refer to) are identified by 64-bit
hashes. A set's full fingerprint is a 128-bit hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reeltally.llm.batches import (
    pack_by_partition,
    release_memory,
    run_starts,
    slice_bounds,
    unpack_partition,
)
from reeltally.llm.frames import estimate_num_partitions
from reeltally.llm.words import splitmix64_mix, shingle_sets
from reeltally.plans.workspace import materialize

_POSTINGS_PER_BLOCK = 1 << 20
_POSTINGS_PER_TASK = 1 << 21

# A shingle in at least this many texts of a block is a hot key candidate. The most frequent ones are
# salted by owner to spread them across all tasks. Both paths are exact and never drop a shingle.
_HOT_SHINGLE_BLOCK_THRESHOLD = 8
_MAX_HOT_SHINGLES = 50_000

_SHINGLE_STATS_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in "doc_id mark n_shingles owner checksum shingle texts".split()
)


class _Block(NamedTuple):
    """Consecutive rows without the text column, and the postings of their distinct shingle sets."""

    rows: pa.Table
    shingles: np.ndarray
    owners: np.ndarray


class _HotShingles(NamedTuple):
    """Sorted hot shingles and their approximate document frequencies."""

    shingles: np.ndarray
    texts: np.ndarray

    def count(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's approximate document frequency, or 0 if it is not hot."""
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        indices = np.minimum(
            np.searchsorted(self.shingles, shingles), len(self.shingles) - 1
        )
        return np.where(self.shingles[indices] == shingles, self.texts[indices], 0)


def index_shingles(documents: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Index the shingles of (`doc_id`, `mark`, `text`) rows and return two DataFrames.

    The first has each row's `doc_id`, `mark`, `n_shingles` and shingle set hash, split into `owner`
    and `checksum`. The second has one row per `owner` that shares a shingle: its posting `lists`
    from shortest to longest, the suffix sums of their weights in `remaining`, and an `anchor`, a
    MinHash value that similar sets tend to share.

    The texts are scanned twice and never shuffled or materialized.
    """
    schema = ", ".join(f"{name} long" for name in _SHINGLE_STATS_SCHEMA.names)
    stats = materialize(
        documents.mapInArrow(partial(_compute_shingle_stats, width=width), schema),
        "census",
    )
    doc_stats = stats.filter(col("shingle").isNull()).drop("shingle", "texts")
    hot = _collect_hot_shingles(stats.filter(col("shingle").isNotNull()))
    total_shingles = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
    partitions = estimate_num_partitions(documents, total_shingles, _POSTINGS_PER_TASK)

    postings = documents.select("text").mapInArrow(
        partial(_partition_postings, width=width, hot=hot, partitions=partitions),
        "partition int, shingles binary, owners binary",
    )
    memberships = postings.repartitionById(partitions, "partition").mapInArrow(
        partial(_emit_posting_list_metadata, hot=hot, partitions=partitions),
        "partition int, owners binary, names binary, lengths binary, weights binary",
    )
    profiles = memberships.repartitionById(partitions, "partition").mapInArrow(
        _build_owner_profiles,
        "owner long, anchor long, lists array<long>, remaining array<long>",
    )
    return doc_stats, profiles


def _iter_shingle_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[_Block]:
    """Shingle a partition in blocks of bounded size, deduplicating shingle sets in each block."""

    def build_block() -> _Block:
        owners = np.frombuffer(b"".join(sets_by_digest), np.uint64)[::2]
        owners = np.repeat(
            owners, [len(shingle_set) for shingle_set in sets_by_digest.values()]
        )
        return _Block(
            pa.Table.from_batches(rows),
            np.concatenate(list(sets_by_digest.values())),
            owners,
        )

    release_memory()
    rows, sets_by_digest, size = [], {}, 0
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            slice_sets = shingle_sets(batch["text"][start:end].fill_null(""), width)
            digests = [
                xxhash.xxh3_128_digest(shingle_set) for shingle_set in slice_sets
            ]
            set_sizes = np.array([len(shingle_set) for shingle_set in slice_sets])
            owner, checksum = (
                np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            )
            input_cols = {
                name: batch[name][start:end]
                for name in batch.schema.names
                if name != "text"
            }
            derived_cols = {
                "n_shingles": set_sizes,
                "owner": owner,
                "checksum": checksum,
            }
            rows.append(pa.record_batch(input_cols | derived_cols))
            sets_by_digest.update(zip(digests, slice_sets))
            size += set_sizes.sum() + len(set_sizes)
            if size >= _POSTINGS_PER_BLOCK:
                yield build_block()
                rows, sets_by_digest, size = [], {}, 0
    if rows:
        yield build_block()


def _compute_shingle_stats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and one per shingle that is frequent within a block."""
    for rows, shingles, _ in _iter_shingle_blocks(batches, width):
        shingles = np.sort(shingles).view(np.int64)
        starts = run_starts(shingles)
        doc_freqs = np.diff(starts, append=len(shingles))
        is_frequent = doc_freqs >= _HOT_SHINGLE_BLOCK_THRESHOLD
        frequent = pa.table(
            {"shingle": shingles[starts[is_frequent]], "texts": doc_freqs[is_frequent]}
        )
        stats = pa.concat_tables(
            [_SHINGLE_STATS_SCHEMA.empty_table(), rows, frequent],
            promote_options="default",
        )
        yield from stats.combine_chunks().to_batches()


def _collect_hot_shingles(counts: DataFrame) -> _HotShingles:
    totals = counts.groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top_shingles = (
        totals.orderBy(desc("texts"), "shingle").limit(_MAX_HOT_SHINGLES).toArrow()
    )
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return _HotShingles(shingles[order], top_shingles["texts"].to_numpy()[order])


def _partition_postings(
    batches: Iterable[pa.RecordBatch], width: int, hot: _HotShingles, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Partition postings by shingle, salting hot shingles by owner to avoid skew."""
    for _, shingles, owners in _iter_shingle_blocks(batches, width):
        is_hot = np.concatenate(
            [hot.count(chunk) > 0 for chunk in np.array_split(shingles, 16)]
        )
        partition_keys = np.bitwise_xor(
            shingles, owners, out=shingles.copy(), where=is_hot
        )
        yield pack_by_partition(
            partition_keys, partitions, shingles=shingles, owners=owners
        )


def _iter_repeated_postings(
    batches: Iterable[pa.RecordBatch], hot: _HotShingles
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted, deduplicated postings of a partition's repeated or hot shingles.

    Processes one of 16 hash buckets at a time to limit memory use beyond the postings themselves.
    """
    release_memory()
    all_shingles, all_owners = unpack_partition(
        batches, shingles=np.uint64, owners=np.uint64
    )
    buckets = (all_shingles >> 60).astype(np.uint8)
    for bucket in range(16):
        indices = np.flatnonzero(buckets == bucket)
        indices = indices[np.argsort(all_shingles[indices])]
        starts = run_starts(all_shingles[indices])
        posting_counts = np.diff(starts, append=len(indices))
        is_hot = hot.count(all_shingles[indices[starts]]) > 0
        indices = indices[np.repeat((posting_counts > 1) | is_hot, posting_counts)]
        shingles, owners = _lexsort_columns(all_shingles[indices], all_owners[indices])
        unique_idx = run_starts(shingles, owners)
        yield shingles[unique_idx], owners[unique_idx]


def _emit_posting_list_metadata(
    batches: Iterable[pa.RecordBatch], hot: _HotShingles, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Emit the id, length and weight of each owner's shared posting lists, partitioned by owner.

    A list's id is a hash of its members. A hot shingle's list is split across partitions, so it
    uses the shingle hash as its id instead.
    """
    shingles, owners = map(np.concatenate, zip(*_iter_repeated_postings(batches, hot)))
    starts = run_starts(shingles)
    owner_counts = np.diff(starts, append=len(shingles))
    hot_counts = hot.count(shingles[starts])
    list_ids = np.where(
        hot_counts > 0,
        shingles[starts],
        np.add.reduceat(splitmix64_mix(owners), starts),
    )
    lengths = np.repeat(
        np.where(hot_counts > 0, hot_counts, owner_counts), owner_counts
    )
    is_shared = lengths > 1
    owners, list_ids, lengths = _lexsort_columns(
        owners[is_shared],
        np.repeat(list_ids, owner_counts)[is_shared],
        lengths[is_shared].astype(np.float32),
    )
    unique_idx = run_starts(owners, list_ids)
    yield pack_by_partition(
        owners[unique_idx],
        partitions,
        owners=owners[unique_idx],
        names=list_ids[unique_idx],
        lengths=lengths[unique_idx],
        weights=np.diff(unique_idx, append=len(owners)).astype(np.int32),
    )


def _build_owner_profiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build each owner's profile, with posting lists in a global order: by length, then by id."""
    owners, lengths, list_ids, weights = _lexsort_columns(
        *unpack_partition(
            batches,
            owners=np.int64,
            lengths=np.float32,
            names=np.int64,
            weights=np.int32,
        )
    )
    unique_idx = run_starts(owners, list_ids)
    owners = owners[unique_idx]
    list_ids = list_ids[unique_idx]
    weights = np.add.reduceat(weights, unique_idx, dtype=np.int64)

    starts = run_starts(owners)
    offsets = np.append(starts, len(owners)).astype(np.int32)
    prefix_sums = np.cumsum(weights)
    suffix_sums = (
        np.repeat(prefix_sums[offsets[1:] - 1], np.diff(offsets))
        - prefix_sums
        + weights
    )

    # Weighted MinHash: hash each list to an exponential variate (rate = weight) and take the argmin.
    variates = (
        -np.log((splitmix64_mix(list_ids.view(np.uint64)) + 1.0) / 2.0**64) / weights
    )
    anchors = list_ids[np.lexsort((variates, owners))[starts]]
    yield pa.record_batch(
        {
            "owner": owners[starts],
            "anchor": anchors,
            "lists": pa.ListArray.from_arrays(offsets, list_ids),
            "remaining": pa.ListArray.from_arrays(offsets, suffix_sums),
        }
    )


def _lexsort_columns(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort records by their first column, then their second, and so on."""
    order = np.lexsort(columns[::-1])
    return [column[order] for column in columns]
