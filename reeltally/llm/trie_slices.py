"""Per-task operations that build, smooth or query one slice of the n-gram trie.

The corpus n-grams are range-partitioned into slices of roughly equal size at sampled boundary
n-grams (`cuts`). A very frequent word or bigram simply spans several slices. Only nodes on a
boundary's path can belong to more than one slice, so only their counts need to be exchanged.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from reeltally.llm.batches import rebatch_by_size, release_memory
from reeltally.llm.ngram_trie import ABSENT, Trie, deduplicate_ngrams, quantise
from reeltally.llm.shared_files import load_batch, write_batch
from reeltally.llm.varints import (
    compress_parts,
    decode_runs,
    encode_runs,
    delta_decode,
    delta_encode,
)

RUNS_SCHEMA = "slice int, length long, run binary"
BUILT_SLICE_SCHEMA = (
    "slice int, trie string, counts binary, once array<long>, twice array<long>,"
    " shared array<struct<gram: array<long>, node: long, count: long, successors: long>>"
)
SLICE_FILES_SCHEMA = "slice int, trie string, weights string"
LOOKUP_RESULT_SCHEMA = "block long, slice int, codes binary"

_SHARED_NODE_TYPE = pa.struct(
    dict(
        gram=pa.list_(pa.int64()),
        node=pa.int64(),
        count=pa.int64(),
        successors=pa.int64(),
    )
)

# Number of n-grams per decode-and-sort batch and per lookup batch, respectively.
_NGRAM_BATCH_SIZE = 1 << 19
_SEARCH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class TrieSlices:
    """A range-partitioned trie whose slice files are stored in the shared `folder`.

    `cuts` holds the first n-gram of every slice except the first.
    """

    folder: str
    cuts: np.ndarray

    def __len__(self) -> int:
        return self.cuts.shape[1] + 1

    @property
    def order(self) -> int:
        return len(self.cuts)

    def deal(self, ngrams: np.ndarray, *extra_columns: np.ndarray) -> pa.RecordBatch:
        """Partition sorted, distinct n-grams and any extra integer columns by slice.

        Returns one `RUNS_SCHEMA` row per non-empty slice.
        """
        bounds = np.searchsorted(_to_sort_keys(ngrams), self._comparable_cuts)
        lengths = np.diff(bounds, prepend=0, append=ngrams.shape[1])
        slice_ids = np.flatnonzero(lengths).astype(np.int32)
        runs = encode_runs(
            [*delta_encode(ngrams, lengths[slice_ids]), *extra_columns],
            lengths[slice_ids],
        )
        return pa.record_batch(
            {"slice": slice_ids, "length": lengths[slice_ids], "run": runs}
        )

    def build(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge one slice's n-gram counts, write its trie and yield a `BUILT_SLICE_SCHEMA` row.

        The next slice's first n-gram is added with a count of 0, so that lookups of unseen n-grams
        that sort just before it can still find its contexts in this slice.
        """
        runs = [batch for batch in batches if len(batch)]
        if not runs:
            return
        slice_id = runs[0]["slice"][0].as_py()
        upper_bound = self.cuts[:, slice_id : slice_id + 1]
        trie, counts = Trie.of(*self._merge(runs, upper_bound))
        shared_nodes = _shared_nodes(
            trie, counts, self.cuts[:, max(slice_id - 1, 0) : slice_id], upper_bound
        )

        def count_nodes_with_frequency(frequency: int) -> list[int]:
            """Count matching nodes per level, excluding shared nodes, whose counts are partial."""
            nodes_per_level = [np.count_nonzero(level == frequency) for level in counts]
            for node in shared_nodes:
                nodes_per_level[len(node["gram"]) - 1] -= node["count"] == frequency
            return nodes_per_level

        all_counts = np.concatenate(counts)
        yield pa.record_batch(
            {
                "slice": pa.array([slice_id], pa.int32()),
                "trie": [write_batch(self.folder, trie.to_batch())],
                "counts": encode_runs([all_counts], np.array([len(all_counts)])),
                "once": [count_nodes_with_frequency(1)],
                "twice": [count_nodes_with_frequency(2)],
                "shared": pa.array([shared_nodes], pa.list_(_SHARED_NODE_TYPE)),
            }
        )
        release_memory()

    def smooth(
        self, batches: Iterable[pa.RecordBatch], discounts: Sequence[float]
    ) -> Iterator[pa.RecordBatch]:
        """Write the smoothed weights of built slices and yield `SLICE_FILES_SCHEMA` rows.

        Shared nodes must already be aggregated across slices. For each level after the first, the
        file stores one byte per context (its backoff weight) and one byte per n-gram (its
        discounted probability). An n-gram that ends a text is not a context and has a backoff
        byte of 0.
        """
        for built_slice in (row for batch in batches for row in batch.to_pylist()):
            levels = Trie.from_batch(
                load_batch(self.folder, built_slice["trie"])
            ).levels
            level_ends = np.cumsum([level.words.size for level in levels])
            counts = np.split(
                decode_runs(pa.array([built_slice["counts"]]), level_ends[-1:])[0],
                level_ends[:-1],
            )
            for node in built_slice["shared"]:
                counts[len(node["gram"]) - 1][node["node"]] = node["count"]
            weights = []
            for length, (level, discount) in enumerate(
                zip(levels[1:], discounts), start=1
            ):
                successors = level.successor_counts()
                context_counts = np.repeat(counts[length - 1], successors)
                for node in built_slice["shared"]:
                    if len(node["gram"]) == length:
                        successors[node["node"]] = node["successors"]
                backoff = quantise(discount * successors / counts[length - 1])
                weights.append(backoff * (successors > 0))
                weights.append(quantise((counts[length] - discount) / context_counts))
            weights_file = write_batch(self.folder, pa.record_batch({"codes": weights}))
            slice_id = pa.array([built_slice["slice"]], pa.int32())
            yield pa.record_batch(
                {
                    "slice": slice_id,
                    "trie": [built_slice["trie"]],
                    "weights": [weights_file],
                }
            )

    def answer(
        self, batches: Iterable[pa.RecordBatch], files: Sequence[tuple[str, str]]
    ) -> Iterator[pa.RecordBatch]:
        """Look up one slice's runs, each from a `block`, and yield `LOOKUP_RESULT_SCHEMA` rows.

        For each n-gram, `codes` holds the weight bytes along its trie path, in the same order as
        the weights file, padded with zeros from the first missing node.
        """
        trie = weights = None
        for runs in rebatch_by_size(batches, _run_lengths, _NGRAM_BATCH_SIZE):
            if trie is None:
                trie_file, weights_file = files[runs["slice"][0].as_py()]
                trie = Trie.from_batch(load_batch(self.folder, trie_file))
                weights = [
                    row.values.to_numpy()
                    for row in load_batch(self.folder, weights_file)[0]
                ]
            ngrams, inverse = deduplicate_ngrams(self._unpack(runs))
            chunks = np.array_split(
                ngrams, 1 + ngrams.shape[1] // _SEARCH_BATCH_SIZE, axis=1
            )
            codes = np.concatenate(
                [_look_up_ngrams(trie, weights, chunk) for chunk in chunks]
            )
            results = compress_parts(
                codes.take(inverse, 0).ravel(), _run_lengths(runs) * len(weights)
            )
            yield runs.select(["block", "slice"]).append_column("codes", results)
        release_memory()

    @cached_property
    def _comparable_cuts(self) -> np.ndarray:
        return _to_sort_keys(self.cuts)

    def _unpack(self, runs: pa.RecordBatch) -> list[np.ndarray]:
        columns = decode_runs(runs["run"], _run_lengths(runs))
        return (
            delta_decode(columns[: self.order], _run_lengths(runs))
            + columns[self.order :]
        )

    def _merge(
        self, runs: list[pa.RecordBatch], upper_bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in `runs` and `upper_bound`, with their summed counts."""
        chunks = map(
            self._unpack, rebatch_by_size(runs, _run_lengths, _NGRAM_BATCH_SIZE)
        )
        *ngrams, counts = map(
            np.concatenate, zip(*chunks, [*upper_bound, np.zeros_like(upper_bound[0])])
        )
        ngrams, inverse = deduplicate_ngrams(ngrams)
        return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _run_lengths(runs: pa.RecordBatch) -> np.ndarray:
    return runs["length"].to_numpy()


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as an order-preserving byte string."""
    return np.ascontiguousarray(ngrams.T, ">i8").view(f"S{8 * len(ngrams)}").ravel()


def _shared_nodes(
    trie: Trie,
    counts: list[np.ndarray],
    lower_bound: np.ndarray,
    upper_bound: np.ndarray,
) -> list[dict]:
    """Return this slice's partial count and successor count for each node on a boundary's path.

    Successors on the upper bound's path are left to later slices to avoid double counting.
    """
    nodes = {}
    for boundary, num_excluded in ((lower_bound, 0), (upper_bound, 1)):
        path = [
            int(node_ids[0])
            for node_ids in trie.walk(boundary)
            if len(node_ids) and node_ids[0] != ABSENT
        ]
        for length, node in enumerate(path, start=1):
            successors = 0
            if length < len(path):
                start, end = trie.levels[length].pointers.at(np.array([node, node + 1]))
                successors = int(end - start) - num_excluded
            ngram = boundary[:length, 0].tolist()
            count = int(counts[length - 1][node])
            nodes[length, node] = dict(
                gram=ngram, node=node, count=count, successors=successors
            )
    return list(nodes.values())


def _look_up_ngrams(
    trie: Trie, weights: Sequence[np.ndarray], ngrams: np.ndarray
) -> np.ndarray:
    path = list(trie.walk(ngrams))
    codes = np.zeros((ngrams.shape[1], len(weights)), np.uint8)
    for column, level_weights in enumerate(weights):
        nodes = path[(column + 1) // 2]
        present = np.flatnonzero(nodes != ABSENT)
        codes[present, column] = level_weights[nodes[present]]
    return codes
