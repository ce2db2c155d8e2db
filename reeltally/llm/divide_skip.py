"""Weighted T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, ICDE 2008).

A list's weight is the number of shingles it represents. The search returns the documents for which
the lists shared with the query have a total weight of at least T.
"""

from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

# Cost of a probe relative to a merge step, from the paper. Determines how many lists count as long.
_PROBE_COST = 0.0085

_PROBE_BATCH_SIZE = 1 << 20


def merge_skip(
    lists: list[list[int]], weights: list[int], threshold: int
) -> dict[int, int]:
    """Return the total weight of each document that reaches `threshold` in sorted, non-empty lists.

    A min-heap holds the head of each list. If the smallest head is below the threshold, so is every
    document before the head at which the cumulative weight would reach it, so all popped lists skip
    ahead to that head.
    """
    heap = [(doc_ids[0], list_idx) for list_idx, doc_ids in enumerate(lists)]
    heapify(heap)
    matches = {}
    while heap:
        min_doc_id, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == min_doc_id:
            popped.append(list_idx := heappop(heap)[1])
            weight += weights[list_idx]
        if weight >= threshold:
            matches[min_doc_id] = weight
            next_doc_id = min_doc_id + 1
        else:
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(list_idx := heappop(heap)[1])
                weight += weights[list_idx]
            if not heap:
                break
            next_doc_id = heap[0][0]
        for list_idx in popped:
            doc_ids = lists[list_idx]
            if doc_ids[-1] >= next_doc_id:
                heappush(heap, (doc_ids[bisect_left(doc_ids, next_doc_id)], list_idx))
    return matches


class InvertedLists:
    """An inverted index over a few hundred documents with zero-based IDs.

    All postings are stored in one sorted array, encoded as `list_idx * num_documents + doc_id`.
    """

    def __init__(self, names: np.ndarray, lengths: np.ndarray) -> None:
        """Build the index from concatenated list IDs (`names`), `lengths[i]` for document i."""
        self._documents = len(lengths)
        self._names, list_indices = np.unique(names, return_inverse=True)
        doc_ids = np.repeat(np.arange(self._documents), lengths)
        self._postings = np.sort(list_indices * self._documents + doc_ids)
        self._members = (self._postings % self._documents).tolist()

    def search(
        self, names: np.ndarray, weights: np.ndarray, threshold: int, doc_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and query overlaps of documents in `doc_range` that reach `threshold`."""
        list_indices = np.minimum(
            np.searchsorted(self._names, names), len(self._names) - 1
        )
        bases = list_indices * self._documents
        starts = np.searchsorted(self._postings, bases + doc_range.start)
        lengths = np.searchsorted(self._postings, bases + doc_range.stop) - starts
        present = np.flatnonzero((self._names[list_indices] == names) & (lengths > 0))
        if weights[present].sum() < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        # The long lists' total weight is below the threshold, so every match is in a short list.
        present = present[np.argsort(-lengths[present], kind="stable")]
        long_budget = min(
            threshold - 1, threshold / (_PROBE_COST * log2(lengths[present[0]]) + 1)
        )
        split_idx = np.searchsorted(
            np.cumsum(weights[present]), long_budget, side="right"
        )
        long = np.sort(present[:split_idx])
        short = present[split_idx:]

        spans = zip(starts[short].tolist(), lengths[short].tolist())
        merged = merge_skip(
            [self._members[start : start + length] for start, length in spans],
            weights[short].tolist(),
            threshold - int(weights[long].sum()),
        )
        candidates = np.fromiter(merged, np.int64, len(merged))
        overlaps = np.fromiter(merged.values(), np.int64, len(merged))
        overlaps += self._probe(bases[long], weights[long], candidates)
        is_match = overlaps >= threshold
        return candidates[is_match], overlaps[is_match]

    def _probe(
        self, bases: np.ndarray, weights: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Sum each candidate's weight over the lists starting at `bases`, using binary search."""
        total = np.zeros(len(candidates), np.int64)
        step = _PROBE_BATCH_SIZE // max(len(candidates), 1)
        for start in range(0, len(bases), step):
            probe_keys = bases[start : start + step, None] + candidates
            found = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            total += weights[start : start + step] @ (found == probe_keys)
        return total
