"""Find words at edit distance 1 by dynamic programming over a sorted list.

The edit matrix of a query and a word has one row per character of the word, so adjacent words in a
sorted list share the rows of their longest common prefix (LCP). A query reuses those rows as it
scans the list and computes only the rows beyond the LCP. For distance 1, only a band of three cells
around the diagonal matters. Once all three exceed 1, no word with that prefix can match, and the
query skips the entire range that shares it.

All queries advance in lockstep, one row at a time, so each step is a few vectorized operations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import concat_ranges

# Number of non-matching padding slots after each word, for matrix rows beyond its end.
_MARGIN = 3

# Sentinel LCP for the first word of each list and for the position after the last list.
_NEW_LIST = -1


class SortedLists:
    """Concatenated lists of distinct, non-empty words, each sorted in code point order.

    Attributes:
        lengths: Length of each word in code points.
        rows_computed: Total number of edit matrix rows computed by all scans so far.
    """

    def __init__(self, words: pa.Array, is_list_start: np.ndarray) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.rows_computed = 0
        padded_lengths = 1 + self.lengths + _MARGIN
        self._starts = np.cumsum(padded_lengths) - padded_lengths
        self._points = np.full(padded_lengths.sum(), -1, np.int32)
        encoded = "".join(words.to_pylist()).encode("utf-32-le")
        self._points[concat_ranges(self._starts + 1, self.lengths)] = np.frombuffer(
            encoded, "<i4"
        )
        self._lcps = self._adjacent_lcps(is_list_start)
        self._next_shorter = _next_smaller_indices(self._lcps)

    def one_edit_from(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of (query, word) pairs in the same list at edit distance exactly 1."""
        points = self._points
        starts = self._starts
        lengths = self.lengths
        lcps = self._lcps
        list_starts = np.flatnonzero(lcps == _NEW_LIST)
        word = list_starts[np.searchsorted(list_starts, queries, "right") - 1]
        depth = np.zeros(len(queries), np.int64)

        # The row for a word prefix of length d is stored at the query's start offset plus d. Its
        # three cells hold the distances to the query's prefixes of length d - 1, d and d + 1.
        band = np.empty((3, len(points)), np.int8)
        band[:, starts] = [[2], [0], [1]]
        matches = [np.empty((2, 0), np.int64)]
        while len(queries):
            self.rows_computed += len(queries)
            depth += 1
            row, char = starts[queries] + depth, points[starts[word] + depth]
            lower, diag, upper = (cells[row - 1] for cells in band)
            lower = np.minimum(lower + (points[row - 1] != char), diag + 1)
            diag = np.minimum(
                diag + (points[row] != char), np.minimum(lower, upper) + 1
            )
            upper = np.minimum(upper + (points[row + 1] != char), diag + 1)
            band[0, row], band[1, row], band[2, row] = lower, diag, upper

            can_prune = np.minimum(np.minimum(lower, diag), upper) > 1
            # When compared with itself, a query needs only the rows shared with the next word.
            can_prune |= (word == queries) & (depth > lcps[word + 1])
            completed = np.flatnonzero((depth == lengths[word]) & ~can_prune)
            length_diff = lengths[queries[completed]] - depth[completed]
            in_band = np.abs(length_diff) <= 1
            hits = completed[in_band][
                band[1 + length_diff[in_band], row[completed[in_band]]] == 1
            ]
            matches.append(np.stack([queries[hits], word[hits]]))

            pruned = np.flatnonzero(can_prune)
            word[completed] += 1
            word[pruned] = self._past_prefix(word[pruned], depth[pruned])
            advanced = np.append(completed, pruned)
            depth[advanced] = lcps[word[advanced]]
            if not (active := depth != _NEW_LIST).all():
                queries = queries[active]
                word = word[active]
                depth = depth[active]
        return tuple(np.concatenate(matches, axis=1))

    def _past_prefix(self, words: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """For each word, find the next word that does not share its prefix of length `depths`."""
        words = words + 1
        active = np.flatnonzero(self._lcps[words] >= depths)
        while len(active):
            words[active] = self._next_shorter[words[active]]
            active = active[self._lcps[words[active]] >= depths[active]]
        return words

    def _adjacent_lcps(self, is_list_start: np.ndarray) -> np.ndarray:
        lcps = np.where(np.append(is_list_start, True), _NEW_LIST, 0)
        active = np.flatnonzero(~is_list_start)
        while len(active):
            offset = lcps[active] + 1
            current, previous = (
                self._points[self._starts[active - i] + offset] for i in (0, 1)
            )
            active = active[(current == previous) & (current >= 0)]
            lcps[active] += 1
        return lcps


def _next_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's next smaller value, or the last index if there is none."""
    next_smaller = [len(values) - 1] * len(values)
    stack = []
    values = values.tolist()
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            next_smaller[stack.pop()] = i
        stack.append(i)
    return np.array(next_smaller)
