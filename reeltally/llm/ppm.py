"""Byte-level prediction by partial matching (PPM): method C with exclusions and static counts.

An n-gram is a byte and its preceding context, packed into a big-endian integer. Texts are
left-padded with `PAD`, which never occurs in UTF-8, so their first bytes also have full contexts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltally.llm.batches import SLICE_BYTES, run_starts

PAD = 0xFF


class Level(NamedTuple):
    """The context tree nodes at one depth, with counts of the bytes observed after each context.

    `unseen` is the parent's total count for the bytes not observed at the node, where the parent is
    the node's context without its oldest byte. Only those bytes remain possible after an escape.
    """

    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    unseen: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Build the tree levels for depths 0 to `order` from the highest-order n-gram counts."""
    levels: list[Level] = []
    for depth in range(order + 1):
        suffixes, inverse = np.unique(
            _ngram_suffix(ngrams, depth + 1), return_inverse=True
        )
        suffix_counts = np.bincount(inverse, counts)
        starts = run_starts(suffixes >> 8)
        contexts = suffixes[starts] >> 8
        distinct = np.diff(starts, append=len(suffixes))
        unseen = 256.0 - distinct
        if levels:
            parent = levels[-1]
            seen = parent.counts[
                np.searchsorted(parent.grams, _ngram_suffix(suffixes, depth))
            ]
            unseen = parent.totals[
                np.searchsorted(parent.contexts, _ngram_suffix(contexts, depth - 1))
            ]
            unseen = unseen - np.add.reduceat(seen, starts)
        totals = np.add.reduceat(suffix_counts, starts)
        levels.append(
            Level(contexts, totals, distinct, unseen, suffixes, suffix_counts)
        )
    return levels


def compute_code_lengths(tree: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the exact code length, in bits, of the last byte of each n-gram.

    Coding starts at the longest observed context. If the byte was not observed in that context, it
    escapes to the next shorter one, with an escape count equal to the context's number of distinct
    bytes. Below the empty context, all unseen bytes are equally likely.
    """
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    backoff_total = np.full(len(ngrams), np.nan)
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = _ngram_suffix(ngrams[pending], depth + 1)
        node, context_found = _search_sorted_keys(level.contexts, suffixes >> 8)
        ngram_idx, ngram_found = _search_sorted_keys(level.grams, suffixes)
        total = (
            np.where(np.isnan(backoff_total), level.totals[node], backoff_total)
            + level.distinct[node]
        )
        count = np.where(ngram_found, level.counts[ngram_idx], level.distinct[node])
        bits[pending] += np.where(context_found, np.log2(total / count), 0)
        backoff_total = np.where(context_found, level.unseen[node], backoff_total)[
            ~ngram_found
        ]
        pending = pending[~ngram_found]
    bits[pending] += np.log2(backoff_total)
    return bits


def iter_ngram_windows(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram ending at each byte, in windows of bounded size regardless of text length.

    Each window is a tuple of the n-grams, the start offset of each text chunk within them, and the
    row index of each chunk's text.
    """

    def build_window() -> tuple[np.ndarray, ...]:
        # An unaligned big-endian view reads the eight bytes ending at each position.
        data = b"".join([bytes(7), *chunks])
        ngrams = _ngram_suffix(
            np.ndarray(len(data) - 7, ">i8", data, strides=1), order + 1
        )
        sizes = np.array([len(chunk) for chunk in chunks])
        starts = np.cumsum(sizes) - sizes
        is_coded = np.ones(len(ngrams), bool)
        is_coded[(starts[:, None] + np.arange(order)).ravel()] = False
        return (
            ngrams[is_coded],
            starts - order * np.arange(len(chunks)),
            np.array(row_indices),
        )

    chunks, row_indices, window_bytes = [], [], 0
    for row_idx, text in enumerate(texts.cast(pa.large_binary())):
        padded = bytes([PAD] * order) + (text.as_py() or b"")
        for start in range(0, len(padded) - order, SLICE_BYTES):
            chunks.append(padded[start : start + SLICE_BYTES + order])
            row_indices.append(row_idx)
            if (window_bytes := window_bytes + len(chunks[-1])) >= SLICE_BYTES:
                yield build_window()
                chunks, row_indices, window_bytes = [], [], 0
    if chunks:
        yield build_window()


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted keys, returning an in-bounds index and a match flag per query."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
