"""A word n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, SIGIR 2017).

Level k stores the sorted distinct k-grams, each as the id of its last word only. The successors of
a context form a range of the next level, delimited by non-decreasing pointers. Ids increase within
a range, and each range is offset by the end of the previous one, so the whole level is also an
increasing sequence. Looking up a word after a context is a successor search from that base offset.

N-grams are represented as arrays with one row per position in the n-gram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reeltally.llm.batches import run_starts
from reeltally.llm.elias_fano import EliasFano

# The word id that marks the start and end of a document. It also pads n-grams past the end.
BOUNDARY = 0

ABSENT = -1

# Dequantization table: code 0 means no value, and the rest map to probabilities from 1 to 1e-16.
# Log10 values are spaced quadratically, with steps from a thousandth near 1 to an eighth at 1e-16.
_DECADES = 16
PROBABILITIES = np.append(0.0, 10 ** -(_DECADES * np.linspace(0, 1, 255) ** 2))


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Encode each probability as the one-byte index of the nearest nonzero `PROBABILITIES` entry."""
    neg_log_probs = -np.log10(np.clip(probabilities, PROBABILITIES[-1], 1))
    return (1 + np.rint(254 * np.sqrt(neg_log_probs / _DECADES))).astype(np.uint8)


def deduplicate_ngrams(ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them.

    Sorts by one word position at a time, last to first. Each sort key packs its current position
    into the low bits, which makes the fast default sort stable.
    """
    count = len(ngrams[0])
    sort_order = positions = np.arange(count)
    for words in reversed(ngrams):
        keys = words[sort_order] << count.bit_length() | positions
        keys.sort()
        sort_order = sort_order[keys & (1 << count.bit_length()) - 1]
    starts = run_starts(*(words[sort_order] for words in ngrams))
    inverse = np.empty(count, np.int64)
    inverse[sort_order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=count)
    )
    return np.stack([words[sort_order[starts]] for words in ngrams]), inverse


@dataclass(frozen=True)
class Level:
    """The n-grams of one length, stored as `pointers` from their contexts and their last `words`."""

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, pointers: np.ndarray, words: np.ndarray) -> "Level":
        sizes = np.diff(pointers)
        spans = words[pointers[1:][sizes > 0] - 1] + 1
        base_offsets = np.repeat(np.cumsum(spans) - spans, sizes[sizes > 0])
        return cls(EliasFano.of(pointers), EliasFano.of(words + base_offsets))

    def successor_counts(self) -> np.ndarray:
        """Return the number of distinct words that follow each context."""
        return np.diff(self.pointers.at(np.arange(self.pointers.size)))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's node under its context node in the previous level, or `ABSENT`."""
        run_offsets = run_starts(contexts)
        run_lengths = np.diff(run_offsets, append=len(contexts))
        start = self.pointers.at(contexts[run_offsets])
        end = self.pointers.at(contexts[run_offsets] + 1)
        base_offsets = np.zeros(len(run_offsets), np.int64)
        base_offsets[start > 0] = self.words.at(start[start > 0] - 1) + 1
        nodes, is_match = self.words.successor(
            np.repeat(base_offsets, run_lengths) + words
        )
        return np.where(is_match & (nodes < np.repeat(end, run_lengths)), nodes, ABSENT)


@dataclass(frozen=True)
class Trie:
    """An n-gram trie whose levels start at unigrams. The first level has only the empty context."""

    levels: list[Level]

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple["Trie", list[np.ndarray]]:
        """Build a trie from sorted distinct n-grams, and sum `counts` per node at each level."""
        levels = []
        level_counts = []
        contexts = np.zeros(1, np.int64)
        for length in range(1, len(ngrams) + 1):
            nodes = run_starts(*ngrams[:length])
            node_counts = np.add.reduceat(counts, nodes)
            if length > 2:
                within_document = ngrams[length - 2][nodes] != BOUNDARY
                nodes = nodes[within_document]
                node_counts = node_counts[within_document]
            pointers = np.append(np.searchsorted(nodes, contexts), len(nodes))
            levels.append(Level.of(pointers, ngrams[length - 1][nodes]))
            level_counts.append(node_counts)
            contexts = nodes
        return cls(levels), level_counts

    def walk(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """For each level, yield the node matching each n-gram's prefix, or `ABSENT`.

        Adjacent n-grams with a common prefix share lookups, so sorted input is fastest.
        """
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for level, words in zip(self.levels, ngrams):
            run_offsets = run_starts(nodes, words)
            run_nodes = nodes[run_offsets]
            active_offsets = run_offsets[run_nodes != ABSENT]
            run_nodes[run_nodes != ABSENT] = level.find(
                nodes[active_offsets], words[active_offsets]
            )
            nodes = np.repeat(run_nodes, np.diff(run_offsets, append=len(nodes)))
            yield nodes

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the trie to a record batch with one row per Elias-Fano sequence."""
        sequences = [
            seq for level in self.levels for seq in (level.pointers, level.words)
        ]
        fields = ("size", "width", "lows", "highs")
        return pa.record_batch(
            {name: [getattr(seq, name) for seq in sequences] for name in fields}
        )

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "Trie":
        """Deserialize a trie as a zero-copy view of the batch's buffers."""
        sequences = [
            EliasFano(
                size.as_py(),
                width.as_py(),
                lows.values.to_numpy(),
                highs.values.to_numpy(),
            )
            for size, width, lows, highs in zip(*batch.columns)
        ]
        return cls([Level(*pair) for pair in zip(sequences[::2], sequences[1::2])])
