"""Document-level features that distinguish prose from lists, all-caps text, symbols and repetition.

No feature refers to a specific word or writing system, and all values are between 0 and 1.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.batches import run_starts
from reeltally.llm.words import split_words

# Each class is measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "brevity",
    "word_length",
    "short_words",
    "words_without_letters",
    "vocabulary_growth",
    "commonest_word",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "finished_lines",
)

_CLASS_OF_BYTE = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. `texts` must be non-empty and contain no nulls."""
    return np.column_stack(
        [*_byte_features(texts), *_word_features(texts), *_line_features(texts)]
    )


def _byte_features(texts: pa.Array) -> list[np.ndarray]:
    encoded = (np.frombuffer(text.as_buffer(), np.uint8) for text in texts)
    counts = np.stack(
        [np.bincount(text_bytes, minlength=256) for text_bytes in encoded]
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    return [frequencies @ _CLASS_OF_BYTE, entropy / 8]


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    word_ids, vocab, word_counts = split_words(texts)
    doc_ids = np.repeat(np.arange(len(texts)), word_counts)
    doc_lengths = np.maximum(word_counts, 1)

    def mean_by_doc(values: np.ndarray, group_ids: np.ndarray = doc_ids) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)) / doc_lengths

    word_lengths = pc.utf8_length(vocab).to_numpy()[word_ids]
    has_letter = pc.match_substring_regex(vocab, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    term_doc_ids, term_counts = _count_codes_by_owner(doc_ids, word_ids, len(vocab))
    max_term_counts = np.ones(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_doc_ids, term_counts)

    same_doc = doc_ids[1:] == doc_ids[:-1]
    first = word_ids[:-1][same_doc]
    second = word_ids[1:][same_doc]
    bigram_doc_ids = doc_ids[1:][same_doc]
    bigrams = first.astype(np.int64) * len(vocab) + second
    unique_bigram_doc_ids, bigram_counts = _count_codes_by_owner(
        bigram_doc_ids, bigrams, len(vocab) ** 2
    )
    mean_length = mean_by_doc(word_lengths)
    return [
        1 / np.sqrt(word_counts + 1),
        mean_length / (mean_length + 5),
        mean_by_doc(word_lengths <= 3),
        mean_by_doc(~has_letter[word_ids]),
        np.log1p(np.bincount(term_doc_ids, minlength=len(texts)))
        / np.log1p(doc_lengths),
        (max_term_counts - 1) / doc_lengths,
        mean_by_doc(first == second, bigram_doc_ids),
        mean_by_doc(bigram_counts - 1, unique_bigram_doc_ids),
    ]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    non_empty = pc.not_equal(lines, "")
    doc_ids = (
        lines_by_doc.value_parent_indices()
        .filter(non_empty)
        .to_numpy()
        .astype(np.int64)
    )
    lines = lines.filter(non_empty)
    line_counts = np.maximum(np.bincount(doc_ids, minlength=len(texts)), 1)
    line_ids = lines.dictionary_encode().indices.to_numpy()
    unique_line_doc_ids, occurrences = _count_codes_by_owner(
        doc_ids, line_ids, len(lines)
    )
    ends_with_punct = pc.match_substring_regex(
        pc.utf8_slice_codeunits(lines, -1), r"\p{Po}|\p{Pf}"
    )
    return [
        np.bincount(unique_line_doc_ids, occurrences - 1, len(texts)) / line_counts,
        np.bincount(doc_ids, ends_with_punct.to_numpy(zero_copy_only=False), len(texts))
        / line_counts,
    ]


def _count_codes_by_owner(
    doc_ids: np.ndarray, codes: np.ndarray, num_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group by (document, code) and return each group's document id and count."""
    keys = np.sort(doc_ids * num_codes + codes)
    starts = run_starts(keys)
    return keys[starts] // max(num_codes, 1), np.diff(starts, append=len(keys))
