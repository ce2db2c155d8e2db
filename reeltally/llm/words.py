"""Tokenize a batch of texts into words and word shingles, as NumPy arrays.

Words are delimited by ASCII whitespace, and only A-Z are lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reeltally.llm.batches import concat_ranges, run_starts


class TokenizedTexts(NamedTuple):
    """A batch's words in order, as indices into `distinct`, with the word count of each text."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into dictionary-encoded words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Map each byte through a 256-entry translation table. Texts must be non-null."""
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(table))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, translated])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    codes, distinct, counts = split_words(texts)
    word_bytes = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that shingles never span two texts and short texts reach full width.
    padded_lengths = counts + width - 1
    starts = np.cumsum(padded_lengths) - padded_lengths
    total_length = int(padded_lengths.sum())
    padded_hashes = np.zeros(total_length + width, np.uint64)
    padded_hashes[concat_ranges(starts, counts)] = hashes[codes]
    shingles = np.zeros(total_length, np.uint64)
    for offset, factor in enumerate(
        splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        shingles += padded_hashes[offset : offset + total_length] * factor

    ends = starts + np.maximum(counts - width + 1, np.minimum(counts, 1))
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]
