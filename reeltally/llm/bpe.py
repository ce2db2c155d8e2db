"""BPE encoding and decoding with end-of-word suffixes, matching the `tokenizers` library's ids.

Each task collects the uncached words in its texts and encodes them together in one trie traversal
(`bpe_trie`). Each text is then assembled from its encoded words. No shuffle is required.
"""

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, filterfalse
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reeltally.llm.batches import release_memory, slice_bounds
from reeltally.llm.bpe_trie import TrieEncoder, word_to_symbols

_MAX_REMEMBERED_CHUNKS = 500_000

# A vocabulary file must declare exactly this preprocessing, since plain text bypasses `tokenizers`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Below this code point, Unicode versions agree on classes and case, and all text is already NFC.
_END_OF_LATIN = "\u0250"

# Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 and above.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 0x100 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


class Vocabulary(NamedTuple):
    """The parts of a tokenizer file that executors need."""

    tokens: list[str]
    ids: dict[str, int]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]
    preparation: str

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a lowercasing byte-level BPE with end-of-word suffixes; reject any other kind."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        suffix = model.get("end_of_word_suffix")
        vocab = model["vocab"]
        unsupported_options = [
            model.get(o)
            for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            t[o]
            for t in added_tokens
            for o in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        alphabet = bytes(range(256)).decode("latin-1").translate(_BYTE_SYMBOLS)
        if (
            not suffix
            or any([config["decoder"], *unsupported_options])
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not all(
                symbol in vocab and symbol + suffix in vocab for symbol in alphabet
            )
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            ranks[merged] != rank
            or max(ranks.get(left, -1), ranks.get(right, -1)) > rank
            for rank, (left, right, merged) in enumerate(merges)
        ):
            raise ValueError(
                f"{path} makes a token twice, or uses one before making it"
            )

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        ids = {
            (
                word_to_symbols(token.removesuffix(suffix))
                if token.endswith(suffix)
                else token
            ): token_id
            for token, token_id in vocab.items()
            if token not in special_tokens
        }
        preprocessing_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(
            tokens, ids, merges, special_tokens, json.dumps(preprocessing_config)
        )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Tokenize rows of `doc_id` and `text` into `doc_id`, `n_tokens` and `token_ids`.

    Token ids are packed as little-endian 32-bit integers. Special tokens are not added, but are
    recognized when they appear in the text. If `decoded` is true, the same task also decodes the
    ids into a `decoded` column.

    Null or blank text produces no tokens. Texts and words are never truncated, and merges of equal
    rank apply left to right. Null document ids and duplicate rows pass through, other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = documents.select("doc_id", col("text").cast("string")).toDF(
        "doc_id", "text"
    )
    schema = (
        StructType([texts_df.schema["doc_id"]])
        .add("n_tokens", "long")
        .add("token_ids", "binary")
    )
    if decoded:
        schema.add("decoded", "string")

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, vocabulary)
        return _decode_batches(encoded, vocabulary.tokens) if decoded else encoded

    return texts_df.mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `token_ids` into `doc_id` and `decoded`.

    The vocabulary has no decoder, so tokens are joined with spaces, keeping special tokens and
    end-of-word suffixes. Null `token_ids` decode to an empty string; an unknown id raises an error.
    """
    token_ids_df = encoded.select("doc_id", "token_ids")
    schema = StructType(list(token_ids_df.schema)).add("decoded", "string")
    decode_partition = partial(_decode_batches, tokens=vocabulary.tokens)
    return token_ids_df.mapInArrow(decode_partition, schema).drop("token_ids")


class TextEncoder:
    """Encodes texts in cached chunks. Words never span whitespace or a special token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._words = TrieEncoder(vocabulary.ids, vocabulary.merges)
        self._library = Tokenizer.from_str(vocabulary.preparation)
        self._find_words = regex.compile(_WORD_PATTERN).findall
        self._specials = {
            s.encode(): struct.pack("<I", n) for s, n in vocabulary.specials.items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known = dict(self._specials)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 text."""
        if len(self._known) > _MAX_REMEMBERED_CHUNKS:
            self._known = dict(self._specials)
        cache = self._known
        chunked_texts = [self._special.sub(rb" \g<0> ", text).split() for text in texts]
        uncached_chunks = set(
            filterfalse(cache.__contains__, chain.from_iterable(chunked_texts))
        )
        words_per_chunk = list(map(self._split, uncached_chunks))
        encoded = self._words.encode(chain.from_iterable(words_per_chunk))
        for chunk, words in zip(uncached_chunks, words_per_chunk):
            cache[chunk] = b"".join(map(encoded.__getitem__, words))
        return [b"".join(map(cache.__getitem__, chunks)) for chunks in chunked_texts]

    def _split(self, chunk: bytes) -> list[str]:
        """Pre-tokenize a chunk into symbol strings, using `tokenizers` for non-Latin Unicode."""
        if chunk.isalpha():
            return [word_to_symbols(chunk.lower().decode())]
        text = chunk.decode(errors="replace")
        if text.isascii() or max(text) < _END_OF_LATIN:
            words = [
                word.encode().decode("latin-1")
                for word in self._find_words(text.lower())
            ]
            return [word_to_symbols(word.translate(_BYTE_SYMBOLS)) for word in words]
        normalized = self._library.normalizer.normalize_str(text)
        return [
            word_to_symbols(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    release_memory()
    encoder = TextEncoder(vocabulary)
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            batch_slice = batch[start:end]
            packed_ids = encoder.encode(
                batch_slice["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            )
            token_counts = pa.array(
                [len(packed) // 4 for packed in packed_ids], pa.int64()
            )
            columns = [
                batch_slice["doc_id"],
                token_counts,
                pa.array(packed_ids, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "token_ids"])
    del encoder
    release_memory()


def _decode_batches(
    batches: Iterable[pa.RecordBatch], tokens: list[str]
) -> Iterator[pa.RecordBatch]:
    id_to_token = pa.array(tokens, pa.string())
    for batch in batches:
        for start, end in slice_bounds(batch["token_ids"]):
            batch_slice = batch[start:end]
            packed_ids = batch_slice["token_ids"].fill_null(b"").to_pylist()
            offsets = np.cumsum(
                [0, *(len(packed) // 4 for packed in packed_ids)], dtype=np.int32
            )
            token_strings = id_to_token.take(np.frombuffer(b"".join(packed_ids), "<u4"))
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_strings), " "
            )
            yield batch_slice.append_column("decoded", decoded)
