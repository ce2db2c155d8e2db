"""Test the trie encoder against naive BPE, and full-text encoding against the tokenizers library."""

import os
import random
import struct
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reeltally.llm import bpe
from reeltally.llm.bpe import (
    TextEncoder,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from reeltally.llm.bpe_trie import TrieEncoder, word_to_symbols
from reeltally.llm.queries import VOCABULARY_FILE, document_tokens
from tests.llm.corpus import read_sample_rows, with_extra_columns
from tests.support import assert_same_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's WE'LL 'sa ''s 3.14 x²½",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "ΟΔΟΣ İstanbul é ́ ǅ ß ẞ 日本語 😀👍🏽",
    "a\x1cb\x85c\xa0d e​f\x00g\xadh",
    "a" * 5001 + " " + "!" * 999 + " " + "ab" * 2000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_DIR / VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / VOCABULARY_FILE))


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", word_to_symbols("a"), word_to_symbols("b")]
    merges = []
    while len(merges) < 25:
        left = rng.choice([t for t in tokens if t[-1] in "ab"])
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))

    def encode_naive(word: str) -> bytes:
        parts = list(word)
        while candidate_merges := set(pairwise(parts)).intersection(merges):
            index = list(pairwise(parts)).index(min(candidate_merges, key=merges.index))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return pack_token_ids([tokens.index(part) for part in parts])

    ids = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = TrieEncoder(ids, [(ids[a], ids[b], ids[a + b]) for a, b in merges])
    words = [
        word_to_symbols("".join(word))
        for size in range(1, 9)
        for word in product("ab", repeat=size)
    ]
    assert encoder.encode(words) == {word: encode_naive(word) for word in words}


def test_text_encoder_matches_reference_across_cache_resets(
    vocabulary, library, sample, monkeypatch
):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED_CHUNKS", 100)
    characters = [chr(code) for code in [*range(0x2200), *range(0x10000, 0x20000, 7)]]
    documents = pq.read_table(sample / "documents.parquet")["text"].to_pylist()
    encoder = TextEncoder(vocabulary)
    for texts in (
        EDGE_CASE_TEXTS,
        [f"A{char}b {char}!" for char in characters],
        documents,
    ):
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert encoder.encode([t.encode() for t in texts]) == [
            pack_token_ids(encoding.ids) for encoding in expected
        ]


def test_encode_and_decode_match_reference_for_edge_cases(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, None),
        (9, None),
        (10, "so long " * 200_000),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    documents_df = with_extra_columns(documents_df, "token_ids decoded")
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), pack_token_ids(ids), decoded))

    assert_same_rows(
        encode_documents(documents_df, vocabulary, decoded=True).collect(), expected
    )
    round_trip_df = decode_documents(
        encode_documents(documents_df, vocabulary), vocabulary
    )
    assert_same_rows(round_trip_df.collect(), [(row[0], row[3]) for row in expected])
    assert encode_documents(documents_df.limit(0), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(TOKENIZER_DIR / "byte_bpe_50k.json")


def test_document_tokens_digests_match_reference(spark, sample, library):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in hash_inputs))
        )

    result_df = document_tokens(spark, str(sample))

    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(result_df.collect(), expected)
