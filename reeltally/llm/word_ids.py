"""Encode texts as word id sequences, using a vocabulary that stays distributed at any size.

Texts are grouped into blocks of about a million words. Each block lists its distinct words once,
so even the most frequent word causes no skew when blocks are aggregated or joined with the
vocabulary. Ids are assigned by descending frequency, which keeps most of them small.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, size

from reeltally.llm.batches import rebatch_by_size, release_memory
from reeltally.llm.frames import with_unique_id, releasing_shuffles, with_position
from reeltally.llm.ngram_trie import BOUNDARY
from reeltally.llm.varints import (
    compress_parts,
    decode_runs,
    encode_runs,
    decompress_parts,
)
from reeltally.llm.words import split_words
from reeltally.plans.workspace import materialize

UNKNOWN_ID = BOUNDARY + 1
_FIRST_WORD_ID = UNKNOWN_ID + 1

_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, n_tokens long, tokens binary"

# Size assigned to each end-of-text marker, so that empty texts also count towards the block size.
_END_BYTES = 16


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded token frequencies: `counts[i]` applies to the run from `first_ids[i]`.

    N tokens have at most sqrt(2N) distinct frequencies, so this is small relative to the
    vocabulary.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


@dataclass(frozen=True)
class WordIds:
    """A materialized vocabulary of `word` and `id`, with counts for all ids including `BOUNDARY`."""

    words: DataFrame
    counts: TokenCounts

    @classmethod
    def of(cls, blocks: DataFrame) -> "WordIds":
        """Build the vocabulary of all words in the output of `build_word_blocks`."""
        word_counts = blocks.mapInArrow(_count_words, "word string, n long")
        word_counts = word_counts.groupBy("word").agg(F.sum("n").alias("n"))
        with releasing_shuffles(blocks.sparkSession):
            words = with_position(
                word_counts.orderBy(desc("n"), "word"), "id", "vocabulary"
            )
        words = words.withColumn("id", F.col("id") + _FIRST_WORD_ID)
        runs = words.groupBy("n").agg(
            F.min("id").alias("id"), count("*").alias("words")
        )
        counts, first_ids, run_lengths = (
            col.to_numpy() for col in runs.toArrow().sort_by("id").columns
        )
        num_texts = blocks.agg(F.sum(size("sizes"))).first()[0] or 0
        token_counts = TokenCounts(
            first_ids=np.append([BOUNDARY, UNKNOWN_ID], first_ids),
            counts=np.append([num_texts, 0], counts),
            total=int(counts @ run_lengths) + num_texts,
            distinct=int(run_lengths.sum()) + (num_texts > 0),
        )
        return cls(words.select("word", "id"), token_counts)

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Remap each block's `tokens` to vocabulary ids, drop its `words`, and materialize."""
        block_words = blocks.select("block", "words").mapInArrow(
            _list_words, "block long, code int, word string"
        )
        id_mapping = block_words.join(self.words, "word").drop("word")
        cogrouped = (
            blocks.drop("words").groupBy("block").cogroup(id_mapping.groupBy("block"))
        )
        with releasing_shuffles(blocks.sparkSession):
            return materialize(
                cogrouped.applyInArrow(
                    _remap_token_ids, f"{_BLOCK_SCHEMA}, block long"
                ),
                "token-blocks",
            )


def build_word_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize rows of `doc_id` and `text` and materialize them as blocks with unique ids.

    Each block covers up to `block_bytes` plus one text. It holds the texts' `doc_ids`, their
    `sizes` in tokens, and the block's distinct `words`. `tokens` encodes each text as 1-based
    indices into `words`, followed by a `BOUNDARY`.
    """

    def text_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _END_BYTES

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_encode_block, rebatch_by_size(batches, text_sizes, block_bytes))
        release_memory()

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = texts.toDF("doc_id", "text").mapInArrow(
        encode_partition, f"{_BLOCK_SCHEMA}, words binary"
    )
    return with_unique_id(blocks, "block", "word-blocks")


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over a partition's blocks as single-row batches."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def decode_block_tokens(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decode the tokens of a single block."""
    return decode_runs(block["tokens"], block["n_tokens"].to_numpy())[0]


def _encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    codes, distinct, counts = split_words(texts["text"].fill_null(""))
    tokens = np.insert(codes.astype(np.int64) + 1, np.cumsum(counts), BOUNDARY)
    word_buffer = pc.binary_join(_to_single_row_list(distinct.cast(pa.string())), " ")[
        0
    ].as_buffer()
    return pa.record_batch(
        {
            "doc_ids": _to_single_row_list(texts["doc_id"]),
            "sizes": _to_single_row_list(pa.array(counts + 1)),
            "n_tokens": [len(tokens)],
            "tokens": _encode_tokens(tokens),
            "words": compress_parts(
                np.frombuffer(word_buffer, np.uint8), np.array([len(word_buffer)])
            ),
        }
    )


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_tokens(tokens: np.ndarray) -> pa.Array:
    return encode_runs([tokens], np.array([len(tokens)]))


def _decode_block_words(block: pa.RecordBatch) -> pa.Array:
    return pa.array(
        decompress_parts(block["words"]).tobytes().split(), pa.binary()
    ).view(pa.string())


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        yield pa.record_batch(
            {
                "word": _decode_block_words(block),
                "n": np.bincount(decode_block_tokens(block))[1:],
            }
        )


def _list_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = _decode_block_words(block)
        block_id = block["block"][0]
        codes = np.arange(1, len(words) + 1, dtype=np.int32)
        yield pa.record_batch(
            {"block": pa.repeat(block_id, len(words)), "code": codes, "word": words}
        )


def _remap_token_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    codes = decode_block_tokens(block)
    code_to_id = np.full(codes.max() + 1, UNKNOWN_ID)
    code_to_id[BOUNDARY] = BOUNDARY
    code_to_id[known["code"].to_numpy()] = known["id"].to_numpy()
    return block.set_column(
        block.column_names.index("tokens"), "tokens", _encode_tokens(code_to_id[codes])
    )
