"""Fit a corpus-wide n-gram language model in a partitioned Elias-Fano trie and score documents.

Probabilities are smoothed by interpolated absolute discounting (Ney, Essen and Kneser, 1994):

    P(w | h) = (c(hw) - D) / c(h) + D * successors(h) / c(h) * P(w | h without its first word)

The first term is 0 for an unseen n-gram, and an unseen context backs off to the shorter context.
Unigrams use additive smoothing, with one extra outcome for all out-of-vocabulary words. The model
is not pruned.

The full model is never loaded on a single machine. Its slices (`trie_slices`) are files in the
shared folder. Each document block (`word_ids`) shuffles its distinct n-grams to the tasks that
memory-map those files, receives two bytes per level, and aggregates them into document scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from reeltally.filesystem import FileSystem
from reeltally.llm.batches import release_memory
from reeltally.llm.frames import releasing_shuffles
from reeltally.llm.ngram_trie import BOUNDARY, PROBABILITIES, deduplicate_ngrams
from reeltally.llm.trie_slices import (
    LOOKUP_RESULT_SCHEMA,
    BUILT_SLICE_SCHEMA,
    SLICE_FILES_SCHEMA,
    RUNS_SCHEMA,
    TrieSlices,
)
from reeltally.llm.varints import decompress_parts
from reeltally.llm.word_ids import (
    TokenCounts,
    WordIds,
    iter_blocks,
    decode_block_tokens,
    build_word_blocks,
)
from reeltally.plans.workspace import make_unique_path, materialize

# Range bounds only affect how evenly the slices are balanced. They are estimated from a sample of
# n-grams, sized per slice and capped overall.
_SAMPLE_PER_SLICE = 256
_MAX_SAMPLE = 1 << 21

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram language model.

    Attributes:
        corpus: The training documents, as materialized blocks of word ids.
        files: The trie and weights file names for each slice.
        discounts: The discount D for bigrams, trigrams, and so on.
    """

    vocabulary: WordIds
    corpus: DataFrame
    slices: TrieSlices
    files: list[tuple[str, str]]
    discounts: list[float]
    pseudo_count: float
    block_bytes: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 3,
        pseudo_count: float = 0.1,
        block_bytes: int = 6 << 20,
        slice_size: int = 1 << 20,
        max_slices: int = 1 << 18,
    ) -> "NgramModel":
        """Fit a model on all n-grams of up to `order` tokens in rows of `doc_id` and `text`.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
        blank text yields only the end token, long text is not truncated, and duplicate rows are
        counted each time. Other columns are ignored. Empty input produces a model that contains
        only the unknown word and scores every document as 0.

        One slice is created per `slice_size` tokens, up to `max_slices`. These two parameters and
        `block_bytes` control task size and do not affect scores.
        """
        if order < 2 or pseudo_count <= 0:
            raise ValueError(
                "the order must be at least 2 and the pseudo count positive"
            )
        spark = documents.sparkSession
        blocks = build_word_blocks(documents, block_bytes)
        vocabulary = WordIds.of(blocks)
        corpus = vocabulary.encode(blocks)
        num_tokens = vocabulary.counts.total

        folder = make_unique_path(spark, "ngram-trie")
        bounds = _sample_range_bounds(
            corpus,
            order,
            num_tokens,
            min(math.ceil(num_tokens / slice_size), max_slices),
        )
        slices = TrieSlices(FileSystem(spark, folder).qualified(folder), bounds)
        runs_df = corpus.select("n_tokens", "tokens").mapInArrow(
            partial(_count_ngrams, slices=slices), RUNS_SCHEMA
        )
        slices_df = runs_df.repartitionById(len(slices), "slice").mapInArrow(
            slices.build, BUILT_SLICE_SCHEMA
        )
        with releasing_shuffles(spark):
            slices_df = materialize(slices_df, "slices")

        discounts = _estimate_discounts(slices_df, order)
        aggregated_df = _aggregate_shared_nodes(slices_df).repartitionById(
            len(slices), "slice"
        )
        smoothed_df = aggregated_df.mapInArrow(
            partial(slices.smooth, discounts=discounts), SLICE_FILES_SCHEMA
        )
        files = [(row.trie, row.weights) for row in sorted(smoothed_df.collect())]
        return cls(
            vocabulary, corpus, slices, files, discounts, pseudo_count, block_bytes
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score rows of `doc_id` and `text`, which are tokenized as in `fit`.

        Returns one row per input row, including null ids and duplicates: `doc_id`, `n_tokens`,
        `n_known` (the number of in-vocabulary tokens), `base_score` (the unigram log10 probability)
        and `score` (the log10 probability under the full model). Identical texts get identical
        scores. Other columns are ignored, and empty input produces an empty result.
        """
        return self._score(
            self.vocabulary.encode(build_word_blocks(documents, self.block_bytes))
        )

    def score_corpus(self) -> DataFrame:
        """Score the training rows as `score` does, without reading and tokenizing them again."""
        return self._score(self.corpus)

    def _score(self, blocks: DataFrame) -> DataFrame:
        slices = self.slices
        query_blocks = blocks.select("block", "n_tokens", "tokens").filter(
            lit(bool(self.files))
        )
        lookup_results = (
            query_blocks.mapInArrow(
                partial(_emit_ngram_lookups, slices=slices),
                f"{RUNS_SCHEMA}, block long",
            )
            .repartitionById(len(slices), "slice")
            .mapInArrow(partial(slices.answer, files=self.files), LOOKUP_RESULT_SCHEMA)
        )
        counts = self.vocabulary.counts
        pseudo_count = self.pseudo_count
        order = slices.order

        def score_group(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            return _score_block(block, lookup_results, counts, pseudo_count, order)

        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        with releasing_shuffles(blocks.sparkSession):
            return materialize(
                cogrouped.applyInArrow(score_group, _SCORES_SCHEMA), "scores"
            )


def build_ngram_windows(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Build one n-gram per token, with that token in the second position.

    A document's first token is preceded by a boundary. N-grams never span documents.
    """
    columns = [np.append(BOUNDARY, tokens[:-1]), tokens]
    while len(columns) < order:
        next_tokens = np.append(columns[-1][1:], BOUNDARY)
        columns.append(np.where(tokens == BOUNDARY, BOUNDARY, next_tokens))
    return columns


def _sample_range_bounds(
    corpus: DataFrame, order: int, tokens: int, slices: int
) -> np.ndarray:
    """Sample bounds that range-partition the corpus n-grams into about `slices` equal parts."""
    sample_fraction = min(_SAMPLE_PER_SLICE * slices, _MAX_SAMPLE) / max(tokens, 1)

    def sample_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            block_tokens = decode_block_tokens(block)
            is_sampled = (
                np.random.default_rng(block["block"][0].as_py()).random(
                    len(block_tokens)
                )
                < sample_fraction
            )
            yield pa.record_batch(
                [
                    words[is_sampled]
                    for words in build_ngram_windows(block_tokens, order)
                ],
                column_names,
            )

    if slices <= 1:
        return np.empty((order, 0), np.int64)
    column_names = [f"word{position}" for position in range(order)]
    sample_df = corpus.select("block", "n_tokens", "tokens").mapInArrow(
        sample_ngrams, ", ".join(f"{name} long" for name in column_names)
    )
    ngrams, inverse = deduplicate_ngrams(
        [words.to_numpy() for words in sample_df.toArrow().columns]
    )
    step = max(math.ceil(len(inverse) / slices), 1)
    bound_indices = np.unique(np.sort(inverse)[step::step])
    return ngrams[:, bound_indices[bound_indices > 0]]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], slices: TrieSlices
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        ngrams, inverse = deduplicate_ngrams(
            build_ngram_windows(decode_block_tokens(block), slices.order)
        )
        yield slices.deal(ngrams, np.bincount(inverse))
    release_memory()


def _emit_ngram_lookups(
    batches: Iterable[pa.RecordBatch], slices: TrieSlices
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        runs = slices.deal(
            deduplicate_ngrams(
                build_ngram_windows(decode_block_tokens(block), slices.order)
            )[0]
        )
        yield runs.append_column("block", pa.repeat(block["block"][0], len(runs)))
    release_memory()


def _estimate_discounts(slices_df: DataFrame, order: int) -> list[float]:
    """Compute Ney's estimate n1 / (n1 + 2 n2) from n-grams seen once and twice, kept in (0, 1)."""
    local_df = slices_df.select(posexplode(arrays_zip("once", "twice")))
    shared_df = (
        slices_df.select(inline("shared"))
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    count_of_counts_df = local_df.selectExpr("pos + 1 AS length", "col.*").union(
        shared_df.selectExpr("size(gram)", "bigint(count = 1)", "bigint(count = 2)")
    )
    estimate = expr("(sum(once) + 1) / (sum(once) + 2 * sum(twice) + 2)")
    discount_by_length = dict(
        count_of_counts_df.groupBy("length").agg(estimate).collect()
    )
    return [discount_by_length.get(length, 0.5) for length in range(2, order + 1)]


def _aggregate_shared_nodes(slices_df: DataFrame) -> DataFrame:
    """Replace the partial counts of nodes that span multiple slices with their global totals."""
    # A node has at most one row per slice.
    ngram_window = Window.partitionBy("gram")
    totals = (
        F.sum(name).over(ngram_window).alias(name) for name in ("count", "successors")
    )
    nodes_df = slices_df.select("slice", inline("shared")).select(
        "slice", "gram", "node", *totals
    )
    shared_df = nodes_df.groupBy("slice").agg(
        collect_list(struct(*nodes_df.columns[1:])).alias("shared")
    )
    joined_df = slices_df.select("slice", "trie", "counts").join(
        shared_df, "slice", "left"
    )
    return joined_df.withColumn("shared", coalesce("shared", array()))


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    counts: TokenCounts,
    pseudo_count: float,
    order: int,
) -> pa.Table:
    """Score a block's documents using the lookup results for its sorted distinct n-grams."""
    tokens = decode_block_tokens(block)
    unigram_counts = counts.of(tokens)
    unigram_probs = (unigram_counts + pseudo_count) / (
        counts.total + pseudo_count * (counts.distinct + 1)
    )
    token_probs = unigram_probs.copy()
    if len(lookup_results):
        codes = decompress_parts(lookup_results.sort_by("slice")["codes"]).reshape(
            -1, 2 * (order - 1)
        )
        codes = codes.take(
            deduplicate_ngrams(build_ngram_windows(tokens, order))[1], axis=0
        )

        # A token's context of k + 1 words is a prefix of the window k positions earlier.
        for lag in range(min(order - 1, len(tokens))):
            backoff_codes, prob_codes = codes[
                : len(tokens) - lag, 2 * lag : 2 * lag + 2
            ].T
            token_probs[lag:] *= np.where(
                backoff_codes > 0, PROBABILITIES[backoff_codes], 1
            )
            token_probs[lag:] += PROBABILITIES[prob_codes]

    doc_lengths = block["sizes"][0].values.to_numpy()
    doc_offsets = np.cumsum(doc_lengths) - doc_lengths
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(np.minimum(token_probs, 1)), doc_offsets),
        }
    )
