"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

The corpus and target are each reduced to hashed word n-gram counts. Each bucket is assigned the log
ratio of its smoothed target and corpus frequencies. A document's weight is the mean log ratio of
its features, looked up in a single array. Gumbel top-k sampling then selects documents without
replacement according to these weights. Log ratios, weights and noise are fixed-point integers
(thousandths), so sums are exact.

The texts are scanned twice and never shuffled. The score cutoff is computed by `selection`, and
only the documents that meet it are sorted.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    isnull,
    lit,
    log,
    sha2,
    substring,
    when,
)

from reeltally.llm.batches import concat_ranges, slice_bounds, iter_text_slices
from reeltally.llm.frames import (
    broadcast_if_small,
    filter_by_keys,
    with_unique_id,
    row_hash,
    unique_column_name,
    with_position,
)
from reeltally.llm.selection import compare_to_key, select_key
from reeltally.llm.words import split_words, translate_bytes
from reeltally.plans.workspace import materialize

_FIXED_POINT_SCALE = 1000

# Words are runs of ASCII letters, digits and non-ASCII bytes. All other bytes map to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class HashedFeatures:
    """Space-joined n-grams of 1 to `longest` words, hashed into `buckets` with CRC-32."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the text index and bucket of each feature."""
        codes, vocabulary, word_counts = split_words(
            translate_bytes(texts, _WORD_BYTES)
        )
        text_indices = [np.repeat(np.arange(len(texts)), word_counts)]
        hashes = [_crc32(vocabulary)[codes]]
        for n in range(2, self.longest + 1):
            ngram_counts = np.maximum(word_counts - n + 1, 0)
            starts = concat_ranges(np.cumsum(word_counts) - word_counts, ngram_counts)
            words = (vocabulary.take(codes[starts + offset]) for offset in range(n))
            ngrams = pc.binary_join_element_wise(
                *words, pa.scalar(" ", vocabulary.type)
            )
            text_indices.append(np.repeat(np.arange(len(texts)), ngram_counts))
            hashes.append(_crc32(ngrams))
        return (
            word_counts,
            np.concatenate(text_indices),
            np.concatenate(hashes) % self.buckets,
        )

    def count(self, documents: DataFrame) -> np.ndarray:
        """Count the features per bucket across the `text` column."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for texts in iter_text_slices(batch["text"]):
                    totals += np.bincount(self.of(texts)[2], minlength=self.buckets)
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch({"bucket": nonzero, "features": totals[nonzero]})

        partial_counts = documents.select(_text_column()).mapInArrow(
            count_partition, "bucket long, features long"
        )
        bucket_totals = partial_counts.groupBy("bucket").sum("features").toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
        return counts


def resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float = 0.1,
    min_words: int = 20,
    features: HashedFeatures = HashedFeatures(),
    seed: int = 2024,
) -> DataFrame:
    """Score rows of `doc_id` and `text` against the target's `text` and rank a weighted sample.

    Returns one row per input row: `doc_id`, `n_features`, `weight`, `score` and `rank`. Of the rows
    with at least `min_words` words, `fraction` (rounded down) are sampled and ranked from 1 by
    descending score, with ties broken by ascending id. All other rows have a null rank.

    Null or blank texts have no features and weight 0. Texts are never truncated. The noise depends
    only on `seed` and the id, so results are deterministic. A null id is hashed as an empty string
    and sorts last in ties. Duplicate rows are counted separately and get consecutive ranks, up to
    the sample size. An empty target is treated as a uniform distribution. Other columns are
    ignored, and empty input produces empty output.
    """
    ranked = _rank_documents(documents, target, fraction, min_words, features, seed)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def sample_documents(
    documents: DataFrame,
    target: DataFrame,
    fraction: float = 0.1,
    min_words: int = 20,
    features: HashedFeatures = HashedFeatures(),
    seed: int = 2024,
) -> DataFrame:
    """Return the rows sampled by `resample`, with all their columns and in no particular order.

    Rows are joined back on a 64-bit hash of id and text, so null and duplicate ids are safe. If
    duplicate rows straddle the cutoff, only as many are returned as were ranked. Empty input
    produces empty output.
    """
    ranked = _rank_documents(documents, target, fraction, min_words, features, seed)
    hash_counts = ranked.groupBy("mark").agg(
        F.count("rank").alias("drawn"), F.count("*").alias("copies")
    )
    hash_counts = materialize(hash_counts.filter("drawn > 0"), "drawn")
    fully_sampled = hash_counts.filter("drawn = copies")
    partly_sampled = hash_counts.filter("drawn < copies").drop("copies")
    sampled = filter_by_keys(
        documents, _document_hash(), fully_sampled.select("mark"), "left_semi"
    )
    if partly_sampled.isEmpty():
        return sampled
    hash_col, limit_col, position_col = (
        unique_column_name(documents, name) for name in ("mark", "drawn", "number")
    )
    duplicates = documents.join(
        broadcast_if_small(partly_sampled.toDF(hash_col, limit_col)),
        _document_hash() == col(hash_col),
    )
    duplicates = with_position(
        duplicates.sortWithinPartitions(hash_col),
        position_col,
        "equal-rows",
        within=[hash_col],
    )
    return sampled.union(
        duplicates.filter(col(position_col) < col(limit_col)).drop(
            hash_col, limit_col, position_col
        )
    )


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return per-bucket target/corpus log frequency ratios in thousandths, add-one smoothed."""
    corpus, target = corpus + 1.0, target + 1.0
    ratio = target * corpus.sum() / (corpus * target.sum())
    return np.floor(_FIXED_POINT_SCALE * np.log(ratio)).astype(np.int64)


def _rank_documents(
    documents: DataFrame,
    target: DataFrame,
    fraction: float,
    min_words: int,
    features: HashedFeatures,
    seed: int,
) -> DataFrame:
    """Compute the `resample` output, including each document's hash in `mark`."""
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be from 0 to 1")
    log_ratios = compute_bucket_log_ratios(
        features.count(documents), features.count(target)
    )
    texts = documents.select(
        col("doc_id").cast("long"), _document_hash(), _text_column()
    )
    weighted = texts.toDF("doc_id", "mark", "text").mapInArrow(
        partial(_compute_importance_weights, features=features, gains=log_ratios),
        "doc_id long, mark long, n_words long, n_features long, weight long",
    )
    scored = with_unique_id(
        weighted.withColumn("score", col("weight") + _gumbel_noise(seed)),
        "row",
        "scores",
    )
    return _rank_highest(scored, col("n_words") >= min_words, Fraction(str(fraction)))


def _document_hash() -> Column:
    return row_hash("doc_id", "text")


def _text_column() -> Column:
    return col("text").cast("string").alias("text")


def _crc32(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, encoded), np.int64, len(encoded))


def _compute_importance_weights(
    batches: Iterable[pa.RecordBatch], features: HashedFeatures, gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            word_counts, text_indices, buckets = features.of(
                batch["text"][start:end].fill_null("")
            )
            feature_counts = np.bincount(text_indices, minlength=end - start)
            log_ratio_sums = np.bincount(
                text_indices, gains[buckets], end - start
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:end],
                    "mark": batch["mark"][start:end],
                    "n_words": word_counts,
                    "n_features": feature_counts,
                    "weight": log_ratio_sums // np.maximum(feature_counts, 1),
                }
            )


def _gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, from the first 32 bits of a seeded id hash."""
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    bits = conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return floor(-_FIXED_POINT_SCALE * log(-log((bits + 0.5) / float(1 << 32))))


def _rank_highest(scored: DataFrame, eligible: Column, fraction: Fraction) -> DataFrame:
    """Rank the top `fraction` of eligible rows. Requires materialized input with a unique `row`."""
    unranked = scored.withColumn("rank", lit(None).cast("long"))
    sample_size = int(scored.filter(eligible).count() * fraction)
    if not sample_size:
        return unranked
    sort_key = [
        -col("score"),
        isnull("doc_id").cast("long"),
        coalesce("doc_id", lit(0)),
    ]
    cutoff = select_key(
        scored.filter(eligible).select(*sort_key).toDF("score", "unnamed", "id"),
        sample_size,
    )
    is_selected = eligible & (compare_to_key(sort_key, cutoff) <= 0)

    # Including the row id lets the sort split large groups of duplicates across tasks, avoiding skew.
    selected = with_position(
        scored.filter(is_selected).orderBy(*sort_key, "n_features", "row"),
        "rank",
        "winners",
    )
    rank = when(col("rank") < sample_size, col("rank") + 1)
    return selected.withColumn("rank", rank).unionByName(unranked.filter(~is_selected))
