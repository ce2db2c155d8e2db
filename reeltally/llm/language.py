"""Compression-based language identification: pick the PPM model with the shortest code length.

Spark counts byte n-grams per language. Read-only context trees are built from those counts and
sent to the executors, which score full texts in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, octet_length, xxhash64

from reeltally.llm.frames import uniform
from reeltally.llm.ppm import (
    Level,
    compute_code_lengths,
    iter_ngram_windows,
    build_context_tree,
)
from reeltally.plans.workspace import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Uncompressed bits per byte. A text matches no language if no model beats this baseline.
_PLAIN_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one context tree of depth `order` per language."""

    order: int
    trees: dict[str, list[Level]]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, starts, row_indices in iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            sort_order = np.argsort(unique_ngrams)
            codes = codes.astype(np.intp)
            code_lengths = np.empty(len(unique_ngrams))
            for lang_index, tree in enumerate(self.trees.values()):
                code_lengths[sort_order] = compute_code_lengths(
                    tree, unique_ngrams[sort_order]
                )
                np.add.at(
                    bits[:, lang_index],
                    row_indices,
                    np.add.reduceat(code_lengths[codes], starts),
                )
        return bits

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, its posterior under a uniform prior.

        The posterior includes an uncompressed baseline, so gibberish or an unseen script gets the
        closest language but a score near 0. Ties are broken by language name, ascending. Returns
        `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        labels = np.array([*self.trees, UNDETERMINED])

        @arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            best_index = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            if self.trees:
                has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
                has_letter = has_letter.to_numpy(zero_copy_only=False)
                bits = self.bits(texts)[has_letter]
                best_index[has_letter] = bits.argmin(axis=1)
                byte_lengths = (
                    pc.binary_length(texts)
                    .filter(has_letter)
                    .to_numpy()
                    .astype(np.float64)
                )
                candidate_bits = np.column_stack([bits, _PLAIN_BITS * byte_lengths])
                odds = np.exp2(
                    candidate_bits.min(axis=1, keepdims=True) - candidate_bits
                )
                score[has_letter] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels[best_index], score], ["lang_pred", "score"]
            )

        return identify(text.cast("string"))


def fit_language_model(
    training_df: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModel:
    """Train a model on rows of `text` and `lang`, sampling up to `sample_bytes` per language.

    This limit also bounds the model size. Sampling is based on a hash of the text, so it does not
    depend on row order or partitioning. If none of a language's hash buckets fits the limit, its
    smallest bucket is used in full. Rows with a null language or a null or empty text are skipped,
    duplicate rows are counted separately, and other columns are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6")
    df = training_df.select(col("lang").cast("string"), col("text").cast("string"))
    df = df.toDF("lang", "text").filter("lang IS NOT NULL AND text != ''")
    counts = _sample_per_language(df, sample_bytes).mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Run `predict` on rows of `doc_id` and `text`, returning `doc_id`, `lang_pred` and `score`.

    Texts are never truncated. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    predictions = documents.select(
        "doc_id", model.predict(col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score` in a known language, with all columns.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.trees:
        return documents.filter(col("text").rlike(_LETTER))
    return documents.filter(model.predict(col("text"))["score"] >= min_score)


def _sample_per_language(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample up to `sample_bytes` of complete texts per language, without sorting the texts.

    Texts are hashed into a few hundred buckets of geometrically decreasing size. Buckets are
    selected smallest first while they fit the limit, which also excludes heavily duplicated texts.
    """
    bucket = floor(-8 * log2(1 - uniform(xxhash64("text"))))
    df = df.withColumn("draw", bucket)
    bucket_sizes = df.groupBy("lang", "draw").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("bytes", "draw")
    )
    is_selected = (cumulative_bytes <= sample_bytes) | (
        cumulative_bytes == col("bytes")
    )
    selected_buckets = (
        bucket_sizes.withColumn("fits", is_selected)
        .filter("fits")
        .select("lang", "draw")
    )
    return df.join(
        materialize(selected_buckets, "draws"), ["lang", "draw"], "left_semi"
    ).drop("draw")


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for ngrams, _, _ in iter_ngram_windows(texts, order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                columns = [pa.repeat(lang, len(unique_ngrams)), unique_ngrams, counts]
                yield pa.record_batch(columns, names=["lang", "gram", "count"])
