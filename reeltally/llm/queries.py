"""Queries that run the corpus operators on a folder of Parquet tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from reeltally.llm.bpe import Vocabulary, encode_documents
from reeltally.llm.chat_audit import chat_digests
from reeltally.llm.html_text import extract_main_text
from reeltally.llm.importance import resample
from reeltally.llm.jaccard import jaccard_join
from reeltally.llm.language import fit_language_model, identify_languages
from reeltally.llm.mixing import plan_mix
from reeltally.llm.ngram_model import NgramModel
from reeltally.llm.permutation_index import PermutationIndex
from reeltally.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from reeltally.llm.range_join import cosine_range_join
from reeltally.llm.spelling import count_words, group_spellings
from reeltally.llm.warc import read_archive, write_archive
from reeltally.plans.workspace import make_unique_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of `documents`, `labels`, `benchmark`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new WARC archive, then read back its record metadata."""
    archive_path = make_unique_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path)
    return read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"), count_links=False)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    index = PermutationIndex.build(embeddings)
    return index.search(embeddings.filter("vec_id % 100 = 0")).drop("postings")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings and count links within each label, at a cosine threshold of 0.93."""
    return cosine_range_join(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def formatted_chats(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations plus any `extra_turns`, and return round-trip digests."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return chat_digests(
        turns if extra_turns is None else turns.unionByName(extra_turns)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.filter(_fold_id(5) != 0))
    held_out = _fold_id(5).eqNullSafe(0).alias("held_out")
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one of three label folds from training."""
    statistics = compute_document_statistics(read_table(spark, folder, "documents"))
    model = fit_quality_model(statistics, training_labels(spark, folder))
    held_out = _fold_id(3).eqNullSafe(1).alias("held_out")
    return score_quality(statistics, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokens_with_digests(read_table(spark, folder, "documents")).drop("token_ids")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to the `benchmark` texts and rank the 10% sampled."""
    return resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's trigram log probability, training on nine of ten folds."""
    documents = read_table(spark, folder, "documents")
    is_train = coalesce(_fold_id(10) != 0, lit(False))
    model = NgramModel.fit(documents.filter(is_train))
    return (
        model.score_corpus()
        .unionByName(model.score(documents.filter(~is_train)))
        .withColumn("held_out", _fold_id(10).eqNullSafe(0))
        .withColumn("train_tokens", lit(model.vocabulary.counts.total).cast("long"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each recurring long word in the documents to its common spelling."""
    return group_spellings(count_words(read_table(spark, folder, "documents")))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training split of the quality labels; the rest are held out for evaluation."""
    return read_table(spark, folder, "labels").filter(_fold_id(3) != 1)


def tokens_with_digests(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode documents, returning token ids, token counts and SHA-256 digests.

    Loads `VOCABULARY_FILE` from `tokenizer_folder`, which defaults to `$TOKENIZER_DIR`.
    """
    path = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode_documents(documents, Vocabulary.load(path), decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _fold_id(num_folds: int) -> Column:
    """Hash `doc_id` to a fold. Null ids belong to neither the training nor the held-out set."""
    return crc32(col("doc_id").cast("string")) % num_folds
