"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the document schema. Intermediate results are materialized as
Parquet in the shared directory, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.frames import restoring_settings, use_small_batches
from reeltally.llm.jaccard import drop_near_duplicates
from reeltally.llm.language import fit_language_model, filter_identified_languages
from reeltally.llm.mixing import apply_mix, plan_mix
from reeltally.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    filter_by_quality_score,
)
from reeltally.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    tokens_with_digests,
    training_labels,
)
from reeltally.plans.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents rejected by a classifier trained on `labels`.

    The 0.5 score threshold is inclusive, so without labels every text containing words is kept.
    Scores depend only on the full, untruncated text, so nulls in other columns and extra columns
    pass through, and duplicate rows get the same result. Empty input returns empty output.
    """
    use_small_batches(spark)
    model = fit_quality_model(
        compute_document_statistics(docs), training_labels(spark, sf_dir)
    )
    return filter_by_quality_score(docs, model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a corpus language.

    The model trains on up to 8 MB of text per `lang` value. If no row has a `lang`, every text
    containing a letter is kept. Texts tied between two languages are dropped. Classification
    depends only on the full, untruncated text, so nulls in other columns and extra columns pass
    through, and duplicate rows get the same result. Empty input returns empty output.
    """
    use_small_batches(spark)
    return filter_identified_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, identical rows collapse to one, and null or blank texts never count as
    duplicates. Texts are compared in full and extra columns pass through. Empty input returns
    empty output.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    A null source is treated as its own source, null or blank texts are dropped, and long texts are
    never truncated. Duplicate rows count as separate documents, and a tie at the sampling cutoff
    includes the document. Nulls in other columns and extra columns pass through. Empty input
    returns empty output.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and digests of the ids and their decoded text.

    Each input row produces one output row, including duplicates and rows with null ids. Null or
    blank texts have no tokens, long texts are not truncated, and other columns are dropped.
    """
    use_small_batches(spark)
    return tokens_with_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, then restore the session config."""
    docs = read_table(spark, sf_dir, "documents")
    with restoring_settings(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
