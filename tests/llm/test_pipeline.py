"""Test each pipeline stage on a synthetic corpus, and the full pipeline on an empty corpus."""

import random
from collections import Counter

import corpus_pipeline
from reeltally.plans.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_near_duplicate,
    prose,
    with_extra_columns,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_labels(spark, folder, labels) -> None:
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(str(folder / "labels.parquet"))


def test_each_stage_takes_effect_and_preserves_columns(spark, tmp_path):
    rng = random.Random(0)
    strata = [("north", "rare"), *[("south", "common")] * 2, *[("north", None)] * 3]
    rows = [
        (n, prose(rng, 150, lang), lang, source)
        for n, (lang, source) in enumerate(strata * 20)
    ]
    rows.append((150, prose(rng, 150, "south") * 400, "south", "common"))
    clean_ids = {row[0] for row in rows} | {None}

    # Deliberately corrupted texts, number lists that pass the quality filter, and duplicates.
    corrupted = [
        (n, prose(rng, 150).replace(" ", "$$$ "), "north", "rare")
        for n in range(200, 240)
    ]
    numeric = [
        (n, str(rng.sample(range(9999), 90)), None, None) for n in range(300, 320)
    ]
    duplicates = [
        rows[0],
        (400, rows[1][1], None, None),
        (401, make_near_duplicate(rng, rows[2][1], 1), None, None),
    ]
    edge_cases = [
        (None, prose(rng, 150), None, None),
        (500, None, "north", "rare"),
        (501, "", None, None),
    ]
    write_labels(
        spark,
        tmp_path,
        [(r[0], int(r not in corrupted)) for r in rows + corrupted + numeric],
    )
    docs_df = spark.createDataFrame(
        rows + corrupted + numeric + duplicates + edge_cases, DOCUMENT_SCHEMA
    )
    docs_df = with_extra_columns(docs_df, "score mark key ticket copies size")
    columns, id_counts = docs_df.columns, {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    assert set(id_counts["quality"]) == clean_ids | {400, 401, *range(300, 320)}
    assert set(id_counts["language"]) == clean_ids | {400, 401}
    assert id_counts["near_duplicates"] == Counter(clean_ids)
    assert set(id_counts["source_mix"]) < clean_ids and 150 in id_counts["source_mix"]
    assert max(id_counts["source_mix"].values()) == 3
    assert id_counts["tokens"] == id_counts["source_mix"]


def test_empty_corpus_returns_no_rows_and_leaves_session_config_unchanged(
    spark, tmp_path
):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_labels(spark, tmp_path, [])
    spark.conf.unset(MAX_BATCH_BYTES_KEY)

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
