"""Test PPM code lengths against a reference coder, and language identification on unseen text."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from reeltally.llm import ppm
from reeltally.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from reeltally.llm.queries import document_languages, read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_extra_columns
from tests.support import assert_same_rows

TRAINING_TEXTS = ["abracadabra", "cadmium été", "a"]


def build_ppm_tree(texts: list[str], order: int) -> list[ppm.Level]:
    ngrams = np.concatenate(
        [window[0] for window in ppm.iter_ngram_windows(pa.array(texts), order)]
    )
    return ppm.build_context_tree(ngrams, np.ones(len(ngrams)), order)


def compute_reference_bits(training: list[str], text: str, order: int) -> float:
    def iter_contexts(text: str):
        data = b"\xff" * order + text.encode()
        for i in range(order, len(data)):
            yield [data[i - depth : i] for depth in range(order, -1, -1)], data[i]

    context_counts = defaultdict(Counter)
    for contexts, byte in (pair for doc in training for pair in iter_contexts(doc)):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_are_exact_across_windows(monkeypatch, order):
    monkeypatch.setattr(ppm, "SLICE_BYTES", 7)
    texts = ["abracadabra", "", "barbaric cadence of zebras été", "😀"]
    bits = LanguageModel(order, {"one": build_ppm_tree(TRAINING_TEXTS, order)}).bits(
        pa.array(texts)
    )
    assert bits[:, 0] == pytest.approx(
        [compute_reference_bits(TRAINING_TEXTS, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"zad", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(
        -ppm.compute_code_lengths(build_ppm_tree(TRAINING_TEXTS, 3), ngrams)
    ).sum() == pytest.approx(1)


def test_model_fit_on_bounded_sample_classifies_unseen_texts_and_edge_cases(spark):
    rng = random.Random(0)
    languages = ["north", "south", "east"]
    training = [
        (n, prose(rng, 40, lang), lang, None) for n in range(80) for lang in languages
    ]
    training += [
        (None, None, "void", None),
        (1, "", "void", None),
        (2, "text", None, None),
    ]
    expected = [(n, lang) for n, lang in enumerate(languages * 5)] + [
        (None, "east")
    ] * 2
    rows = [(n, prose(rng, 8, lang), "wrong", None) for n, lang in expected]
    rows += [(20, text, None, None) for text in (None, "", "12 + 3!")]
    rows += [(21, prose(rng, 100, "north") + prose(rng, 200_000, "south"), None, None)]
    documents = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score prediction"
    )

    model = fit_language_model(
        spark.createDataFrame(training, DOCUMENT_SCHEMA), sample_bytes=8000
    )
    predictions = identify_languages(documents, model).collect()

    assert sorted(model.trees) == sorted(languages)
    assert all(4000 < tree[0].totals[0] <= 8000 for tree in model.trees.values())
    assert_same_rows(
        [row[:2] for row in predictions], [*expected, *[(20, "und")] * 3, (21, "south")]
    )
    assert all(
        row.score == 0 if row.doc_id == 20 else 0.9 < row.score <= 1
        for row in predictions
    )
    filtered = filter_identified_languages(documents, model)
    assert_same_rows(
        filtered.collect(), documents.filter("NOT doc_id <=> 20").collect()
    )


def test_rejects_gibberish_and_unseen_scripts_but_allows_short_quotations(spark):
    rng = random.Random(1)
    languages = ["north", "south"]
    training = [
        (n, prose(rng, 40, lang), lang, None) for n in range(40) for lang in languages
    ]
    # Synthetic texts: two in training languages, two in unseen scripts and one of random letters.
    texts = [
        prose(rng, 50, "north"),
        f"{prose(rng, 80, 'south')} {prose(rng, 3, 'east')}",
    ]
    texts += [prose(rng, 5000, "east"), "山川日月" * 20]
    texts += ["".join(rng.choices(ascii_lowercase, k=300))]
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )

    model = fit_language_model(spark.createDataFrame(training, DOCUMENT_SCHEMA))
    predictions = identify_languages(documents, model).orderBy("doc_id").collect()

    assert {row.lang_pred for row in predictions} == set(languages)
    assert [row.score for row in predictions] == pytest.approx(
        [1, 1, 0, 0, 0], abs=1e-6
    )
    assert {
        row.doc_id for row in filter_identified_languages(documents, model).collect()
    } == {0, 1}


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    documents = spark.createDataFrame(
        [(1, "same", "b", None), (1, "same", "a", None)], DOCUMENT_SCHEMA
    )
    tied_model = fit_language_model(documents)
    empty_model = fit_language_model(documents.limit(0))

    assert_same_rows(
        identify_languages(documents, tied_model).collect(), [(1, "a", 0.5)] * 2
    )
    assert_same_rows(
        identify_languages(documents, empty_model).collect(), [(1, "und", 0.0)] * 2
    )
    assert filter_identified_languages(documents, empty_model).count() == 2
    assert identify_languages(documents.limit(0), tied_model).collect() == []


def test_held_out_accuracy_on_sample(spark, sample):
    predictions = document_languages(spark, str(sample)).filter("held_out")
    joined = predictions.join(read_table(spark, str(sample), "documents"), "doc_id")
    assert (
        joined.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0] > 0.95
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path):
    # Deliberately corrupt the language labels of the held-out rows.
    corrupted_lang = expr("if(crc32(string(doc_id)) % 5 = 0, 'wrong', lang)")
    documents = read_table(spark, str(sample), "documents").withColumn(
        "lang", corrupted_lang
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    assert_same_rows(
        *(document_languages(spark, str(path)).collect() for path in (sample, tmp_path))
    )
