"""Test the encoded trie against plain arrays, and n-gram scores against a dict-based reference."""

import math
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries
from reeltally.llm.elias_fano import EliasFano
from reeltally.llm.ngram_model import NgramModel
from reeltally.llm.ngram_storage import load_model, save_model
from reeltally.llm.ngram_trie import (
    ABSENT,
    PROBABILITIES,
    Trie,
    deduplicate_ngrams,
    quantise,
)
from reeltally.llm.shared_files import load_batch, write_batch
from reeltally.llm.varints import decode_runs, encode_runs, delta_decode, delta_encode
from tests.llm.corpus import prose, read_sample_rows, with_extra_columns
from tests.support import assert_same_rows

TEXT_SCHEMA = "doc_id long, text string"
NUMBERS = st.one_of(st.integers(0, 300), st.integers(0, 2**20), st.integers(0, 2**55))


def brute_force_scores(train_texts, rows, order=3, rounded=True) -> list[tuple]:
    """Score each row token by token using interpolated absolute discounting."""

    def tokenise(text):
        return ["<begin>", *(text or "").encode().lower().split(), "<end>"]

    def maybe_quantise(probability):
        if probability not in cache:
            cache[probability] = float(PROBABILITIES[quantise(np.array(probability))])
        return cache[probability] if rounded else probability

    cache = {}
    counts = Counter()
    totals = Counter()
    successors = Counter()
    count_freqs = Counter()
    for tokens in map(tokenise, train_texts):
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[start:end]) for start in range(max(end - order, 0), end)
            )
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        successors[ngram[:-1]] += 1
        count_freqs[len(ngram), count] += 1

    scores = []
    for doc_id, text in rows:
        tokens, n_known, base_score, score = tokenise(text), 0, 0.0, 0.0
        for position, word in enumerate(tokens[1:], start=1):
            probability = (counts[word,] + 0.1) / (
                totals[()] + 0.1 * (successors[()] + 1)
            )
            n_known += counts[word,] > 0
            base_score += math.log10(probability)
            for n in range(2, min(order, position + 1) + 1):
                context = tuple(tokens[position - n + 1 : position])
                if total := totals[context]:
                    discount = (count_freqs[n, 1] + 1) / (
                        count_freqs[n, 1] + 2 * count_freqs[n, 2] + 2
                    )
                    probability *= maybe_quantise(
                        discount * successors[context] / total
                    )
                    if count := counts[*context, word]:
                        probability += maybe_quantise((count - discount) / total)
            score += math.log10(min(probability, 1))
        scores.append((doc_id, len(tokens) - 1, n_known, base_score, score))
    return scores


@given(st.lists(NUMBERS, max_size=200), st.lists(NUMBERS, max_size=30))
@settings(deadline=None, database=None)
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    encoded = EliasFano.of(values)

    indices, is_match = encoded.successor(targets)

    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_at_most_three_bits_per_value():
    encoded = EliasFano.of(
        np.sort(np.random.default_rng(0).integers(0, 10**5 * 2**10, 10**5))
    )
    assert 8 * (len(encoded.lows) + len(encoded.highs)) <= 13 * 10**5


@given(
    st.lists(st.sets(st.tuples(NUMBERS, NUMBERS), min_size=1), min_size=1, max_size=5)
)
@settings(deadline=None, database=None)
def test_encoded_sorted_runs_round_trip_independently(runs):
    columns = np.array([row for run in runs for row in sorted(run)]).T
    lengths = np.array([len(run) for run in runs])

    encoded = encode_runs(delta_encode(columns, lengths), lengths)[::-1]

    decoded = delta_decode(decode_runs(encoded, lengths[::-1]), lengths[::-1])
    assert list(zip(*decoded)) == [row for run in runs[::-1] for row in sorted(run)]


def test_memory_mapped_trie_is_zero_copy_and_finds_all_prefix_counts(tmp_path):
    rng = np.random.default_rng(0)
    train_ngrams, query_ngrams = (
        rng.zipf(1.5, (4, 3000)) % 10**6 + 1 for _ in range(2)
    )
    unique_ngrams, inverse_indices = deduplicate_ngrams(train_ngrams)
    trie, counts = Trie.of(unique_ngrams, np.bincount(inverse_indices))
    name = write_batch(tmp_path.as_uri(), trie.to_batch())

    allocated_before = pa.total_allocated_bytes()
    mapped_trie = Trie.from_batch(load_batch(tmp_path.as_uri(), name))

    assert pa.total_allocated_bytes() <= allocated_before
    for length, nodes in enumerate(mapped_trie.walk(query_ngrams), start=1):
        expected = Counter(zip(*train_ngrams[:length]))
        actual = np.where(nodes == ABSENT, 0, counts[length - 1][nodes])
        assert actual.tolist() == [
            expected[ngram] for ngram in zip(*query_ngrams[:length])
        ]


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_brute_force_with_small_slices_skew_and_edge_cases(spark, order):
    rng = random.Random(order)
    texts = [
        prose(rng, rng.randrange(60)).replace(". ", " Of the of the ")
        for _ in range(150)
    ]
    texts += [None, "", " \t", "É é A a\xa0b", "of", "of the " * 1500]
    train_rows = list(enumerate(texts)) + [
        (None, texts[0]),
        (3, texts[3]),
        (3, texts[3]),
    ]
    test_rows = [(n, prose(rng, 40).replace(". ", " of the ")) for n in range(60)]
    test_rows += [
        (None, None),
        (1, "never seen"),
        (1, "never seen"),
        (2, prose(rng, 30_000)),
    ]
    train_df, test_df = (
        with_extra_columns(
            spark.createDataFrame(rows, TEXT_SCHEMA).coalesce(2), "block tokens score"
        )
        for rows in (train_rows, test_rows)
    )

    model = NgramModel.fit(train_df, order, block_bytes=5000, slice_size=400)

    texts = [text for _, text in train_rows]
    assert len(model.slices) > 10
    assert_same_rows(
        model.score_corpus().collect(), brute_force_scores(texts, train_rows, order)
    )
    assert_same_rows(
        model.score(test_df).collect(), brute_force_scores(texts, test_rows, order)
    )


def test_query_matches_brute_force_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    held_out = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10 == 0]
    train_texts = [row[1] for row in rows if row not in held_out]

    result_df = queries.document_probabilities(spark, str(sample))

    columns = "doc_id held_out n_tokens n_known train_tokens base_score score"
    assert result_df.columns == columns.split()
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(row[0] for row in rows)
    assert {row.train_tokens for row in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    held_out_scores = (
        result_df.filter("held_out").drop("held_out", "train_tokens").collect()
    )
    assert_same_rows(held_out_scores, brute_force_scores(train_texts, held_out))
    assert sum(r.score for r in held_out_scores) > sum(
        r.base_score for r in held_out_scores
    )


def test_exact_probabilities_sum_to_one_and_quantisation_error_is_small():
    def first_token_probability(text, p_end_given_word):
        scores = brute_force_scores(
            ["a b a", "b b", "a b", ""], [(0, text)], order=2, rounded=False
        )
        return 10 ** scores[0][-1] / p_end_given_word

    # <begin> is followed by <end>, a known word or an unknown word. Dividing by P(<end> | word)
    # recovers the probability of the first token. After an unknown word, <end> has its unigram
    # probability.
    p_end = 4.1 / (11 + 0.1 * 4)
    discount = (5 + 1) / (5 + 2 * 3 + 2)
    p_end_given_a = (1 - discount) / 3 + discount * 2 / 3 * p_end
    p_end_given_b = (2 - discount) / 4 + discount * 3 / 4 * p_end
    cases = [("", 1), ("a", p_end_given_a), ("b", p_end_given_b), ("new", p_end)]
    assert sum(first_token_probability(*case) for case in cases) == pytest.approx(1)

    rng = random.Random(0)
    train_texts = [prose(rng, 300) for _ in range(40)]
    rows = [(0, prose(rng, 2000))]
    exact_score, quantised_score = (
        brute_force_scores(train_texts, rows, rounded=rounded)[0][-1]
        for rounded in (False, True)
    )
    assert quantised_score == pytest.approx(exact_score, rel=2e-3)


def test_empty_corpus_returns_no_scores_and_empty_model_scores_zero(spark):
    empty_df = spark.createDataFrame([], TEXT_SCHEMA)
    model = NgramModel.fit(empty_df)

    assert model.score_corpus().collect() == []
    assert model.score(spark.createDataFrame([(1, "a b")], TEXT_SCHEMA)).collect() == [
        (1, 3, 0, 0, 0)
    ]


@pytest.mark.parametrize("size", [0, 40])
def test_copy_of_saved_model_matches_brute_force(spark, tmp_path, size):
    rng = random.Random(size)
    texts = [prose(rng, 50) for _ in range(size)]
    rows = [(None, None), (1, ""), (2, prose(rng, 500)), *enumerate(texts[:3])]
    train_df = spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA).coalesce(2)
    model = NgramModel.fit(train_df, slice_size=600)

    save_model(model, str(tmp_path / "saved"))
    loaded = load_model(
        spark, str(shutil.copytree(tmp_path / "saved", tmp_path / "the copy"))
    )

    assert len(loaded.slices) == len(model.slices) and loaded.slices.folder.endswith(
        "copy/slices"
    )
    scores_df = loaded.score(spark.createDataFrame(rows, TEXT_SCHEMA))
    assert_same_rows(scores_df.collect(), brute_force_scores(texts, rows))
    with pytest.raises(FileExistsError, match="folder of its own"):
        save_model(model, str(tmp_path / "saved"))
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_model(spark, str(tmp_path))
