"""Test selection against sorting, and resampling against brute force on synthetic texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import compress, pairwise

import pytest

from reeltally.llm import queries, selection
from reeltally.llm.importance import HashedFeatures, sample_documents, resample
from tests.llm.corpus import prose, read_sample_rows, with_extra_columns
from tests.support import assert_same_rows

TEXT_SCHEMA = "doc_id long, text string"


def brute_force_scores(
    rows, targets, percent=10, min_words=20, longest=1, buckets=10_000
) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_features(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_features(text)
    )
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored, eligible = [], []
    for doc_id, text in rows:
        features = hash_features(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        hash_key = f"2024:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))
        scored.append([doc_id, len(features), weight, weight + noise, None])
        if len(tokenize(text)) >= min_words:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return scored


@pytest.mark.parametrize("place", [1, 333, 900])
def test_selection_matches_sorting_and_prunes_a_quarter_per_pass(
    spark, monkeypatch, place
):
    rng = random.Random(place)
    keys = [
        (rng.randrange(-9, 9), rng.choice([2**62, rng.randrange(50)]))
        for _ in range(600)
    ]
    keys = sorted(keys[:400]) + keys[400:] + [(3, 3)] * 300
    remaining_counts = []
    original_median = selection.weighted_median

    def median_spy(medians):
        remaining_counts.append(sum(median.size for median in medians))
        return original_median(medians)

    monkeypatch.setattr(selection, "weighted_median", median_spy)
    keys_df = spark.createDataFrame(keys, "a long, b long").coalesce(2).cache()

    assert (
        selection.select_key(keys_df, place, block_size=70) == sorted(keys)[place - 1]
    )
    assert all(4 * after <= 3 * before for before, after in pairwise(remaining_counts))


def test_selection_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="no place 4 among 3"):
        selection.select_key(spark.range(3), 4)


def test_query_matches_brute_force(spark, sample):
    targets = [text for (text,) in read_sample_rows(sample, "benchmark", "text")]
    expected = brute_force_scores(
        read_sample_rows(sample, "documents", "doc_id", "text"), targets
    )

    result = queries.resampled_documents(spark, str(sample))

    assert result.dtypes == [
        (name, "bigint") for name in "doc_id n_features weight score rank".split()
    ]
    assert_same_rows(result.collect(), expected)


def test_ngram_resampling_matches_brute_force_on_edge_cases_and_favours_target(spark):
    rng = random.Random(0)
    rows = [(n, prose(rng, 30, "south" if n % 4 else "east")) for n in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (202, " _-\x00"),
        (None, rows[0][1]),
        (203, "ÉÀ_x1\x7fY 😀"),
    ]
    rows += [(204, prose(rng, 200_000)), rows[4], rows[4]]
    targets = [prose(rng, 4000, "east"), None]
    documents = with_extra_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "score rank row weight"
    )
    target_df = spark.createDataFrame([(text,) for text in targets], "text string")

    actual = resample(documents, target_df, 0.2, 3, HashedFeatures(3, 2**20)).collect()

    assert_same_rows(
        actual, brute_force_scores(rows, targets, 20, 3, longest=3, buckets=2**20)
    )
    weights = {row.doc_id: row.weight for row in actual}
    assert min(weights[n] for n in range(0, 120, 4)) > max(
        weights[n] for n in range(1, 120, 4)
    )


def test_duplicates_at_cutoff_fill_only_remaining_ranks(spark):
    documents = spark.createDataFrame([(7, "the same")] * 10, TEXT_SCHEMA)
    ranks = [
        row.rank for row in resample(documents, documents.limit(0), 0.3, 1).collect()
    ]
    assert Counter(ranks) == {1: 1, 2: 1, 3: 1, None: 7}


def test_score_ties_are_broken_by_smallest_id(spark):
    rows = [(n, "same") for n in range(400)]
    documents = spark.createDataFrame(rows, TEXT_SCHEMA)

    actual = resample(documents, documents, 0.5, 1).collect()

    assert len({row.score for row in actual if row.rank}) < 200
    assert_same_rows(actual, brute_force_scores(rows, ["same"] * 400, 50, 1))


def test_sampled_documents_match_ranked_rows_with_duplicate_ids(spark):
    rng = random.Random(1)
    rows = [
        (n % 7 or None, prose(rng, 30 + n, rng.choice(["south", "east"])))
        for n in range(60)
    ]
    rows += [(1, None), (2, ""), (3, prose(rng, 100_000, "east")), *rows[:20]]
    targets = [prose(rng, 2000, "east")]
    extra_columns = "mark drawn number key rank"
    documents = with_extra_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), extra_columns
    )

    sampled = sample_documents(
        documents, spark.createDataFrame(zip(targets), "text string"), 0.3
    )

    ranks = (scored[-1] for scored in brute_force_scores(rows, targets, 30))
    assert sampled.columns == documents.columns
    assert_same_rows((row[:2] for row in sampled.collect()), compress(rows, ranks))


def test_samples_only_ranked_duplicates_at_cutoff(spark):
    df = spark.createDataFrame([(7, "the same")] * 40, TEXT_SCHEMA)
    documents = with_extra_columns(df, "mark drawn number")

    sampled = sample_documents(documents, documents.limit(0), 0.3, 1).collect()

    assert sampled == [(7, "the same", "extra", "extra", "extra")] * 12


def test_empty_input_returns_no_rows(spark):
    empty = spark.createDataFrame([], TEXT_SCHEMA)
    assert sample_documents(empty, empty).collect() == []
    assert resample(empty, empty).collect() == []
