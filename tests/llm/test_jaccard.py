"""Test the Jaccard join and its helpers against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import frames, jaccard
from reeltally.llm.components import connected_components
from reeltally.llm.divide_skip import InvertedLists, merge_skip
from reeltally.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    make_near_duplicate,
    brute_force_components,
    prose,
    shingles,
    with_extra_columns,
)
from tests.support import assert_same_rows

TEXT_SCHEMA = "doc_id long, text string"
WEIGHTED_LISTS = st.lists(
    st.tuples(st.sets(st.integers(0, 15), min_size=1), st.integers(1, 4)),
    min_size=1,
    max_size=12,
)


def count_occurrences(lists, threshold) -> dict[int, int]:
    totals = sum(
        (Counter(dict.fromkeys(ids, weight)) for ids, weight in lists), Counter()
    )
    return {doc_id: total for doc_id, total in totals.items() if total >= threshold}


def brute_force_clusters(rows, width=5, percent=75) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]
    components = brute_force_components(
        ids, shingle_sets, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    return [
        (doc_id, len(shingle_set), *component)
        for doc_id, shingle_set, component in zip(ids, shingle_sets, components)
    ]


def corpus() -> list[tuple]:
    rng = random.Random(1)
    original = prose(rng, 120)
    passage = prose(rng, 60)
    words = [f"w{number}" for number in range(200)]
    texts = [make_near_duplicate(rng, original, rng.randrange(6)) for _ in range(60)]
    texts += [f"{prose(rng, rng.randint(1, 25))} {passage}" for _ in range(40)]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(30)]
    texts += [" ".join(words[start : start + 44]) for start in range(0, 60, 5)]
    texts += [" ".join(words[150:end]) for end in (157, 158, 184, 194, 208)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB ",
        "b a",
        "a b c d e",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + rows[:3] + [(None, original), (None, "alone"), (7, passage)]


@given(WEIGHTED_LISTS, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_merge_skip_finds_all_documents_meeting_threshold(lists, threshold):
    postings = [sorted(ids) for ids, _ in lists]
    weights = [weight for _, weight in lists]
    assert merge_skip(postings, weights, threshold) == count_occurrences(
        lists, threshold
    )


@given(WEIGHTED_LISTS, st.integers(1, 20), st.integers(0, 7))
@settings(deadline=None, database=None)
def test_probing_long_posting_lists_yields_exact_overlaps(lists, threshold, start):
    doc_terms = [
        [term for term, (ids, _) in enumerate(lists) if row in ids] for row in range(16)
    ]
    index = InvertedLists(
        np.array(sum(doc_terms, [])), np.array([len(terms) for terms in doc_terms])
    )
    weights = np.array([*(weight for _, weight in lists), 9])

    matches, overlaps = index.search(
        np.arange(len(weights)), weights, threshold, range(start, 14)
    )

    expected = {
        row: n
        for row, n in count_occurrences(lists, threshold).items()
        if start <= row < 14
    }
    assert dict(zip(matches, overlaps)) == expected


def test_join_matches_brute_force_with_many_shards_and_edge_cases(spark):
    rows = corpus()
    documents = with_extra_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "mark node n_links size"
    )
    assert_same_rows(
        jaccard_join(documents.coalesce(2), shard_size=7).collect(),
        brute_force_clusters(rows),
    )


def test_join_matches_brute_force_with_custom_parameters(spark):
    rows = corpus()
    result = jaccard_join(
        spark.createDataFrame(rows, TEXT_SCHEMA), width=2, threshold=0.4
    )
    assert_same_rows(result.collect(), brute_force_clusters(rows, width=2, percent=40))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    long_text = prose(random.Random(1), 200_000)
    other_ending = long_text[: len(long_text) // 2] + prose(random.Random(2), 100_000)
    expected = [
        (1, long_text),
        (3, other_ending),
        (4, "twice"),
        (9, "late id"),
        (None, "no id"),
    ]
    expected += [(5, None), (5, None), (6, " ")]
    duplicates = [
        (2, f"{long_text} more"),
        (4, "twice"),
        (8, "TWICE"),
        (None, "late id"),
        (None, "no id"),
    ]
    documents = with_extra_columns(
        spark.createDataFrame(duplicates + expected, TEXT_SCHEMA), "mark key count"
    )

    deduplicated = drop_near_duplicates(documents)

    assert deduplicated.columns == documents.columns
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)


@pytest.fixture
def searches(monkeypatch) -> list[int]:
    """Record the number of assignment rows passed to each `_search` call."""
    counts, original_search = [], jaccard._search

    def search_spy(shards, assignments, similarity):
        counts.append(assignments.count())
        return original_search(shards, assignments, similarity)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    return counts


def test_leader_pruning_preserves_clusters_including_transitive_matches(
    spark, searches
):
    words = [f"x{number}" for number in range(260)]
    rows = corpus() + [
        (1000 + i, " ".join(words[i : i + 100])) for i in range(0, 160, 2)
    ]

    result = jaccard_join(
        spark.createDataFrame(rows, TEXT_SCHEMA), shard_size=5, count_links=False
    )

    assert_same_rows(result.collect(), [row[:3] for row in brute_force_clusters(rows)])
    assert len(searches) == 2


@pytest.mark.parametrize("copies", [1500, 12_000])
def test_search_cost_scales_linearly_with_cluster_size(spark, searches, copies):
    rng = random.Random(1)
    original = prose(rng, 100)
    rows = [(doc_id, make_near_duplicate(rng, original, 1)) for doc_id in range(copies)]

    deduplicated = drop_near_duplicates(spark.createDataFrame(rows, TEXT_SCHEMA))

    assert deduplicated.collect() == [rows[0]]
    assert sum(searches) < 2.5 * copies


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(spark.createDataFrame([], TEXT_SCHEMA)).collect() == []


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    roots = connected_components(spark.createDataFrame(edges, "node long, target long"))
    assert_same_rows(roots.collect(), [(node, 0) for node in range(1, 40)] + [(51, 50)])
