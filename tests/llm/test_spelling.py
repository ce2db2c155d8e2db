"""Test the sorted-list scan against full edit distance matrices. All words are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries, spelling
from reeltally.llm.edit_scan import SortedLists
from reeltally.llm.spelling import count_words, group_spellings
from tests.llm.corpus import (
    read_sample_rows,
    brute_force_spelling_groups,
    with_extra_columns,
)
from tests.support import assert_same_rows

WORD_COUNT_SCHEMA = "word string, n long"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev[j] + (target_char != source_char), prev[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


@given(
    st.lists(
        st.sets(st.text("ab\x00é😀", min_size=1, max_size=5), min_size=1), min_size=1
    )
)
@settings(deadline=None, database=None)
def test_scan_finds_exactly_the_words_at_distance_one_in_same_list(word_sets):
    entries = [
        (i, word) for i, word_set in enumerate(word_sets) for word in sorted(word_set)
    ]
    list_ids, words = zip(*entries)
    sorted_lists = SortedLists(pa.array(words), np.diff(list_ids, prepend=-1) > 0)

    matches = sorted_lists.one_edit_from(np.arange(len(words)))

    assert sorted(zip(*matches)) == [
        (query_idx, candidate_idx)
        for query_idx, (query_list_id, query_word) in enumerate(entries)
        for candidate_idx, (candidate_list_id, candidate_word) in enumerate(entries)
        if query_list_id == candidate_list_id
        and edit_distance(query_word, candidate_word) == 1
    ]


def test_scan_reuses_common_prefix_rows_and_prunes_non_matching_ranges():
    words = sorted(
        ["commonstart" + suffix for suffix in "abc"]
        + [f"zz{n:05}" for n in range(5000)]
    )
    sorted_lists = SortedLists(pa.array(words), np.arange(len(words)) == 0)

    assert sorted_lists.one_edit_from(np.array([0]))[1].tolist() == [1, 2]
    assert sorted_lists.rows_computed == len("commonstart") + len("abc") + len("zz")


def test_long_word_is_not_compared_with_itself():
    words = ["a" * 100_000, "ab" + "c" * 99_998]
    sorted_lists = SortedLists(pa.array(words), np.array([True, False]))

    assert sorted_lists.one_edit_from(np.arange(2))[1].tolist() == []
    assert sorted_lists.rows_computed < 10


def test_group_spellings_resolves_forms_ties_and_roots(spark):
    counts = {
        "harbour": 625,
        "harbor": 125,
        "harbo": 25,
        "harb": 6,
        "carbo": 125,
        "quay": 1,
    }
    assert_same_rows(
        group_spellings(
            spark.createDataFrame(counts.items(), WORD_COUNT_SCHEMA)
        ).collect(),
        [
            ("harbour", None, "harbour", 625, 1, None),
            ("harbor", "harbour", "harbour", 125, 2, 625),
            ("harbo", "carbo", "carbo", 25, 3, 125),
            ("carbo", None, "carbo", 125, 1, None),
            ("harb", None, "harb", 6, 1, None),
            ("quay", None, "quay", 1, 0, None),
        ],
    )


@pytest.mark.parametrize("list_size", [3, 4096])
def test_splitting_blocks_does_not_drop_or_duplicate_pairs(spark, list_size):
    rng = random.Random(0)
    random_words = (
        "".join(rng.choices("aabé😀\uff5e", k=rng.randint(1, 7))) for _ in range(1500)
    )
    rows = [(word, 5 ** rng.randrange(6)) for word in random_words]
    rows += [("sharedstart" + word, n) for word, n in rows[:500]]
    rows += [("a" * 3000, 1), ("a" * 3001, 5), ("a" * 1500 + "b" + "a" * 1500, 25)]
    counts = sum((Counter({word: n}) for word, n in rows), Counter())
    invalid_rows = [(None, 9), ("", 9), ("aab", None), ("never", 0)]
    words_df = with_extra_columns(
        spark.createDataFrame(rows + invalid_rows, WORD_COUNT_SCHEMA),
        "form root rest span",
    )

    assert_same_rows(
        group_spellings(words_df, list_size=list_size).collect(),
        brute_force_spelling_groups(counts),
    )


def test_common_prefix_does_not_produce_oversized_blocks(spark):
    words_df = spark.range(3000).selectExpr(
        "format_string('sharedstart%05d', id) AS word", "1L AS n"
    )
    blocked_df = spelling._split_oversized_blocks(
        spelling._block_by_length(words_df), list_size=100
    )
    assert (
        blocked_df.groupBy("span", "head", "tail")
        .count()
        .filter("count > 100")
        .isEmpty()
    )


def test_count_words_handles_long_texts_and_edge_cases(spark):
    texts = [
        None,
        "",
        "Élégant éLÉgant élégant2élégant short",
        "x " * 500_000 + "LASTWORD×÷",
    ] * 2
    docs_df = with_extra_columns(
        spark.createDataFrame(zip(texts), "text string"), "word n count"
    )

    counts = dict(count_words(docs_df, min_count=2).collect())

    assert counts == {"Élégant": 2, "élÉgant": 2, "élégant": 4, "lastword×÷": 2}
    assert group_spellings(count_words(docs_df.limit(0))).collect() == []


def test_query_matches_brute_force(spark, sample):
    texts = (
        text.encode().lower().decode()
        for (text,) in read_sample_rows(sample, "documents", "text")
    )
    counts = Counter(
        word for text in texts for word in re.findall("[a-z\xc0-\xff]+", text)
    )
    filtered_counts = {
        word: n for word, n in counts.items() if len(word) >= 6 and n >= 5
    }

    result_df = queries.spelling_variants(spark, str(sample))

    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_same_rows(result_df.collect(), brute_force_spelling_groups(filtered_counts))
