"""Test next-title suggestions against brute-force suffix matching on synthetic user data."""

import random
from collections import Counter
from itertools import groupby

import pytest

from reeltally import Tables
from reeltally.operators.viewing import queries
from reeltally.operators.viewing.suggestions import next_title_suggestions
from tests.datasets import write_tables
from tests.support import assert_same_rows
from tests.test_paths import make_playback_rows


def brute_force_suggestions(
    sequences: dict[int, tuple], longest: int = 50
) -> list[tuple]:
    viewer_counts, rows = Counter(), []
    for history in sequences.values():
        viewer_counts.update(
            {
                history[i : i + n + 1]
                for i in range(len(history))
                for n in range(longest)
            }
        )
    frequent_paths = [
        (path, count) for path, count in viewer_counts.items() if count >= 5
    ]
    frequent_paths.sort(key=lambda item: (-len(item[0]), -item[1], item[0][-1]))
    for user, history in sequences.items():
        candidates = {}
        for (*prefix, title), count in frequent_paths:
            if (
                history
                and title != history[-1]
                and list(history[::-1][: len(prefix)]) == prefix[::-1]
            ):
                candidates.setdefault(title, (title, len(prefix), count))
        rows += [
            (user, rank, *candidate)
            for rank, candidate in zip((1, 2, 3), candidates.values())
        ]
    return rows


@pytest.fixture(scope="module")
def sequences() -> dict[int, tuple]:
    """Generate histories of random titles followed by series episodes, plus one hot-key user."""
    rng = random.Random(0)
    histories = {0: rng.choices([-1, 2, 3, 4], k=400) + [100, 101], 1: [2]}
    for user in range(2, 80):
        episodes = range(100, 100 + rng.randrange(8))
        histories[user] = rng.choices([-1, 2, 3, 4, 5], k=rng.randint(1, 12)) + list(
            episodes
        )
    return {
        user: tuple(title for title, _ in groupby(history))
        for user, history in histories.items()
    }


@pytest.fixture(scope="module")
def folder(sequences, tmp_path_factory):
    rows = [
        row
        for user, history in sequences.items()
        for row in make_playback_rows(user, history)
    ]
    rows_with_nulls = [(None, 2, rows[0][2]), (1, None, rows[0][2]), (1, 3, None)]
    return write_tables(
        tmp_path_factory.mktemp("series"), activity=rows + rows[::7] + rows_with_nulls
    )


def test_ranks_longest_match_first_and_falls_back_to_most_watched(spark, tmp_path):
    histories = {1: [1, 2, 3], 2: [5, 2, 4], 3: [6, 2, 4], 4: [1, 2]}
    rows = [
        row
        for user, history in histories.items()
        for row in make_playback_rows(user, history)
    ]
    activity = Tables(spark, write_tables(tmp_path, activity=rows)).activity

    suggestions_df = next_title_suggestions(activity, min_viewers=1).filter(
        "user_id = 4"
    )

    assert sorted(suggestions_df.collect()) == [
        (4, 1, 3, 2, 1),
        (4, 2, 4, 1, 2),
        (4, 3, 1, 0, 2),
    ]


def test_suggestions_match_brute_force_with_skewed_users_and_suffixes(
    spark, sequences, folder, as_if_large
):
    expected = brute_force_suggestions(sequences)

    assert max(row[3] for row in expected) > 4
    assert_same_rows(queries.next_title_suggestions(spark, folder).collect(), expected)


def test_accuracy_is_evaluated_on_held_out_titles(spark, sequences, folder):
    train_set = {
        user: history[:-1] for user, history in sequences.items() if len(history) > 1
    }

    def compute_metrics(method: str, suggestions: list[tuple]) -> tuple:
        hit_ranks = [
            rank
            for user, rank, title, *_ in suggestions
            if title == sequences[user][-1]
        ]
        scores = len(hit_ranks) / len(train_set), sum(
            1 / rank for rank in hit_ranks
        ) / len(train_set)
        return method, len(train_set), len(hit_ranks), *scores

    path_metrics = compute_metrics("paths", brute_force_suggestions(train_set))
    baseline_metrics = compute_metrics(
        "most_watched", brute_force_suggestions(train_set, longest=1)
    )

    assert path_metrics[2] > 2 * baseline_metrics[2]
    assert_same_rows(
        queries.next_title_accuracy(spark, folder).collect(),
        [path_metrics, baseline_metrics],
    )


def test_accuracy_is_null_for_empty_input(spark, empty):
    expected = [(method, 0, 0, None, None) for method in ("paths", "most_watched")]
    assert_same_rows(queries.next_title_accuracy(spark, empty).collect(), expected)
