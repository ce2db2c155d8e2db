"""Test frequent path mining against brute-force enumeration. All users are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

from reeltally import Tables
from reeltally.operators.viewing import paths
from tests.datasets import at, write_tables
from tests.support import assert_same_rows


def brute_force_paths(activity: list[tuple], least: int) -> list[tuple]:
    plays_by_user = defaultdict(list)
    viewer_counts = Counter()
    for user, title, start in activity:
        if None not in (user, title, start):
            plays_by_user[user].append((start, title))
    for plays in plays_by_user.values():
        titles = tuple(
            title for title, _ in groupby(title for _, title in sorted(plays))
        )
        viewer_counts.update(
            {titles[a:b] for b in range(len(titles) + 1) for a in range(b)}
        )
    return [
        (
            ">".join(map(str, path)),
            len(path),
            path[-1],
            count,
            count / viewer_counts[path[:-1]],
        )
        for path, count in viewer_counts.items()
        if len(path) > 1 and count >= least
    ]


def make_playback_rows(user: int, titles: list[int], minutes: int = 25) -> list[tuple]:
    start = at("2024-03-09")
    return [
        (user, title, start + timedelta(minutes=minutes * n))
        for n, title in enumerate(titles)
    ]


def test_collapses_consecutive_repeats_breaks_ties_by_title_and_allows_revisits(
    spark, tmp_path
):
    rows = (
        make_playback_rows(1, [7, 7, 8, 7, 8])
        + make_playback_rows(2, [7, 8, 7])
        + make_playback_rows(3, [8, 7], minutes=0)
    )
    activity = Tables(
        spark, write_tables(tmp_path, activity=rows + make_playback_rows(4, [7]))
    ).activity

    actual = paths.mine_viewing_paths(activity, min_viewers=1, min_share=0.26)

    expected = [
        ("7>8", 2, 8, 3, 0.75),
        ("8>7", 2, 7, 2, 2 / 3),
        ("7>8>7", 3, 7, 2, 2 / 3),
    ]
    assert_same_rows(actual.collect(), expected)


def test_handles_long_paths_and_skewed_user_across_slots_and_chunks(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(paths, "CHUNK_POSITIONS", 3)
    rng = random.Random(0)
    season = list(range(100, 111))
    rows = make_playback_rows(
        0, rng.choices([-1, 2, 2, 3], k=300) + season + rng.choices([2, 3], k=100)
    )
    for user in range(1, 40):
        titles = rng.choices([-1, 2, 3, None], k=rng.randrange(15))
        rows += make_playback_rows(
            user, titles + season[: 15 - user] * (user < 12), rng.choice([0, 25])
        )
    rows += rng.sample(rows, 50) + [(None, 2, at("2024-03-09")), (1, 2, None)]
    rng.shuffle(rows)

    actual = paths.mine_viewing_paths(
        Tables(spark, write_tables(tmp_path, activity=rows)).activity
    )

    expected = brute_force_paths(rows, least=5)
    assert max(row[1] for row in expected) == len(season)
    assert_same_rows(actual.collect(), expected)
