"""Test ranking titles by audience overlap. All users and titles are synthetic."""

import pytest

from reeltally import Tables
from reeltally.operators.viewing import overlap
from tests.datasets import write_tables
from tests.support import assert_matches_definition, assert_same_rows, get_physical_plan


def test_breaks_ties_by_most_shared_viewers_then_lowest_id(spark, tmp_path):
    audiences = {
        1: [1, 2],
        2: [1],
        3: [2, 2],
        4: [1, 2, 3, 4],
        5: [5, None],
        6: [None],
        99: [1],
    }
    playbacks = [
        (user, title, "2020-01-01") for title in audiences for user in audiences[title]
    ]
    null_start_row = (1, 5, None)
    catalog = [(title,) for title in (1, 1, 2, 3, 4, 5, 6, None)]
    folder = write_tables(
        tmp_path, activity=[*playbacks, null_start_row], titles=catalog
    )
    tables = Tables(spark, folder)

    assert_same_rows(
        overlap.compute_audience_overlap(
            tables.activity, tables.titles, places=2
        ).collect(),
        [
            (1, 1, 4, 2, 0.5),
            (1, 2, 2, 1, 0.5),
            (2, 1, 1, 1, 0.5),
            (2, 2, 4, 1, 0.25),
            (3, 1, 1, 1, 0.5),
            (3, 2, 4, 1, 0.25),
            (4, 1, 1, 2, 0.5),
            (4, 2, 2, 1, 0.25),
        ],
    )


@pytest.mark.parametrize("block_titles", [1, 7, 1000])
def test_overlap_is_independent_of_block_size_and_slicing(
    spark, messy, monkeypatch, block_titles
):
    monkeypatch.setattr(overlap, "COUNTS_PER_TASK", 50)
    tables = Tables(spark, messy)
    result = overlap.compute_audience_overlap(
        tables.activity, tables.titles, block_titles=block_titles
    )

    assert_matches_definition(result, "title_audience_overlap", messy)


def test_pairs_are_partially_aggregated_before_shuffle(spark, example):
    tables = Tables(spark, example)
    plan = get_physical_plan(
        overlap.compute_audience_overlap(tables.activity, tables.titles)
    )
    count_stage = next(
        stage for stage in plan.split("Exchange") if "partial_count" in stage
    )

    assert count_stage.count("Generate explode") == 2
