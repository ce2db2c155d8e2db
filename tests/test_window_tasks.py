"""Test that per-user windows scale partition count, not partition size, with playback volume."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reeltally.plans import skew, windows
from reeltally.registry import run_query
from tests.datasets import write_tables
from tests.support import assert_matches_definition, get_physical_plan, record_writes

ROWS_PER_TASK = 100


@pytest.fixture(params=[2, 4])
def tasks(spark, request) -> int:
    """Return a task count above default parallelism, so it can only result from the row count."""
    return request.param * spark.sparkContext.defaultParallelism


@pytest.fixture
def folder(tmp_path, monkeypatch, tasks):
    """Write enough synthetic playbacks, two per user, to fill `tasks` partitions."""
    monkeypatch.setattr(windows, "ROWS_PER_TASK", ROWS_PER_TASK)
    activity = [
        (user, user % 7, f"2024-{month}-01 20:00", f"2024-{month}-01 20:{user % 60:02}")
        for user in range(tasks * ROWS_PER_TASK // 2)
        for month in (10, 10 + user % 2)
    ]
    return write_tables(tmp_path, activity=activity)


def get_explicit_partition_counts(plan: str) -> set[int]:
    """Return the partition counts of shuffles on user_id that AQE cannot coalesce."""
    shuffle_pattern = (
        r"Exchange hashpartitioning\(user_id#\d+L, (\d+)\), REPARTITION_BY_NUM"
    )
    return set(map(int, re.findall(shuffle_pattern, plan)))


@pytest.mark.parametrize("rows", [0, 1])
def test_small_input_uses_default_parallelism(spark, rows):
    assert (
        windows.estimate_window_partitions(spark.range(rows))
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("name", ["engagement_cube", "kpi_rollup"])
def test_viewer_window_partition_count_scales_with_row_count(
    spark, folder, tasks, name
):
    result = run_query(name, spark, folder)

    assert_matches_definition(result, name, folder)
    assert tasks in get_explicit_partition_counts(get_physical_plan(result))


def test_sessionization_partitions_are_balanced(spark, folder, tasks):
    sessions = run_query("viewing_sessions", spark, folder)

    partition_totals_df = (
        sessions.withColumn("task", spark_partition_id())
        .groupBy("task")
        .sum("playbacks")
    )

    playback_counts = [count for _, count in partition_totals_df.collect()]
    assert sum(playback_counts) == tasks * ROWS_PER_TASK
    assert max(playback_counts) < 2 * ROWS_PER_TASK


def test_hot_key_time_buckets_use_same_partition_count_as_other_playbacks(
    spark, monkeypatch, folder, tasks
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 50)

    sessions = run_query("viewing_sessions", spark, folder)

    assert_matches_definition(sessions, "viewing_sessions", folder)
    assert get_physical_plan(sessions).count(f", {tasks}), REPARTITION_BY_NUM") == 2


def test_micro_batch_merge_partition_count_scales_with_row_count(
    spark, monkeypatch, folder, tasks
):
    plans = record_writes(monkeypatch)

    sessions = run_query("stream_viewing_sessions", spark, folder)

    assert_matches_definition(sessions, "stream_viewing_sessions", folder)
    assert get_explicit_partition_counts("".join(plans)) == {tasks}
