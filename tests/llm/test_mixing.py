"""Test that source targets are allocated by weight and met through unbiased rounding."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64

from reeltally.llm import queries
from reeltally.llm.frames import uniform
from reeltally.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import read_sample_rows, with_extra_columns
from tests.support import assert_same_rows, get_physical_plan

SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"


def collect_targets(plan) -> dict:
    return {row.source: row.target for row in plan.collect()}


def compute_reference_targets(sizes: dict) -> dict:
    """Allocate all words 5:2:1, capping sources at 3x their size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source in weights if allocations[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | allocations
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def run_pivotal_sampling(candidates: list[tuple], inclusion_prob: float) -> set:
    """Return the IDs selected by pivotal sampling over (id, word count, uniform draw) tuples."""
    (pivot_id, pivot_size, _), pivot_prob, selected_ids = (
        candidates[0],
        inclusion_prob,
        set(),
    )
    for doc_id, size, draw in candidates[1:]:
        step_up = min(1 - pivot_prob, inclusion_prob * size / pivot_size)
        step_down = min(pivot_prob, (1 - inclusion_prob) * size / pivot_size)
        step = step_up if draw < step_down / (step_up + step_down) else -step_down
        pivot_prob = pivot_prob + step
        doc_prob = inclusion_prob - step * pivot_size / size
        if min(pivot_prob, 1 - pivot_prob) < 1e-9:
            pivot_id, pivot_prob, pivot_size, doc_id, doc_prob = (
                doc_id,
                doc_prob,
                size,
                pivot_id,
                pivot_prob,
            )
        if doc_prob > 0.5:
            selected_ids.add(doc_id)
    return selected_ids | ({pivot_id} if pivot_prob >= 0.5 else set())


def test_single_group_rounding_matches_reference_with_same_random_draws(spark):
    rng = random.Random(1)
    rows = [(n, "a", "w " * rng.randint(1, 90)) for n in range(200)]
    plan = plan_mix(
        spark.createDataFrame(rows, SOURCE_TEXT_SCHEMA), (1,), share=2**0.5, fan_in=200
    )
    sort_key = xxhash64(lit(0), lit(0), "ticket")
    actual = (
        plan.orderBy(sort_key)
        .select("doc_id", "size", uniform(xxhash64(sort_key)), "copies")
        .collect()
    )

    selected_ids = run_pivotal_sampling([row[:3] for row in actual], 2**0.5 - 1)

    assert [row.copies for row in actual] == [
        1 + (row.doc_id in selected_ids) for row in actual
    ]


def test_query_meets_reference_targets(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "source", "text")
    word_counts = {doc_id: len(text.encode().split()) for doc_id, _, text in rows}
    sizes = sum(
        (Counter({source: word_counts[doc_id]}) for doc_id, source, _ in rows),
        Counter(),
    )
    expected = compute_reference_targets(sizes)

    result = queries.source_mix(spark, str(sample))

    actual = result.collect()
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (doc_id, word_counts[doc_id], sizes[source], float(expected[source]))
            for doc_id, source, _ in rows
        ],
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)
    for source, target in expected.items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_duplicate_rows_meet_target_within_one_row(spark):
    rows = [(1, "a", "w " * 10)] * 1000 + [(2, "b", "w " * 10_000)]
    documents = spark.createDataFrame(rows, SOURCE_TEXT_SCHEMA).withColumn(
        "own", monotonically_increasing_id()
    )
    plan = plan_mix(documents, (5, 2))

    copy_counts = Counter(
        row.own for row in apply_mix(documents, plan).where("source = 'a'").collect()
    )

    # The target is 5/7 of 20,000 words (14,286), so 429 of the rows appear twice.
    assert Counter(row.copies for row in plan.collect() if row.source == "a") == {
        1: 571,
        2: 429,
    }
    assert Counter(copy_counts.values()) == {1: 571, 2: 429}


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 10, "a": 70, "b": 500, "é": 0, None: 420}
    documents = spark.createDataFrame(
        [(1, name, "w " * n) for name, n in sizes.items()], SOURCE_TEXT_SCHEMA
    )

    # Weights are 5, 2, 1, 5, 2. B and é are capped first, a after redistribution; 760 words remain.
    expected = {"B": 30, "a": 210, "b": 760 / 3, "é": 0, None: 2 * 760 / 3}
    assert collect_targets(plan_mix(documents, (5, 2, 1))) == pytest.approx(expected)
    targets = collect_targets(
        plan_mix(documents, {"B": 1, None: 1}, share=0.5, max_copies=2)
    )
    assert targets == pytest.approx({"B": 20, "a": 0, "b": 0, "é": 0, None: 480})


def test_rounding_meets_targets_without_bias_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, "aab"[n % 3], "w " * rng.choice([1, 40])) for n in range(9000)]
    documents = spark.createDataFrame(rows, SOURCE_TEXT_SCHEMA)

    plan = plan_mix(documents, (1, 1), fan_in=12)
    result = plan.toPandas()

    for _, group in result.groupby("source"):
        rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert abs((group["size"] * group.copies).sum() - group.target.iloc[0]) <= 20
        assert set(group.copies) == {int(rate), int(rate) + 1}
        assert group.groupby("size").copies.mean().tolist() == pytest.approx(
            [rate] * 2, abs=0.04
        )
    assert_same_rows(
        plan_mix(documents.repartition(3), (1, 1), fan_in=12).collect(), plan.collect()
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(plan)
    )


def test_apply_mix_replicates_full_rows_as_planned_including_edge_cases(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (None, "a", "x y"),
        (3, "a", "x"),
        (3, "a", "x"),
    ]
    rows += [(4, None, "long " * 300_000)]
    documents = with_extra_columns(
        spark.createDataFrame(rows, SOURCE_TEXT_SCHEMA), "size ticket copies own"
    )

    mixed = apply_mix(documents, plan_mix(documents, (1,)))

    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {None: 3, 3: 6, 4: 1}


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(spark.createDataFrame([], SOURCE_TEXT_SCHEMA), (5, 2, 1)).collect()
        == []
    )
