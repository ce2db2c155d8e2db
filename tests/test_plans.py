"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from reeltally.operators.report import queries
from reeltally.plans import skew
from reeltally.registry import QUERIES
from tests.support import assert_same_rows, get_physical_plan

OPERATOR_QUERIES = sorted(
    name for name in QUERIES if ".operators." in QUERIES[name].__module__
)


@pytest.mark.parametrize("name", OPERATOR_QUERIES)
def test_queries_avoid_cross_joins_and_python_udfs(spark, example, name):
    plan = get_physical_plan(QUERIES[name](spark, example))

    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_report_reuses_scans(spark, sample):
    report = queries.kpi_report(spark, sample)
    report.collect()

    scans = [
        line for line in get_physical_plan(report).splitlines() if "FileScan" in line
    ]
    payment_scans = [scan for scan in scans if "payments.parquet" in scan]
    assert sum("activity.parquet" in scan for scan in scans) == 1
    assert len(payment_scans) == 3
    assert (
        sum("GreaterThanOrEqual(payment_date" not in scan for scan in payment_scans)
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, example):
    plan = get_physical_plan(queries.kpi_unique_viewers(spark, example))

    assert "LessThan(play_start,2024-11-10T00:00)" in plan
    assert "ReadSchema: struct<user_id:bigint,play_start:timestamp_ntz>" in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_correct_when_hot_keys_exceed_limit(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(600).selectExpr("id", "nullif(id % 6, 5) AS key")
    lookup_df = spark.range(1, 4).selectExpr("id AS key", "id * 10 AS value")

    joined_df = skew.join_lookup(df, lookup_df, "key", how)

    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_join_keeps_hot_key_spread_across_partitions(spark, as_if_large, hot):
    df = spark.range(0, 2400, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key"
    )
    lookup_df = spark.range(2400).selectExpr("id AS key", "id AS value")

    joined_df = skew.join_lookup(df, lookup_df, "key").withColumn(
        "task", spark_partition_id()
    )

    assert len({row.task for row in joined_df.collect() if not row.key}) == 8


def test_prefilter_is_null_safe_and_skipped_above_broadcast_threshold(spark, request):
    df = spark.range(10).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(2).selectExpr("nullif(id, 0) AS key")

    assert_same_rows(skew.prefilter_by_keys(df, keys_df).collect(), [(None,), (1,)])
    request.getfixturevalue("as_if_large")
    assert skew.prefilter_by_keys(df, keys_df).count() == 10
