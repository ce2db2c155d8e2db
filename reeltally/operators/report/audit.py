"""Data quality checks on a run's metrics before they are published.

A source that is partially loaded or has lost rows still produces a well-formed report, so the
problem is only detectable in the values. Each finding compares the `found` and `expected` values
for a `subject` on a `day`:

    charted  A KPI equals its chart point, where both have the same definition.
    loaded   A report-day count is not far below the median of the window's other days.
    kept     A day's count has not dropped since it was last published. Late rows only increase it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    median,
    when,
)

from reeltally.errors import InputError
from reeltally.operators.report.reconciliation import reconcile
from reeltally.plans.pruning import build_date_range_predicate
from reeltally.settings import DateRange

_KPIS_MATCHING_CHARTS = (
    "trials",
    "payments",
    "cash_in",
    "session_minutes",
    "views_per_user",
)
_COUNT_SERIES = ("trial_count", "payment_count", "unique_viewers")


@dataclass(frozen=True)
class AuditThresholds:
    """Tolerances for the count checks.

    Attributes:
        min_share: Minimum report-day count, as a fraction of the median daily count.
        max_loss: Maximum fraction by which a count may drop from one release to the next.
    """

    min_share: float = 0.2
    max_loss: float = 0.01

    def __post_init__(self) -> None:
        if not (0 <= self.min_share <= 1 and 0 <= self.max_loss <= 1):
            raise InputError("the limits of an audit are shares from 0 to 1")


def audit_report_values(
    report_values: DataFrame,
    published_values: DataFrame,
    window: DateRange,
    thresholds: AuditThresholds = AuditThresholds(),
) -> DataFrame:
    """Run all three checks and return their findings, both passed and failed.

    Args:
        report_values: The run's `section`, `series`, `day` and `value`.
        published_values: The same columns as last published, even if for an earlier run date.
    """
    found = col("found")
    expected = col("expected")
    chart_comparison = (
        reconcile(report_values)
        .filter(col("metric").isin(*_KPIS_MATCHING_CHARTS) & isnotnull("chart_value"))
        .selectExpr(
            "metric AS subject", "day", "headline_value found", "chart_value expected"
        )
    )
    counts = _select_count_series(report_values, window)
    median_comparison = _compare_report_day_to_median(counts, window)
    published_comparison = _compare_to_published(
        counts, _select_count_series(published_values, window)
    )
    return (
        build_findings(chart_comparison, "charted", found.eqNullSafe(expected))
        .unionByName(
            build_findings(
                median_comparison, "loaded", found >= expected * thresholds.min_share
            )
        )
        .unionByName(
            build_findings(
                published_comparison,
                "kept",
                expected - found <= expected * thresholds.max_loss,
            )
        )
    )


def build_findings(
    comparison: DataFrame, check_name: str, pass_condition: Column
) -> DataFrame:
    """Build one check's findings from rows of `subject`, `day`, `found` and `expected`."""
    return comparison.select(
        lit(check_name).alias("check_name"),
        "subject",
        "day",
        col("found").cast("double"),
        col("expected").cast("double"),
        pass_condition.alias("passed"),
    )


def _select_count_series(report_values: DataFrame, window: DateRange) -> DataFrame:
    counts = report_values.filter(
        (col("section") != "kpi") & col("series").isin(*_COUNT_SERIES)
    )
    return counts.filter(build_date_range_predicate("day", window)).selectExpr(
        "series AS subject", "day", "value"
    )


def _compare_report_day_to_median(counts: DataFrame, window: DateRange) -> DataFrame:
    """Compare the window's last-day counts with the median of earlier days. Missing days are 0."""
    zero_counts = (
        counts.sparkSession.range(window.length, numPartitions=1)
        .select(date_add(lit(window.first), col("id").cast("int")).alias("day"))
        .withColumns({"subject": explode(lit(list(_COUNT_SERIES))), "value": lit(0.0)})
    )
    filled_counts = (
        counts.unionByName(zero_counts)
        .groupBy("subject", "day")
        .agg(F.max("value").alias("value"))
    )
    is_report_day = col("day") == window.last
    return filled_counts.groupBy("subject").agg(
        F.max("day").alias("day"),
        F.max(when(is_report_day, col("value"))).alias("found"),
        median(when(~is_report_day, col("value"))).alias("expected"),
    )


def _compare_to_published(counts: DataFrame, published_counts: DataFrame) -> DataFrame:
    """Join each published count to its current value, defaulting to 0 if it is now missing."""
    joined = published_counts.withColumnRenamed("value", "expected").join(
        counts, ["subject", "day"], "left"
    )
    return joined.withColumn("found", coalesce("value", lit(0.0)))
