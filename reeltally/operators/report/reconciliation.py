"""Reconcile the KPI values in the report message with the corresponding chart data points.

Conversion, unique viewers and new payer share are defined differently in the charts and may differ.
Any other mismatch means the message and charts were not built from the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, isnull, lit, struct, when

from reeltally.functions.numbers import round_two_decimals
from reeltally.operators.report.headline import METRIC_NAMES

# Chart series to sum for each KPI that has no series with the same name.
_SERIES_BY_KPI = {
    "trials": ["trial_count"],
    "payments": ["payment_count"],
    "ltr": ["cac", "ltv"],
    "session_minutes": ["avg_session_time"],
    "completion": ["avg_completion"],
    "views_per_user": ["avg_views_per_user"],
    "new_payer_share": ["new_paying_users_rate"],
}


def reconcile(report_values: DataFrame) -> DataFrame:
    """Return one row per KPI and comparison day, with `status` 'agrees', 'differs' or 'no_point'.

    Args:
        report_values: One run's `section`, `series`, `day` and `value` rows. Headline KPIs are in
            the 'kpi' section.
    """
    is_kpi = col("section") == "kpi"

    def get_value(series: str, section_filter: Column) -> Column:
        return F.max(when(section_filter & (col("series") == series), col("value")))

    def build_comparison(metric: str) -> Column:
        chart_value = sum(
            get_value(series, ~is_kpi)
            for series in _SERIES_BY_KPI.get(metric, [metric])
        )
        return struct(
            lit(metric).alias("metric"),
            "day",
            get_value(metric, is_kpi).alias("headline_value"),
            round_two_decimals(chart_value).alias("chart_value"),
        )

    status = (
        when(isnull("chart_value"), "no_point")
        .when(col("chart_value") == col("headline_value"), "agrees")
        .otherwise("differs")
    )
    return (
        report_values.groupBy("day")
        .agg(
            bool_or(is_kpi).alias("compared"),
            array(*map(build_comparison, METRIC_NAMES)).alias("pairs"),
        )
        .filter("compared")
        .select(inline("pairs"))
        .withColumn("status", status)
    )
