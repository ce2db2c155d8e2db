"""Format the KPI report as a text message."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from reeltally.operators.report.headline import METRICS

# Trend indicators shown next to the index, and the placeholder for null values.
RISING_MARK = "📈✅"
FALLING_MARK = "📉🔻"
MISSING_VALUE_TEXT = "n/a"


def report_lines(
    report: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Format each row of `kpi_report` as a line of text.

    Args:
        labels: Display labels keyed by metric name. KPIs without a label use the metric name.
    """
    is_total = col("metric").isin(
        [metric.name for metric in METRICS if metric.is_total]
    )

    def format_value(value: Column) -> Column:
        text = when(is_total, value.cast("decimal(38,0)").cast("string"))
        return coalesce(text.otherwise(_format_decimal(value)), lit(MISSING_VALUE_TEXT))

    line = format_string(
        "%s(%s): %s (%s) MoM index: %s %s",
        "label",
        "unit",
        format_value(col("current_value")),
        format_value(col("previous_value")),
        when(col("trend") == "up", RISING_MARK).otherwise(FALLING_MARK),
        coalesce(
            concat(_format_decimal(col("mom_index")), lit("%")), lit(MISSING_VALUE_TEXT)
        ),
    )
    labeled_report = report.withColumn("label", col("metric"))
    if labels:
        labeled_report = labeled_report.replace(dict(labels), subset=["label"])
    return labeled_report.select("report_day", "ordinal", line.alias("line"))


def report_message(lines: DataFrame) -> DataFrame:
    """Build one `message` per report day: the date followed by its twelve KPI lines in order."""
    sorted_lines = sort_array(collect_list(struct("ordinal", "line")))["line"]
    message = concat_ws("\n", col("report_day").cast("string"), sorted_lines)
    return lines.groupBy("report_day").agg(message.alias("message"))


def _format_decimal(value: Column) -> Column:
    """Format a value to two decimal places, dropping the second if it is 0.

    The output is locale-independent and never uses scientific notation.
    """
    return when(
        value.isNotNull(), regexp_replace(format_string("%.2f", value), "0$", "")
    )
