"""Data points for the report's eight charts, as one long-format table for any plotting tool."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from reeltally.functions.payments import cash_in
from reeltally.operators.report.billing_series import billing_days
from reeltally.operators.report.window import RecentFacts
from reeltally.settings import Settings

# KPIs stacked in the unit economics chart; they sum to lifetime revenue.
CHARTED_KPIS = ("cac", "ltv")

# Chart display titles, in delivery order.
_TITLES = {
    "trials": "Количество триалов",
    "payments_and_conversion": "Количество оплат и конверсия",
    "cash_in": "Cash-in",
    "unit_economics": "LTR = LTV + CAC",
    "session_and_completion": "Среднее время сессии и досматриваемость",
    "unique_viewers": "Уникальные посетители",
    "views_per_user": "Среднее число просмотров на пользователя",
    "new_payer_share": "Доля новых платящих пользователей",
}
CHARTS = list(_TITLES)


class _SeriesSpec(NamedTuple):
    chart: str
    column: str
    has_point: str = "TRUE"
    mark: str = "line"
    axis: str = "left"
    stacked_on: str | None = None


_BILLING_SERIES = (
    _SeriesSpec("trials", "trial_count", "trial_count IS NOT NULL"),
    _SeriesSpec("cash_in", "cash_in", "payment_count IS NOT NULL"),
    _SeriesSpec(
        "payments_and_conversion", "payment_count", "payment_count IS NOT NULL"
    ),
    _SeriesSpec(
        "payments_and_conversion", "conversion", "latest IS NOT NULL", "bar", "right"
    ),
    _SeriesSpec("new_payer_share", "new_paying_users_rate", "trial_count IS NOT NULL"),
)
_VIEWING_SERIES = (
    _SeriesSpec("unique_viewers", "unique_viewers", "in_catalog"),
    _SeriesSpec("session_and_completion", "avg_session_time"),
    _SeriesSpec(
        "session_and_completion", "avg_completion", "in_catalog", "bar", "right"
    ),
    _SeriesSpec("views_per_user", "avg_views_per_user"),
)
_KPI_CHART = "unit_economics"
_KPI_SERIES = (
    _SeriesSpec(_KPI_CHART, "cac", mark="stacked_bar"),
    _SeriesSpec(_KPI_CHART, "ltv", mark="stacked_bar", stacked_on="cac"),
)
SERIES = _BILLING_SERIES + _VIEWING_SERIES + _KPI_SERIES


def chart_points(
    recent_facts: RecentFacts, settings: Settings, kpis: DataFrame
) -> DataFrame:
    """Return `chart`, `series`, `day` and a nullable `value` for every data point.

    Args:
        kpis: The run's KPI rows, including at least `CHARTED_KPIS`. Passed in to avoid recomputing
            the cohort model when the run has already computed it.
    """
    billing = billing_days(recent_facts.payments, settings).select(
        "*", cash_in(settings.price), "latest.conversion"
    )
    charted_kpis = kpis.filter(col("metric").isin(*CHARTED_KPIS))
    return (
        _points(billing, _BILLING_SERIES)
        .unionByName(_points(recent_facts.viewing, _VIEWING_SERIES))
        .unionByName(kpi_points(charted_kpis, settings, _KPI_CHART))
    )


def chart_definitions(points: DataFrame) -> DataFrame:
    """Return plotting metadata for every series, including those without points.

    Each row has the chart's position and title, the mark and axis, the point count and value range.
    """

    def build_definition(spec: _SeriesSpec) -> Column:
        in_series = col("series") == spec.column
        fields = {
            "chart": spec.chart,
            "series": spec.column,
            "ordinal": CHARTS.index(spec.chart) + 1,
            "title": _TITLES[spec.chart],
            "mark": spec.mark,
            "axis": spec.axis,
            "stacked_on": lit(spec.stacked_on).cast("string"),
            "points": count_if(in_series),
            "min_value": F.min(when(in_series, col("value"))),
            "max_value": F.max(when(in_series, col("value"))),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    definitions = map(build_definition, SERIES)
    return points.agg(array(*definitions).alias("rows")).select(inline("rows"))


def kpi_points(kpis: DataFrame, settings: Settings, chart: str) -> DataFrame:
    """Unpivot each KPI row into two points of `chart`: the report day and one month earlier."""
    first, last = settings.window
    stack_args = f"DATE '{last}', current_value, DATE '{first}', previous_value"
    return kpis.select(
        lit(chart).alias("chart"),
        col("metric").alias("series"),
        expr(f"stack(2, {stack_args}) AS (day, value)"),
    )


def _points(daily_metrics: DataFrame, specs: Sequence[_SeriesSpec]) -> DataFrame:
    stack_args = ", ".join(
        f"'{chart}', '{column}', double({column}), {has_point}"
        for chart, column, has_point, *_ in specs
    )
    return (
        daily_metrics.selectExpr(
            "day",
            f"stack({len(specs)}, {stack_args}) AS (chart, series, value, has_point)",
        )
        .filter("has_point")
        .select("chart", "series", "day", "value")
    )
