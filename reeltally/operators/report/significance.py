"""Statistical significance tests for headline KPI changes.

The report compares two days, and on a small service much of the difference is sampling noise. The
standard error treats users, not rows, as independent observations, since a user's playbacks and
payments are correlated. Ratios are linearized around their observed value (the delta method), so
the standard error can be derived from sums over users computed in one pass.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
)

from reeltally.functions.numbers import sum_columns
from reeltally.functions.playbacks import UNKNOWN
from reeltally.operators.report.headline import METRICS, Metric
from reeltally.operators.report.terms import (
    TERM_COLUMNS,
    billing_terms,
    lifetime_terms,
    viewing_terms,
)
from reeltally.settings import Settings
from reeltally.sources.tables import Tables

# Partial derivatives of a KPI's change with respect to each of its four totals.
_GRADIENT = {
    "current_amount": "if(is_ratio, try_divide(1, current_weight), 1)",
    "current_weight": "if(is_ratio, try_divide(-current_value, current_weight), 0)",
    "previous_amount": "if(is_ratio, try_divide(-1, previous_weight), -1)",
    "previous_weight": "if(is_ratio, try_divide(previous_value, previous_weight), 0)",
}


def kpi_significance(
    tables: Tables, settings: Settings, z_threshold: float = 1.96
) -> DataFrame:
    """Return the unrounded `change` in each of the twelve KPIs, with its standard error.

    Lifetime revenue and lifetime value compare two averages over the same cohorts rather than two
    days, so their standard error is null. It is also null for KPIs with no rows. Rows with a null
    user ID count towards the values but not the standard error.
    """
    user_terms = billing_terms(tables, settings, "user").unionByName(
        viewing_terms(tables, settings, "user")
    )
    term_pairs = list(combinations_with_replacement(TERM_COLUMNS, 2))
    term_sums = user_terms.groupBy("metric", "is_ratio").agg(
        *(expr(f"sum({term}) AS {term}") for term in TERM_COLUMNS),
        *(
            expr(f"sum(if(member = '{UNKNOWN}', 0, {a} * {b})) AS {a}_{b}")
            for a, b in term_pairs
        ),
    )
    value_exprs = [
        f"if(is_ratio, try_divide({period}_amount, {period}_weight), {period}_amount)"
        f" AS {period}_value"
        for period in ("current", "previous")
    ]
    variance_expr = " + ".join(
        f"{1 if a == b else 2} * {_GRADIENT[a]} * {_GRADIENT[b]} * {a}_{b}"
        for a, b in term_pairs
    )
    ltr_sums = (
        lifetime_terms(tables, settings)
        .groupBy("metric", "is_ratio")
        .agg(*sum_columns(*TERM_COLUMNS))
    )
    kpi_stats = term_sums.unionByName(ltr_sums, allowMissingColumns=True).selectExpr(
        "metric", *value_exprs, f"{variance_expr} AS variance"
    )
    return (
        _add_missing_kpis(kpi_stats)
        .selectExpr(
            "metric",
            "current_value",
            "previous_value",
            "current_value - previous_value AS change",
            "sqrt(if(variance < 0, 0, variance)) AS standard_error",
        )
        .withColumn("z_score", try_divide("change", "standard_error"))
        .withColumn(
            "is_significant", coalesce(F.abs("z_score") > z_threshold, lit(False))
        )
    )


def _add_missing_kpis(kpi_stats: DataFrame) -> DataFrame:
    """Add a derived row for lifetime value and default rows for KPIs with no data."""

    def build_row(metric: Metric) -> Column:
        def get_value(field: str) -> Column:
            if metric.name == "ltv":
                return (
                    stats_by_metric["ltr"][field] - stats_by_metric["cac"][field]
                ).alias(field)
            return coalesce(stats[field], lit(0.0 if metric.is_total else None)).alias(
                field
            )

        stats = stats_by_metric[metric.name]
        values = (
            get_value("current_value"),
            get_value("previous_value"),
            stats["variance"].alias("variance"),
        )
        return struct(lit(metric.name).alias("metric"), *values)

    stats_by_metric = col("found")
    map_entries = collect_list(struct("metric", struct(*kpi_stats.columns)))
    stats_lookup = kpi_stats.agg(map_from_entries(map_entries).alias("found"))
    return stats_lookup.select(inline(array(*map(build_row, METRICS))))
