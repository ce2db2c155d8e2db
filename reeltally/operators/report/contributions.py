"""Contribution analysis of headline KPI changes by partner, cohort, title, genre and device.

The change in a total is the sum of its members' changes. The change in a ratio uses the Kitagawa
(1955) decomposition: the rate effect comes from the change in a member's own ratio, and the volume
effect comes from the change in its weight share, scaled by its deviation from the overall ratio.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, try_divide, when

from reeltally.operators.report.terms import (
    billing_terms,
    lifetime_terms,
    viewing_terms,
)
from reeltally.settings import Settings
from reeltally.sources.tables import Tables


def change_contributions(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per KPI, dimension and member that contributes to either period.

    `current_value` and `previous_value` are member-level values. Within a KPI and dimension,
    `contribution` sums to the KPI's unrounded change, and `place` ranks members by absolute
    contribution. Contributions are null if a ratio is undefined in either period.

    Every cohort is a month older in the current period, which by itself affects its metrics. The
    'cohort_age' dimension (months since sign-up) gives a like-for-like comparison.

    Lifetime value (LTV) is lifetime revenue (LTR) minus acquisition cost (CAC), so its
    'cohort_and_partner' dimension combines LTR contributions by cohort with negated CAC
    contributions by partner.
    """
    cohort_dims = ("cohort", "cohort_age")
    terms = (
        billing_terms(tables, settings, "partner", *cohort_dims)
        .unionByName(
            viewing_terms(tables, settings, "title", "genre", "device", *cohort_dims)
        )
        .unionByName(lifetime_terms(tables, settings))
    )
    # Window partition size is bounded by the number of partners, months, titles or device types.
    dimension_window = Window.partitionBy("metric", "dimension")
    rank_window = dimension_window.orderBy(
        F.abs("contribution").desc_nulls_last(), "member"
    )
    return _with_lifetime_value(_split_volume_rate_effects(terms)).withColumn(
        "place", row_number().over(rank_window)
    )


def _split_volume_rate_effects(terms: DataFrame) -> DataFrame:
    """Split each member's contribution into a volume effect and a rate effect."""
    dimension_window = Window.partitionBy("metric", "dimension")
    for period in ("current", "previous"):
        amount = col(f"{period}_amount")
        weight = col(f"{period}_weight")
        total_weight = F.sum(weight).over(dimension_window)
        member_value = when(col("is_ratio"), try_divide(amount, weight)).otherwise(
            amount
        )
        terms = terms.withColumns(
            {
                f"{period}_value": member_value,
                f"{period}_part": try_divide(amount, total_weight),
                f"{period}_share": try_divide(weight, total_weight),
                f"{period}_overall": try_divide(
                    F.sum(amount).over(dimension_window), total_weight
                ),
            }
        )
    ratio_contribution = """
        current_part - previous_part
        - (current_share - previous_share) * (current_overall + previous_overall) / 2
    """
    ratio_rate_effect = """
        coalesce(current_value - previous_value, 0) * (current_share + previous_share) / 2
    """
    return terms.selectExpr(
        "metric",
        "dimension",
        "member",
        "current_value",
        "previous_value",
        f"if(is_ratio, {ratio_contribution}, current_value - previous_value) AS contribution",
        f"if(is_ratio, {ratio_rate_effect}, 0) AS rate_effect",
    ).withColumn("volume_effect", expr("contribution - rate_effect"))


def _with_lifetime_value(effects: DataFrame) -> DataFrame:
    """Add LTV rows derived from the LTR-by-cohort and CAC-by-partner rows."""
    is_ltv_component = "metric = 'ltr' OR (metric = 'cac' AND dimension = 'partner')"
    sign = "if(as_ltv AND metric = 'cac', -1, 1)"
    return effects.selectExpr(
        "*",
        f"explode(if({is_ltv_component}, array(FALSE, TRUE), array(FALSE))) AS as_ltv",
    ).selectExpr(
        "if(as_ltv, 'ltv', metric) AS metric",
        "if(as_ltv, 'cohort_and_partner', dimension) AS dimension",
        "if(as_ltv, concat_ws(' ', dimension, member), member) AS member",
        "current_value",
        "previous_value",
        f"{sign} * contribution AS contribution",
        f"{sign} * volume_effect AS volume_effect",
        f"{sign} * rate_effect AS rate_effect",
    )
