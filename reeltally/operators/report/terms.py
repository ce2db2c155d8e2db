"""Decompose the headline KPIs into additive terms.

Every KPI is either a total or a ratio of two totals: an amount (numerator) and a weight
(denominator). Each dimension member, such as a partner, contributes to those totals in both
periods. A user who appears under several members is allocated across them in proportion to row
count, so that distinct counts are also additive.

A terms table has one row per `dimension`, `member` and `metric`, with `is_ratio` and the
`TERM_COLUMNS`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
)

from reeltally.functions.numbers import sum_columns
from reeltally.functions.payments import payment_day
from reeltally.functions.playbacks import (
    COMPLETION_TOTALS,
    UNKNOWN,
    device_kind,
    playback_totals,
    watching_day,
)
from reeltally.operators.billing.commissions import partner_rates
from reeltally.operators.cohorts.lifetime import cohort_lifetime
from reeltally.operators.cohorts.progress import first_cohorts
from reeltally.operators.cohorts.retention import payer_calendars
from reeltally.operators.report.periods import ComparisonPeriods
from reeltally.operators.viewing.catalog import with_completion, with_genre
from reeltally.plans.pruning import (
    paid_within,
    filter_played_after,
    filter_played_within,
)
from reeltally.plans.skew import join_lookup
from reeltally.settings import Settings
from reeltally.sources.tables import Tables

TERM_COLUMNS = (
    "current_amount",
    "current_weight",
    "previous_amount",
    "previous_weight",
)

_DIMENSION_EXPRESSIONS = {
    "user": "user_id",
    "partner": "partner_id",
    "cohort": "date_format(cohort, 'yyyy-MM')",
    "cohort_age": "int(months_between(trunc(day, 'month'), cohort))",
    "title": "title_id",
    "genre": "genre",
    "device": "device_kind",
}


def billing_terms(tables: Tables, settings: Settings, *dimensions: str) -> DataFrame:
    """Compute terms for the six daily billing KPIs by user, partner, cohort or cohort age.

    Each payment row falls either on a period's day or on its trial day, whose trials are `due` to
    convert. Conversions are attributed to the trial's partner.
    """
    periods = ComparisonPeriods(settings)
    date_lookup = periods.table(tables.spark).selectExpr(
        "is_current", "day", "stack(2, TRUE, day, FALSE, trial_day) AS (on_day, dated)"
    )
    payments = paid_within(tables.payments, *periods.days_and_trial_days)
    user_partner_counts = (
        join_lookup(payments, partner_rates(tables.commissions), "partner_id")
        .withColumn("dated", payment_day())
        # Safe to broadcast: only four rows, the day and trial day of each period.
        .join(broadcast(date_lookup), "dated")
        .groupBy("user_id", "is_current", "day", "partner_id", "rate_sum", "rate_count")
        .agg(
            expr("count_if(on_day) AS day_rows"),
            expr("count_if(on_day AND is_trial = 1) AS trial_rows"),
            expr(
                "count(user_payment_id) FILTER (WHERE on_day AND is_trial = 1) AS trials"
            ),
            expr(
                "count(user_payment_id) FILTER (WHERE on_day AND is_trial = 0) AS charges"
            ),
            expr("count_if(NOT on_day AND is_trial = 1) AS due_rows"),
            expr(
                "count(user_payment_id) FILTER (WHERE NOT on_day AND is_trial = 1) AS due"
            ),
        )
    )
    payers = payer_calendars(tables.users, tables.payments).selectExpr(
        "user_id",
        "array_min(cohorts) AS cohort",
        "array_min(payment_days) AS first_day",
    )
    user_window = Window.partitionBy("user_id", "is_current")
    user_share = try_divide("day_rows", F.sum("day_rows").over(user_window))
    user_allocations = user_partner_counts.join(payers, "user_id", "left").withColumns(
        {
            "user_charges": when(
                isnotnull("user_id"), F.sum("charges").over(user_window)
            ),
            "payers": when(isnotnull("first_day"), user_share),
        }
    )
    return _aggregate_terms(
        user_allocations,
        dimensions,
        metrics={
            "trials": ("trials", None),
            "payments": ("charges", None),
            "conversion": ("due_rows * user_charges", "due"),
            "cash_in": (f"charges * {settings.price}", None),
            "cac": ("trial_rows * rate_sum", "trial_rows * rate_count"),
            "new_payer_share": ("if(first_day = day, payers * 100, 0)", "payers"),
        },
    )


def viewing_terms(tables: Tables, settings: Settings, *dimensions: str) -> DataFrame:
    """Compute terms for the four daily viewing KPIs by any dimension except partner."""
    periods = ComparisonPeriods(settings)
    playbacks = filter_played_after(tables.activity, settings.playback_cutoff)
    playbacks = filter_played_within(playbacks, *periods.days)
    is_current = (watching_day() == settings.window.last).alias("is_current")
    user_views = F.sum("views").over(Window.partitionBy("user_id", "is_current"))
    user_allocations = (
        with_genre(with_completion(playbacks, tables.titles), tables.titles)
        .groupBy(
            "user_id", is_current, watching_day(), "title_id", "genre", device_kind()
        )
        .agg(*playback_totals(), *sum_columns(*COMPLETION_TOTALS))
        .join(first_cohorts(tables.users), "user_id", "left")
        .withColumn("viewers", when(isnotnull("user_id"), col("views") / user_views))
    )
    return _aggregate_terms(
        user_allocations,
        dimensions,
        metrics={
            "session_minutes": ("seconds / 60", "timed_views"),
            "completion": COMPLETION_TOTALS,
            "unique_viewers": ("viewers", None),
            "views_per_user": ("views", "viewers"),
        },
    )


def lifetime_terms(tables: Tables, settings: Settings) -> DataFrame:
    """Compute terms for predicted lifetime revenue by cohort."""
    required_cohort_count = lit(settings.cohorts) - (~col("is_current")).cast("int")
    selected_cohorts = (
        cohort_lifetime(tables.users, tables.payments, settings.horizon)
        .withColumn("is_current", explode(lit([True, False])))
        .withColumn("cohorts_found", count("*").over(Window.partitionBy("is_current")))
        .filter(required_cohort_count.between(col("cohort_rank"), col("cohorts_found")))
    )
    return _aggregate_terms(
        selected_cohorts, ["cohort"], {"ltr": (f"lifetime * {settings.price}", "1")}
    )


def _aggregate_terms(
    df: DataFrame,
    dimensions: Sequence[str],
    metrics: Mapping[str, tuple[str, str | None]],
) -> DataFrame:
    """Aggregate rows into current and previous terms based on the `is_current` flag.

    Args:
        metrics: Row-level (amount, weight) SQL expressions keyed by KPI. Weight is None for totals.
    """
    stack_args = ", ".join(
        f"'{name}', coalesce(string({_DIMENSION_EXPRESSIONS[name]}), '{UNKNOWN}')"
        for name in dimensions
    )

    def build_struct_expr(metric: str, amount: str, weight: str | None) -> str:
        fields = ", ".join(
            f"double(coalesce(sum(if({period_filter}, {value}, 0)), 0)) AS {period}_{term}"
            for period, period_filter in (
                ("current", "is_current"),
                ("previous", "NOT is_current"),
            )
            for term, value in (("amount", amount), ("weight", weight or 0))
        )
        return f"('{metric}' AS metric, {weight is not None} AS is_ratio, {fields})"

    term_structs = ", ".join(
        build_struct_expr(metric, *exprs) for metric, exprs in metrics.items()
    )
    return (
        df.selectExpr(
            "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, member)"
        )
        .groupBy("dimension", "member")
        .agg(expr(f"array({term_structs}) AS terms"))
        .select("dimension", "member", inline("terms"))
        .filter(" OR ".join(f"{term} != 0" for term in TERM_COLUMNS))
    )
