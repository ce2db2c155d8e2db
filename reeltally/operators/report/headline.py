"""The twelve headline KPIs, comparing yesterday with the same day a month earlier.

The KPIs come from five small aggregate tables, each computed in one pass over the rows it needs.
Only the aggregates required by the requested KPIs are built, and they cover any number of run dates
at once, so a backfill needs no more input scans than a single report.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    size,
    try_divide,
    when,
)

from reeltally.functions.numbers import percent, sum_columns, trend, round_two_decimals
from reeltally.functions.payments import (
    cash_in,
    is_trial,
    payment_count,
    payment_day,
    trial_count,
)
from reeltally.functions.playbacks import (
    COMPLETION_TOTALS,
    avg_completion,
    avg_session_time,
    avg_views_per_user,
    playback_totals,
    viewers,
    watching_day,
)
from reeltally.operators.billing.commissions import partner_days, aggregate_daily_costs
from reeltally.operators.cohorts.lifetime import ltr_by_cohort_count
from reeltally.operators.cohorts.retention import (
    payer_calendars,
    retention_cells,
    with_cohort_sizes,
)
from reeltally.operators.report.periods import ComparisonPeriods
from reeltally.operators.report.window import RecentFacts
from reeltally.operators.viewing.catalog import with_completion
from reeltally.plans.pruning import (
    build_date_range_predicate,
    paid_within,
    filter_played_after,
    filter_played_within,
)
from reeltally.settings import DateRange, Settings
from reeltally.sources.tables import Tables

COMPARISON_COLUMNS = ("current_value", "previous_value", "mom_index", "trend")


@dataclass(frozen=True)
class PayerSummaries:
    """Precomputed summaries that avoid the report's only full scan of the payment history.

    Attributes:
        active_cells: `active_users` per `cohort` and `payment_month`.
        new_payer_shares: `new_payer_share` per `day`.
    """

    active_cells: DataFrame
    new_payer_shares: DataFrame


@dataclass(frozen=True)
class _KpiRequest:
    tables: Tables
    settings: Settings
    periods: ComparisonPeriods
    names: Collection[str]
    summaries: PayerSummaries | None
    recent: RecentFacts | None

    def paid_within(self, *date_ranges: DateRange) -> DataFrame:
        return paid_within((self.recent or self.tables).payments, *date_ranges)


def _daily_billing_metrics(request: _KpiRequest) -> DataFrame:
    """Aggregate trials, charges and gross revenue by day, plus acquisition cost if needed."""
    payments = request.paid_within(*request.periods.days)
    if {"cac", "ltv"}.intersection(request.names):
        daily_totals = aggregate_daily_costs(
            partner_days(payments), request.tables.commissions
        )
    else:
        daily_totals = payments.groupBy(payment_day()).agg(
            trial_count(), payment_count()
        )
    return daily_totals.select("*", cash_in(request.settings.price)).withColumnsRenamed(
        {"trial_count": "trials", "payment_count": "payments"}
    )


def _conversion(request: _KpiRequest) -> DataFrame:
    """Compute conversion per `trial_day` and `day`: same-user trial-charge pairs divided by trials.

    The charge need not be the user's first, and two charges count as two pairs, so the value can
    exceed 1. Pairs are counted by multiplying two per-user counts and are never materialized.
    """
    date_lookup = (
        request.periods.table(request.tables.spark)
        .select("trial_day", "day")
        .distinct()
        .selectExpr("*", "stack(2, 1, trial_day, 0, day) AS (is_trial, dated)")
    )
    user_counts = (
        request.paid_within(*request.periods.days_and_trial_days)
        .withColumn("dated", payment_day())
        # Safe to broadcast: at most four rows per run date.
        .join(broadcast(date_lookup), ["is_trial", "dated"])
        .groupBy("trial_day", "day", "user_id")
        .agg(count_if(is_trial()).alias("trial_rows"), trial_count(), payment_count())
    )
    pair_count = expr("sum(if(user_id IS NULL, 0, trial_rows * payment_count))")
    return user_counts.groupBy("trial_day", "day").agg(
        round_two_decimals(try_divide(pair_count, F.sum("trial_count"))).alias(
            "conversion"
        )
    )


def _lifetime_revenue(request: _KpiRequest) -> DataFrame:
    """Predict lifetime revenue for each cohort count, independent of the run date."""
    tables = request.tables
    settings = request.settings
    if request.summaries:
        retention = with_cohort_sizes(request.summaries.active_cells, tables.users)
    else:
        retention = retention_cells(tables.users, tables.payments)
    predictions = ltr_by_cohort_count(retention, settings.price, settings.horizon)
    return predictions.select("cohorts", round_two_decimals(col("ltr")).alias("ltr"))


def _viewing(request: _KpiRequest) -> DataFrame:
    """Compute daily playback duration, viewers and views per viewer, plus completion if needed."""
    if request.recent:
        return request.recent.viewing.select(
            "day",
            round_two_decimals(col("avg_session_time")).alias("session_minutes"),
            round_two_decimals(col("avg_completion")).alias("completion"),
            col("viewers").alias("unique_viewers"),
            col("avg_views_per_user").alias("views_per_user"),
        )
    playbacks = filter_played_after(
        request.tables.activity, request.settings.playback_cutoff
    )
    playbacks = filter_played_within(playbacks, *request.periods.days)
    agg_exprs = [*playback_totals(), viewers()]
    metric_columns = [
        round_two_decimals(avg_session_time()).alias("session_minutes"),
        col("viewers").alias("unique_viewers"),
        avg_views_per_user().alias("views_per_user"),
    ]
    if "completion" in request.names:
        playbacks = with_completion(playbacks, request.tables.titles)
        agg_exprs.extend(sum_columns(*COMPLETION_TOTALS))
        metric_columns.append(round_two_decimals(avg_completion()).alias("completion"))
    return (
        playbacks.groupBy(watching_day()).agg(*agg_exprs).select("day", *metric_columns)
    )


def _new_payer_share(request: _KpiRequest) -> DataFrame:
    """Compute the percentage of each day's known payers whose first payment record is on that day.

    When LTR or LTV is also requested, this uses the same table as the cohort model, so the payment
    history is shuffled once for both. Otherwise it aggregates only each user's first payment date
    and the comparison dates.
    """
    if request.summaries:
        return request.summaries.new_payer_shares.select("day", "new_payer_share")
    users = request.tables.users
    payments = request.tables.payments
    is_comparison_day = expr(build_date_range_predicate("day", *request.periods.days))
    if {"ltr", "ltv"}.intersection(request.names):
        payers = payer_calendars(users, payments)
        payers = payers.withColumn("first_day", array_min("payment_days"))
    else:
        comparison_days = [
            day for date_range in request.periods.days for day in date_range.days()
        ]
        day_exprs = (
            F.max(when(col("day") == day, col("day"))) for day in comparison_days
        )
        payment_days = array_compact(array(*day_exprs)).alias("payment_days")
        payers = (
            payments.select("user_id", payment_day())
            .groupBy("user_id")
            .agg(F.min("day").alias("first_day"), payment_days)
            .filter(size("payment_days") > 0)
            .join(users.select("user_id").distinct(), "user_id")
        )
    return (
        payers.withColumn("day", explode("payment_days"))
        .filter(is_comparison_day)
        .groupBy("day")
        .agg(
            percent(expr("count_if(day = first_day)"), count("*")).alias(
                "new_payer_share"
            )
        )
    )


@dataclass(frozen=True)
class Metric:
    """A headline KPI.

    Attributes:
        figures: Functions that build the aggregate tables the KPI depends on.
        is_total: Whether the KPI is a whole-number total that is 0 on days with no data. All other
            KPIs are rounded to two decimals and are null on days with no data.
    """

    name: str
    unit: str
    figures: tuple[Callable[[_KpiRequest], DataFrame], ...]
    is_total: bool = False


METRICS = (
    Metric("trials", "count", (_daily_billing_metrics,), is_total=True),
    Metric("payments", "count", (_daily_billing_metrics,), is_total=True),
    Metric("conversion", "ratio", (_conversion,)),
    Metric("cash_in", "currency", (_daily_billing_metrics,), is_total=True),
    Metric("cac", "currency", (_daily_billing_metrics,)),
    Metric("ltr", "currency", (_lifetime_revenue,)),
    Metric("ltv", "currency", (_lifetime_revenue, _daily_billing_metrics)),
    Metric("session_minutes", "minutes", (_viewing,)),
    Metric("completion", "ratio", (_viewing,)),
    Metric("unique_viewers", "count", (_viewing,), is_total=True),
    Metric("views_per_user", "count", (_viewing,)),
    Metric("new_payer_share", "percent", (_new_payer_share,)),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)


def period_values(
    tables: Tables,
    settings: Settings,
    metric_names: Collection[str] = METRIC_NAMES,
    run_dates: Sequence[date] = (),
    summaries: PayerSummaries | None = None,
    recent: RecentFacts | None = None,
) -> DataFrame:
    """Return a row per run date and period (`as_of`, `is_current`, `day`) with a column per KPI."""
    metrics = _get_metrics_by_name(metric_names)
    periods = ComparisonPeriods(settings, run_dates)
    request = _KpiRequest(tables, settings, periods, metric_names, summaries, recent)
    kpi_values = periods.table(tables.spark)
    period_columns = kpi_values.columns
    for builder in dict.fromkeys(
        builder for metric in metrics for builder in metric.figures
    ):
        aggregates = builder(request)
        join_keys = [name for name in period_columns if name in aggregates.columns]
        # Safe to broadcast: at most one row per calendar day or cohort.
        kpi_values = kpi_values.join(broadcast(aggregates), join_keys, "left")
    if "ltv" in metric_names:
        kpi_values = kpi_values.withColumn(
            "ltv", round_two_decimals(col("ltr") - col("cac"))
        )
    metric_exprs = [
        f"double(coalesce({metric.name}, {0 if metric.is_total else 'NULL'})) AS {metric.name}"
        for metric in metrics
    ]
    return kpi_values.selectExpr("as_of", "is_current", "day", *metric_exprs)


def kpi_history(
    tables: Tables,
    settings: Settings,
    metric_names: Collection[str] = METRIC_NAMES,
    run_dates: Sequence[date] = (),
    summaries: PayerSummaries | None = None,
    recent: RecentFacts | None = None,
) -> DataFrame:
    """Return one row per KPI and run date, defaulting to `settings.as_of`.

    `mom_index` is the current value as a percentage of the previous one, both already rounded, so
    100 means unchanged. `trend` only indicates whether the index is above 100, not whether the
    change is favorable. For a single run date, pass `recent` to avoid rescanning its days.
    """
    metrics = _get_metrics_by_name(metric_names)
    stack_args = ", ".join(
        f"{METRICS.index(metric) + 1}, '{metric.name}', '{metric.unit}', {metric.name}"
        for metric in metrics
    )
    current = col("current_value")
    previous = col("previous_value")
    return (
        period_values(tables, settings, metric_names, run_dates, summaries, recent)
        .selectExpr(
            "as_of",
            "date_sub(as_of, 1) AS report_day",
            "is_current",
            f"stack({len(metrics)}, {stack_args}) AS (ordinal, metric, unit, value)",
        )
        .groupBy("as_of", "report_day", "ordinal", "metric", "unit")
        .agg(
            expr("max(value) FILTER (WHERE is_current) AS current_value"),
            expr("max(value) FILTER (WHERE NOT is_current) AS previous_value"),
        )
        .withColumns(
            {"mom_index": percent(current, previous), "trend": trend(current, previous)}
        )
    )


def kpi_report(
    tables: Tables, settings: Settings, summaries: PayerSummaries | None = None
) -> DataFrame:
    """Return all twelve KPIs for one run date in display order, even if the inputs are empty."""
    report = kpi_history(tables, settings, summaries=summaries).drop("as_of")
    return report.coalesce(1).sortWithinPartitions("ordinal")


def kpi(tables: Tables, settings: Settings, metric_name: str) -> DataFrame:
    """Return the row for a single KPI, reading only the tables it needs."""
    return kpi_history(tables, settings, [metric_name]).select(
        "metric", *COMPARISON_COLUMNS
    )


def kpi_same_weekday(tables: Tables, settings: Settings, weeks: int = 4) -> DataFrame:
    """Compare each KPI with its same-weekday mean over prior weeks, alongside the MoM index.

    The same day a month earlier usually falls on a different weekday, so the month-over-month index
    can compare a Saturday with a Wednesday and report a change that is only weekly seasonality.
    """
    run_dates = [
        settings.as_of - timedelta(weeks=offset) for offset in range(weeks + 1)
    ]
    is_latest = col("as_of") == settings.as_of
    current = col("current_value")
    baseline = col("weekday_mean")
    latest_exprs = [
        F.max(when(is_latest, col(name))).alias(name)
        for name in ("current_value", "mom_index")
    ]
    return (
        kpi_history(tables, settings, run_dates=run_dates)
        .groupBy("metric")
        .agg(*latest_exprs, avg(when(~is_latest, current)).alias("weekday_mean"))
        .withColumn("weekday_index", try_divide(current, baseline) * 100)
    )


def unit_economics(tables: Tables, settings: Settings) -> DataFrame:
    """Split lifetime revenue into acquisition cost and lifetime value, one row per period."""
    metric_names = ("cac", "ltv", "ltr")
    period = when(col("is_current"), "current").otherwise("previous").alias("period")
    return period_values(tables, settings, metric_names).select(period, *metric_names)


def _get_metrics_by_name(names: Collection[str]) -> list[Metric]:
    if not names or not set(names) <= set(METRIC_NAMES):
        raise ValueError(f"expected some of the KPIs {METRIC_NAMES}, got {names!r}")
    return [metric for metric in METRICS if metric.name in names]
