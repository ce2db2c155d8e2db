"""Confidence intervals for predicted LTR and LTV, using a Poisson bootstrap over accounts.

An account is a user with all their sign-ups and payments, or a single row with a null user id. Both
KPIs are built from terms, each a ratio of two sums over accounts: a cohort's active months divided
by its sign-ups, and a day's commission total divided by its commission count. Each resample assigns
every account a Poisson(1) weight and recomputes the ratios.

Accounts that contribute equally to every term are interchangeable, and the sum of n such weights is
a single Poisson(n) draw. One pass therefore aggregates the data into equivalence classes, whose
count depends on the date range and the partners, so resampling cost does not grow with the number
of accounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    percentile,
    sequence,
    size,
    sort_array,
    stddev,
    struct,
    transform,
    try_divide,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.draws import poisson
from reeltally.functions.payments import is_trial, payment_day
from reeltally.operators.billing.commissions import partner_rates
from reeltally.plans.pruning import paid_within
from reeltally.plans.workspace import materialize
from reeltally.settings import Settings, to_date_ranges

# Term ids for the current and previous acquisition costs. Cohort terms use the cohort's rank.
CURRENT_COST, PREVIOUS_COST = 0, -1


@dataclass(frozen=True)
class AccountClasses:
    """Per-term contributions of each account class, plus the sorted list of all `cohorts`.

    Attributes:
        parts: `account_class`, its number of `accounts`, a `term`, and a single account's
            contribution to that term's `numerator` and `denominator`.
    """

    parts: DataFrame
    cohorts: list[date]

    @classmethod
    def of(
        cls,
        users: DataFrame,
        payments: DataFrame,
        commissions: DataFrame,
        settings: Settings,
    ) -> "AccountClasses":
        """Build the account classes. Cohort and payment month ranks are fixed for all resamples."""
        histories = materialize(
            _count_account_histories(users, payments, settings), "account-histories"
        )
        cohorts, months = _collect_cohorts_and_months(histories)
        contributions = concat(
            _cohort_contributions(cohorts, months, settings), "trials"
        ).alias("parts")
        parts = (
            histories.groupBy(contributions)
            .agg(F.sum("accounts").alias("accounts"))
            .selectExpr(
                "xxhash64(string(parts)) AS account_class", "accounts", "inline(parts)"
            )
            .join(partner_rates(commissions), "partner_id", "left")
            .selectExpr(
                "account_class",
                "accounts",
                "term",
                "if(term > 0, active_months, rows * rate_sum) AS numerator",
                "if(term > 0, rows, rows * rate_count) AS denominator",
            )
        )
        return cls(parts.filter("denominator IS NOT NULL"), cohorts)

    def weighted(self, resamples: int, seed: int = 0) -> DataFrame:
        """Return `parts` with each class's `weight` per `resample`; 0 is the original sample."""
        resample = col("resample")
        accounts = col("accounts")
        sampled_weight = poisson(accounts, lit(seed), "account_class", resample)
        num_partitions = int(
            self.parts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            self.parts.repartition(num_partitions, "account_class")
            .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
            .withColumn(
                "weight", when(resample == 0, accounts).otherwise(sampled_weight)
            )
        )


def lifetime_intervals(
    classes: AccountClasses,
    settings: Settings,
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate 'ltr' and 'ltv' for both periods and their 'change', with confidence intervals.

    Always returns six rows of unrounded values. A cohort that is empty in a resample has lifetime
    0. A resample with no priced trial on a day has no value for that day and is excluded. Standard
    errors and bounds are null when the estimate is null. With 2,000 resamples, the Monte Carlo
    error is 1.6% for a standard error, and 6% of the standard error for a bound.
    """
    if resamples < 2 or not 0 < confidence < 1:
        raise ValueError(
            "give at least two resamples, and a confidence between 0 and 1"
        )

    def summarize(metric: str, period: str) -> Column:
        current = col(f"current_{metric}")
        previous = col(f"previous_{metric}")
        value = {
            "current": current,
            "previous": previous,
            "change": current - previous,
        }[period]
        resampled = when(col("resample") > 0, value)
        return struct(
            lit(metric).alias("metric"),
            lit(period).alias("period"),
            F.max(when(col("resample") == 0, value)).alias("estimate"),
            stddev(resampled).alias("std_error"),
            percentile(resampled, (1 - confidence) / 2).alias("lower_bound"),
            percentile(resampled, (1 + confidence) / 2).alias("upper_bound"),
        )

    values = _resampled_values(
        classes.weighted(resamples, seed), len(classes.cohorts), settings
    )
    summaries = [
        summarize(m, p)
        for m in ("ltr", "ltv")
        for p in ("current", "previous", "change")
    ]
    return values.agg(array(*summaries).alias("rows")).select(inline("rows"))


def _count_account_histories(
    users: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Count `accounts` per combination of `sign_ups`, payment `months` and comparison-day `trials`.

    All three arrays are bounded by the date range and the partners, regardless of rows per account.
    """
    date_ranges = to_date_ranges([settings.anchor(0), settings.anchor(1)])
    term = when(payment_day() == settings.anchor(0), CURRENT_COST).otherwise(
        PREVIOUS_COST
    )
    sign_ups = users.filter("created_at IS NOT NULL").select(
        "user_id", month_of("created_at").alias("cohort")
    )
    trials = paid_within(payments, *date_ranges).filter(
        is_trial() & isnotnull("partner_id")
    )
    row_counts = (
        sign_ups.unionByName(
            trials.select("user_id", term.alias("term"), "partner_id"),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "cohort", "term", "partner_id")
        .count()
        # Keep groups with a null user_id separate; each of their rows counts as its own account.
        .selectExpr(
            "* EXCEPT (count)",
            "if(user_id IS NULL, struct(cohort, term, partner_id, count), NULL) AS unnamed",
            "if(user_id IS NULL, 1, count) AS rows",
        )
    )
    months = payments.select(
        "user_id", month_of("payment_date").alias("month")
    ).dropna()
    sign_up = when(isnotnull("cohort"), struct("cohort", "rows"))
    trial = when(
        isnotnull("term"),
        _contribution_struct(col("term"), col("partner_id"), col("rows")),
    )
    return (
        row_counts.unionByName(months, allowMissingColumns=True)
        .groupBy("user_id", "unnamed")
        .agg(
            sort_array(collect_list(sign_up)).alias("sign_ups"),
            sort_array(collect_set("month")).alias("months"),
            sort_array(collect_list(trial)).alias("trials"),
        )
        .groupBy("sign_ups", "months", "trials")
        .agg(F.sum(coalesce("unnamed.count", lit(1))).alias("accounts"))
    )


def _collect_cohorts_and_months(histories: DataFrame) -> tuple[list[date], list[date]]:
    """Collect sorted lists of all cohorts and all months in which a member has a payments row."""
    members = histories.select(inline("sign_ups"), "months")
    cells = members.select("cohort", explode_outer("months").alias("month"))
    return cells.agg(*(sort_array(collect_set(name)) for name in cells.columns)).first()


def _cohort_contributions(
    cohorts: Sequence[date], months: Sequence[date], settings: Settings
) -> Column:
    """Return an account's contribution to each of its cohorts included in the LTR average."""
    included_cohorts, months = (
        lit(list(dates)).cast("array<date>")
        for dates in (cohorts[: settings.cohorts], months)
    )

    def build_contribution(sign_up: Column) -> Column:
        rank = array_position(included_cohorts, sign_up["cohort"]).cast("int")
        active_months = array_intersect(
            "months", F.slice(months, rank + 1, settings.horizon)
        )
        return _contribution_struct(
            rank, lit(None).cast("bigint"), sign_up["rows"], size(active_months)
        )

    included_sign_ups = F.filter(
        "sign_ups", lambda sign_up: array_contains(included_cohorts, sign_up["cohort"])
    )
    return transform(included_sign_ups, build_contribution)


def _contribution_struct(
    term: Column, partner_id: Column, row_count: Column, active_months: Column | int = 0
) -> Column:
    fields = {
        "term": term,
        "partner_id": partner_id,
        "rows": row_count,
        "active_months": active_months,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _resampled_values(
    weighted: DataFrame, num_cohorts: int, settings: Settings
) -> DataFrame:
    """Compute `ltr` and `ltv` per resample for the current and previous periods."""
    term = col("term")
    ratio = col("ratio")
    aggregates = []
    for period, num_included, cost_term in (
        ("current", settings.cohorts, CURRENT_COST),
        ("previous", settings.cohorts - 1, PREVIOUS_COST),
    ):
        lifetime_sum = coalesce(
            F.sum(when(term.between(1, num_included), ratio)), lit(0.0)
        )
        ltr = when(
            lit(num_included <= num_cohorts),
            try_divide(lifetime_sum, lit(num_included)),
        )
        ltr = ltr * settings.price
        cost = F.max(when(term == cost_term, ratio))
        aggregates += [ltr.alias(f"{period}_ltr"), (ltr - cost).alias(f"{period}_ltv")]
    return (
        weighted.groupBy("resample", "term")
        .agg(
            expr(
                "try_divide(sum(weight * numerator), sum(weight * denominator)) AS ratio"
            )
        )
        .groupBy("resample")
        .agg(*aggregates)
    )
