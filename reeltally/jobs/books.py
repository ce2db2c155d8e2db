"""Monthly close of the billing books.

A closed month is never rewritten. A late or corrected payment is booked in the month it arrives, as
an adjustment to its payment month. A new row whose arrival time is in a closed month, or is
missing, is booked in the first open month.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lag

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import sum_columns
from reeltally.operators.billing.facts import latest_version
from reeltally.settings import Settings
from reeltally.sinks.store import Store

_TABLE = "month_close"
_RUNS_TABLE = "month_close_runs"
_COLUMNS = {
    "close_month": "date",
    "payment_month": "date",
    "trial_change": "bigint",
    "charge_change": "bigint",
    "cash_change": "bigint",
    "cash_to_date": "bigint",
    "is_adjustment": "boolean",
}


def compute_booked_changes(payments: DataFrame) -> DataFrame:
    """Compute the net change in trial and charge counts per close month and payment month.

    A row is booked in its arrival month, falling back to its payment month. Rows without a payment
    id are dropped. Each close uses the latest version of each id booked so far; a new version
    reverses the previous one.
    """
    close_month = month_of(coalesce("recorded_at", "payment_date")).alias("close_month")
    # Applied after aggregation, when each id has at most one row per month.
    payment_window = Window.partitionBy("user_payment_id").orderBy("close_month")
    return (
        payments.groupBy("user_payment_id", close_month)
        .agg(latest_version().alias("version"))
        .dropna(subset=["user_payment_id", "close_month"])
        .withColumn("entered", F.max("version").over(payment_window))
        .withColumn("reversed", lag("entered").over(payment_window))
        .selectExpr(
            "close_month", "stack(2, 1, entered, -1, reversed) AS (sign, version)"
        )
        .groupBy("close_month", month_of("version.payment_date").alias("payment_month"))
        .agg(
            expr("sum(if(version.is_trial = 1, sign, 0)) AS trial_change"),
            expr("sum(if(version.is_trial = 0, sign, 0)) AS charge_change"),
        )
        .filter("payment_month IS NOT NULL")
    )


def build_closing_entries(
    changes: DataFrame, closed_entries: DataFrame, first_open_month: date, price: int
) -> DataFrame:
    """Build the entries from `first_open_month` onward, continuing from the closed entries.

    Changes that `compute_booked_changes` finds in earlier months but that are missing from the
    closed entries are booked in `first_open_month`. This ensures that a payment month's entries
    always sum to its `cash_to_date`.
    """
    offsetting_entries = closed_entries.selectExpr(
        "close_month",
        "payment_month",
        "-trial_change AS trial_change",
        "-charge_change AS charge_change",
        "cash_change AS closed_cash",
    )
    open_month = greatest("close_month", expr(f"DATE '{first_open_month}'")).alias(
        "close_month"
    )
    cumulative_window = Window.partitionBy("payment_month").orderBy("close_month")
    return (
        changes.unionByName(offsetting_entries, allowMissingColumns=True)
        .groupBy(open_month, "payment_month")
        .agg(*sum_columns("trial_change", "charge_change", "closed_cash"))
        .withColumn("cash_change", col("charge_change") * price)
        .withColumn(
            "cash_to_date",
            F.sum(expr("closed_cash + cash_change")).over(cumulative_window),
        )
        .withColumn("is_adjustment", col("payment_month") < col("close_month"))
        .filter("trial_change != 0 OR charge_change != 0")
        .select(*_COLUMNS)
    )


def close_books(
    payments: DataFrame, store: Store, settings: Settings, since: date | None = None
) -> DataFrame:
    """Close all open months, leave earlier months unchanged, and return all entries.

    A month stays open until it is closed by a run dated after month end. `since` overrides the
    first month to close, reopening it if necessary.
    """
    run_dates = store.marks(_RUNS_TABLE)
    first_open_month = (
        since or (date.fromisoformat(run_dates[-1]) if run_dates else date.min)
    ).replace(day=1)
    start_partition = f"close_month={first_open_month}"
    partitions = store.folders(_TABLE, "close_month=*")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    closed_entries = store.read(
        _TABLE,
        schema,
        [partition for partition in partitions if partition < start_partition],
    )
    entries = build_closing_entries(
        compute_booked_changes(payments),
        closed_entries,
        first_open_month,
        settings.price,
    )
    store.rebuild_partitions(
        _TABLE,
        entries,
        [
            start_partition,
            *(partition for partition in partitions if partition > start_partition),
        ],
    )
    store.mark(_RUNS_TABLE, str(settings.as_of))
    return store.read(_TABLE, schema).select(*_COLUMNS)
