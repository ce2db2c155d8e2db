"""Retention by sign-up cohort and payment month.

A cohort is the month of a sign-up row, so a user who signed up twice can belong to two cohorts. A
user is active in a month if they have a payments row of any kind, including trials.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_format,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.payments import payment_day
from reeltally.plans.windows import unpartitioned_window

_MONTH_COLUMN_FORMAT = "yyyy-MM'_ret'"


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Count sign-up rows per month, including duplicates and rows with a null user id."""
    return (
        users.filter("created_at IS NOT NULL")
        .groupBy(month_of("created_at").alias("cohort"))
        .agg(count("*").alias("cohort_size"))
    )


def user_cohorts(users: DataFrame) -> DataFrame:
    """Return each user's set of `cohorts`, which is empty if all their sign-up dates are null."""
    return users.groupBy("user_id").agg(
        collect_set(month_of("created_at")).alias("cohorts")
    )


def payer_calendars(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per user present in both tables, with the sets `cohorts` and `payment_days`.

    This is the only step of the cohort model that scales with data volume. Both sets are bounded by
    the date range and aggregated before the shuffle, regardless of the number of rows per user.
    """
    payment_days = payments.groupBy("user_id").agg(
        collect_set(payment_day()).alias("payment_days")
    )
    return payment_days.join(user_cohorts(users), "user_id")


def active_cells(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Count `active_users` per cohort and payment month, omitting empty cells."""
    return active_cells_from_calendars(payer_calendars(users, payments))


def active_cells_from_calendars(calendars: DataFrame) -> DataFrame:
    """Compute `active_cells` from rows with the `payer_calendars` schema."""
    months = array_distinct(transform("payment_days", month_of))
    return (
        calendars.select(explode("cohorts").alias("cohort"), "payment_days")
        .select("cohort", explode(months).alias("payment_month"))
        .groupBy("cohort", "payment_month")
        .agg(count("*").alias("active_users"))
    )


def with_cohort_sizes(cells: DataFrame, users: DataFrame) -> DataFrame:
    """Add `cohort_size` to active cells. A cohort with no cells gets one row with a null month."""
    # Both sides are bounded by the date range. Joining in one partition avoids another shuffle.
    return cohort_sizes(users).coalesce(1).join(broadcast(cells), "cohort", "left")


def retention_cells(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return active cells with their cohort sizes, the only input to retention and lifetime."""
    return with_cohort_sizes(active_cells(users, payments), users)


def active_users(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Count distinct active users for every cohort with payments and every payment month."""
    dense_cells = _fill_missing_months(retention_cells(users, payments))
    return dense_cells.filter("active_users IS NOT NULL").select(
        "cohort", "payment_month", "active_users"
    )


def retention(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the retention rate per cohort and payment month; null for cohorts without payments."""
    retention_rate = (col("active_users") / col("cohort_size")).alias("retention")
    return _fill_missing_months(retention_cells(users, payments)).select(
        "cohort", "payment_month", retention_rate
    )


def retention_matrix(cells: DataFrame) -> DataFrame:
    """Pivot `retention_cells` to one row per cohort and one column per month, e.g. `2024-03_ret`.

    Collecting the column names scans `cells`, so pass a materialized table.
    """
    labelled = cells.withColumn(
        "label", date_format("payment_month", _MONTH_COLUMN_FORMAT)
    )
    labels = labelled.agg(sort_array(collect_set("label"))).first()[0]
    entry = struct("label", col("active_users") / col("cohort_size"))
    rate_by_label = map_from_entries(collect_list(when(isnotnull("label"), entry)))
    columns = [
        f"if(size(shares) > 0, coalesce(shares['{label}'], 0), NULL) AS `{label}`"
        for label in labels
    ]
    return (
        labelled.groupBy("cohort")
        .agg(rate_by_label.alias("shares"))
        .selectExpr("cohort", *columns)
    )


def matrix_as_lists(matrix: DataFrame) -> DataFrame:
    """Convert the wide table to a fixed schema, with month column names and values as arrays."""
    labels = [name for name in matrix.columns if name != "cohort"]
    return matrix.select(
        "cohort",
        lit(labels).cast("array<string>").alias("month_columns"),
        array(*labels).cast("array<double>").alias("retentions"),
    )


def _fill_missing_months(cells: DataFrame) -> DataFrame:
    """Return a row for each cohort and every payment month observed in any cohort."""
    entry = when(isnotnull("payment_month"), struct("payment_month", "active_users"))
    cohorts = (
        cells.withColumn(
            "months", collect_set("payment_month").over(unpartitioned_window())
        )
        .groupBy("cohort", "cohort_size", "months")
        .agg(map_from_entries(collect_list(entry)).alias("active"))
    )
    active_count = coalesce(try_element_at("active", "payment_month"), lit(0))
    return cohorts.withColumn("payment_month", explode("months")).withColumn(
        "active_users", when(size("active") > 0, active_count)
    )
