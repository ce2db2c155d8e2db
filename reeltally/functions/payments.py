"""Column expressions and aggregates for the payments table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, expr, to_date, when


def is_trial() -> Column:
    """Return whether the row is a trial start."""
    return expr("is_trial = 1")


def is_charge() -> Column:
    """Return whether the row is a charge. A null or invalid flag is neither trial nor charge."""
    return expr("is_trial = 0")


def payment_day() -> Column:
    """Return the calendar date of the payment, aliased as `day`."""
    return to_date("payment_date").alias("day")


def trial_count() -> Column:
    """Count trials with a non-null payment id, including duplicates."""
    return count(when(is_trial(), col("user_payment_id"))).alias("trial_count")


def payment_count() -> Column:
    """Count charges with a non-null payment id, including duplicates."""
    return count(when(is_charge(), col("user_payment_id"))).alias("payment_count")


def cash_in(price: int) -> Column:
    """Compute gross revenue from the charges counted in `payment_count`."""
    return (col("payment_count") * price).alias("cash_in")
