"""Revenue attribution by title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reeltally.functions.dates import month_of
from reeltally.functions.payments import cash_in, is_charge, payment_count
from reeltally.functions.playbacks import has_positive_duration, playback_seconds


def title_revenue(payments: DataFrame, activity: DataFrame, price: int) -> DataFrame:
    """Attribute monthly revenue to titles in proportion to each subscriber's watch time.

    Charges with a null user id or no viewing that month are attributed to a null title, so monthly
    totals reconcile with cash in. Playbacks are pre-aggregated by user, month and title, which
    limits each window partition to one user's titles for one month.
    """
    monthly_charges = (
        payments.filter(is_charge())
        .dropna(subset=["user_payment_id", "payment_date"])
        .groupBy("user_id", month_of("payment_date").alias("month"))
        .agg(payment_count())
    )
    total_seconds = F.sum("seconds").over(Window.partitionBy("user_id", "month"))
    watch_shares = (
        activity.filter(has_positive_duration())
        .dropna(subset=["user_id", "title_id"])
        .groupBy("user_id", month_of("play_start").alias("month"), "title_id")
        .agg(F.sum(playback_seconds()).alias("seconds"))
        .withColumn("share", col("seconds") / total_seconds)
    )
    return (
        monthly_charges.join(watch_shares, ["user_id", "month"], "left")
        .groupBy("month", "title_id")
        .agg(F.sum(cash_in(price) * coalesce("share", lit(1.0))).alias("revenue"))
    )
