"""Impact of duplicate and invalid rows on the headline KPIs.

The report uses raw inputs. Rerunning it on cleaned inputs shows which metrics are affected by
these rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from reeltally.functions.playbacks import playback_minutes
from reeltally.operators.billing.facts import latest_versions
from reeltally.operators.report.headline import kpi_history
from reeltally.plans.workspace import materialize
from reeltally.settings import Settings
from reeltally.sources.schemas import SCHEMAS
from reeltally.sources.tables import FrameSource, Tables

# Longer playbacks are assumed to come from a player left running.
_MAX_PLAYBACK_MINUTES = 6 * 60


def clean_tables(tables: Tables) -> Tables:
    """Deduplicate the inputs, drop negative commissions and null out implausible playback ends.

    Only the latest version of each payment is kept. An overlong playback still counts as a view,
    but its `play_end` is set to null. Everything else is unchanged; rows with a null id are valid.
    """
    payments = tables.payments.select(*SCHEMAS["payments"])
    null_id_payments = payments.filter("user_payment_id IS NULL").distinct()
    has_valid_duration = playback_minutes() <= _MAX_PLAYBACK_MINUTES
    playbacks = tables.activity.drop("device", "recorded_at", "recorded_day").distinct()
    cleaned_source = FrameSource(
        users=tables.users.distinct(),
        payments=materialize(
            latest_versions(payments).unionByName(null_id_payments), "latest-payments"
        ),
        commissions=tables.commissions.filter("commission >= 0").distinct(),
        activity=playbacks.withColumn(
            "play_end", when(has_valid_duration, col("play_end"))
        ),
        titles=tables.titles,
    )
    return Tables(tables.spark, cleaned_source)


def cleaning_impact(tables: Tables, settings: Settings) -> DataFrame:
    """Compare each KPI's current value and trend before and after `clean_tables`."""

    def compute_current_kpis(inputs: Tables, prefix: str) -> DataFrame:
        return kpi_history(inputs, settings).selectExpr(
            "metric", f"current_value AS {prefix}_value", f"trend AS {prefix}_trend"
        )

    distortion = try_divide(
        col("reported_value") - col("clean_value"), F.abs("clean_value")
    )
    return (
        compute_current_kpis(tables, "reported")
        .join(compute_current_kpis(clean_tables(tables), "clean"), "metric")
        .withColumn("distortion", distortion)
    )
