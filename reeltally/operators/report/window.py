"""Recent fact data shared by the KPIs and charts of a report run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reeltally.operators.report.viewing_series import viewing_days
from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.pruning import paid_within
from reeltally.plans.workspace import materialize
from reeltally.settings import DateRange, Settings
from reeltally.sources.tables import Tables


@dataclass(frozen=True)
class RecentFacts:
    """The payment and playback data a report run needs, excluding per-payer history.

    Attributes:
        payments: Payments in the reporting window and the preceding month. The report only needs
            daily counts, so timestamps are truncated to dates and payment ids are 0 or null.
        viewing: The output of `viewing_days` for the reporting window.
    """

    payments: DataFrame
    viewing: DataFrame

    @classmethod
    def of(cls, tables: Tables, settings: Settings) -> RecentFacts:
        payments = paid_within(
            tables.payments, DateRange(settings.anchor(2), settings.window.last)
        )
        projected_payments = payments.selectExpr(
            "user_id",
            "date(payment_date) AS payment_date",
            "is_trial",
            "partner_id",
            "0 * user_payment_id AS user_payment_id",
        )
        return cls(
            projected_payments, viewing_days(tables.activity, tables.titles, settings)
        )

    def stored(self) -> RecentFacts:
        """Return a materialized copy, so all downstream queries share one scan of each input."""
        payments, viewing = run_concurrently(
            self.payments.sparkSession,
            lambda: materialize(self.payments, "recent-payments"),
            lambda: materialize(self.viewing, "viewing-days"),
        )
        return RecentFacts(payments, viewing)
