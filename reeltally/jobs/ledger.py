"""Ledger table holding the latest version of each payment."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from reeltally.jobs.arrivals import Batch, apply_new_batches
from reeltally.operators.billing.facts import latest_versions
from reeltally.plans.concurrency import run_concurrently
from reeltally.sinks.batches import Journal
from reeltally.sinks.store import Store
from reeltally.sources.schemas import SCHEMAS, schema_ddl

_TABLE = "ledger"


def merge_payments(
    payments: DataFrame, store: Store, cutoffs: Iterable[datetime]
) -> None:
    """Upsert the rows that arrived since the last run into the ledger.

    Each batch writes a delta with the latest version of each id it contains. The journal
    periodically compacts deltas into a base, discarding older versions. Rows without a payment id
    are written to `ledger_quarantine`.
    """

    def merge_batch(batch: Batch) -> None:
        batch_df = batch.of(payments).select(*SCHEMAS["payments"])
        missing_id_df = batch_df.filter("user_payment_id IS NULL")
        run_concurrently(
            store.spark,
            lambda: _get_ledger_journal(store).record(
                batch.number, latest_versions(batch_df)
            ),
            lambda: store.replace(
                f"{_TABLE}_quarantine/batch={batch.number}", missing_id_df
            ),
        )

    apply_new_batches(store, _TABLE, cutoffs, [payments], merge_batch)


def read_ledger(store: Store) -> DataFrame:
    """Merge bases and deltas on read, returning one row per payment id in the payments schema."""
    return latest_versions(_get_ledger_journal(store).read()).select(
        *SCHEMAS["payments"]
    )


def _get_ledger_journal(store: Store) -> Journal:
    return Journal(store, _TABLE, schema_ddl("payments"), fold=latest_versions)
