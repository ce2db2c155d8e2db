"""Incremental summaries that the daily report reads instead of the full payment history.

Payments and sign-ups may arrive in any order. Both are stored as per-user facts, even if still
unmatched. When a user has a new fact, their previous contribution to the totals is retracted and
the updated one is added, so a late or second sign-up accounts for all of their earlier payments.

The two fact types are stored separately and bucketed by user. Each run reads only new payment
files and new or modified users files, and scans only the buckets of the affected users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from reeltally.functions.dates import month_of
from reeltally.functions.numbers import percent
from reeltally.functions.payments import payment_day
from reeltally.operators.report.headline import PayerSummaries
from reeltally.plans.skew import prefilter_by_keys
from reeltally.sinks.batches import Journal, add_to_totals, find_new_rows, user_bucket
from reeltally.sinks.store import Store
from reeltally.sources.schemas import conform_to_schema
from reeltally.sources.tables import Tables
from reeltally.streaming.job import StreamJob

_SUMMARY_RUNS = "payer_summary_runs"


class PayerDays(StreamJob):
    """Stages each micro-batch's distinct (user, day) pairs for the next report run."""

    follows = "payments"
    table = "payer_days"
    schema = "user_id bigint, day date"

    @property
    def journal(self) -> Journal:
        return Journal(self.store, self.table, self.schema, fold=DataFrame.distinct)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", payment_day()).dropna()

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.journal.record(batch_id, rows.distinct())

    def result(self) -> DataFrame:
        return self.journal.read().distinct()


def refresh_payer_summaries(tables: Tables, store: Store) -> PayerSummaries:
    """Ingest new payment files and sign-ups, and return the updated summaries.

    The result matches a full recomputation as long as both tables are append-only.
    """
    job = PayerDays(tables, store)
    job.start().awaitTermination()
    run_markers = store.marks(_SUMMARY_RUNS)
    run_number = len(run_markers)
    start_batch_id = int(run_markers[-1].partition("_")[2]) if run_markers else 0
    end_batch_id = job.journal.length()

    payments_df = job.journal.read(since=start_batch_id, before=end_batch_id)
    users_df = _read_unprocessed_users(tables, store, run_number)
    sign_ups_df = users_df.select("user_id", month_of("created_at").alias("day"))
    deltas_df = _build_payer_deltas(
        store, run_number, payments_df, sign_ups_df.filter("user_id IS NOT NULL")
    )

    payment_months = array_distinct(transform("days", month_of))
    cohort_deltas_df = deltas_df.withColumn("cohort", explode("cohorts")).select(
        "cohort",
        explode(payment_months).alias("payment_month"),
        col("sign").alias("active_users"),
    )
    daily_deltas_df = deltas_df.withColumn("day", explode("days")).selectExpr(
        "day", "sign AS payers", "if(day = array_min(days), sign, 0) AS new_payers"
    )
    cohort_totals_df = add_to_totals(
        store, "payer_cells", run_number, cohort_deltas_df, ["cohort", "payment_month"]
    )
    daily_totals_df = add_to_totals(
        store, "payer_shares", run_number, daily_deltas_df, ["day"]
    )
    store.mark(_SUMMARY_RUNS, f"{run_number:09}_{end_batch_id}")
    shares_df = daily_totals_df.withColumn(
        "new_payer_share", percent("new_payers", "payers")
    )
    return PayerSummaries(cohort_totals_df, shares_df)


def _read_unprocessed_users(tables: Tables, store: Store, number: int) -> DataFrame:
    """Read the users files that no earlier run has seen with the same size and modification time.

    Spark's file stream source tracks files by name only, so it would miss an overwritten export.
    """
    file_journal = Journal(
        store, "payer_user_files", "path string, bytes bigint, modified timestamp"
    )
    files_df = tables.source.files(tables.spark, "users")
    file_journal.record(
        number, find_new_rows(files_df, file_journal.read(before=number))
    )
    paths = [row.path for row in file_journal.entry(number).collect()]
    return conform_to_schema(
        tables.source.read_files(tables.spark, "users", paths), "users"
    )


def _build_payer_deltas(
    store: Store, number: int, payments_df: DataFrame, sign_ups_df: DataFrame
) -> DataFrame:
    """Record new facts and return the `cohorts` and `days` of each known user they affect.

    A user's previous state has `sign` -1 and their updated state has `sign` +1.
    """

    def union_facts(
        payment_facts_df: DataFrame, sign_up_facts_df: DataFrame
    ) -> DataFrame:
        return payment_facts_df.withColumn("is_payment", lit(True)).unionByName(
            sign_up_facts_df.withColumn("is_payment", lit(False))
        )

    schema = "user_id bigint, day date, bucket int"
    bucket = user_bucket(store)
    payment_journal = Journal(store, "payer_settled_days", schema, "bucket")
    sign_up_journal = Journal(store, "payer_sign_ups", schema, "bucket")
    buckets = {
        *payment_journal.record_unseen(number, payments_df.select("*", bucket)),
        *sign_up_journal.record_unseen(number, sign_ups_df.select("*", bucket)),
    }
    new_df = union_facts(payment_journal.entry(number), sign_up_journal.entry(number))
    history_df = union_facts(
        payment_journal.read(buckets, before=number),
        sign_up_journal.read(buckets, before=number),
    )
    history_df = prefilter_by_keys(history_df, new_df.select("user_id"))

    def aggregate_user_state(sign: int, condition: Column) -> Column:
        is_payment = col("is_payment")
        return struct(
            lit(sign).alias("sign"),
            bool_or(condition & ~is_payment).alias("known"),
            collect_set(when(condition & ~is_payment, col("day"))).alias("cohorts"),
            collect_set(when(condition & is_payment, col("day"))).alias("days"),
        )

    user_states = array(
        aggregate_user_state(-1, ~col("is_new")), aggregate_user_state(1, lit(True))
    )
    return (
        new_df.withColumn("is_new", lit(True))
        .unionByName(history_df.withColumn("is_new", lit(False)))
        .groupBy("user_id")
        .agg(bool_or("is_new").alias("changed"), user_states.alias("standings"))
        .filter("changed")
        .select(inline("standings"))
        .filter("known")
    )
