"""Data quality checks for source rows that the KPIs would silently drop, duplicate or distort.

There are four rules. `missing` flags null or NaN in any column; a missing value fails no other
rule. `repeated` flags every row with a duplicate unique key, `unknown` flags a foreign key with no
match in the referenced table, and `range` flags a value outside its valid range.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.skew import join_lookup
from reeltally.sinks.store import Store
from reeltally.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, schema_ddl
from reeltally.sources.tables import Tables

_UNIQUE_KEYS = (
    ("users", "user_id"),
    ("payments", "user_payment_id"),
    ("commissions", "partner_id"),
    ("titles", "title_id"),
)
_FOREIGN_KEYS = {
    ("payments", "user_id"): "users",
    ("payments", "partner_id"): "commissions",
    ("activity", "user_id"): "users",
    ("activity", "title_id"): "titles",
}
_OUT_OF_RANGE = {
    ("payments", "is_trial"): "is_trial NOT IN (0, 1)",
    ("commissions", "commission"): "commission < 0 OR commission = double('inf')",
    ("activity", "play_end"): "play_end < play_start",
    ("titles", "duration"): "duration <= 0 OR duration = double('inf')",
}


class Check(NamedTuple):
    """A validation rule applied to a single column."""

    table: str
    column: str
    rule: str

    @property
    def label(self) -> str:
        """The name of this check in a quarantined row's `failed_checks` array."""
        return f"{self.column}_{self.rule}"

    @property
    def needs_other_rows(self) -> bool:
        return self.rule in ("repeated", "unknown")


CHECKS = (
    *(
        Check(table, column, "missing")
        for table in SCHEMAS
        for column in SCHEMAS[table]
    ),
    *(Check(table, column, "repeated") for table, column in _UNIQUE_KEYS),
    *(Check(table, column, "unknown") for table, column in _FOREIGN_KEYS),
    *(Check(table, column, "range") for table, column in _OUT_OF_RANGE),
)


def validate_sources(tables: Tables, store: Store) -> DataFrame:
    """Copy failing rows to `quarantine/<table>` and return the row counts for each check.

    Duplicate and unmatched ids are computed first, from the id columns alone, and written to
    `offending_ids`. If there are few enough, they are broadcast to avoid shuffling full rows.
    """
    tables = tables.needing(*OPTIONAL_COLUMNS)
    inputs = {
        table: tables.as_stored(table).select(*SCHEMAS[table]) for table in SCHEMAS
    }
    invalid_id_dfs = [
        _find_invalid_ids(inputs, check) for check in CHECKS if check.needs_other_rows
    ]
    store.replace(
        "offending_ids", reduce(DataFrame.unionByName, invalid_id_dfs), ["check"]
    )
    run_concurrently(
        store.spark,
        *(partial(_quarantine_failed_rows, store, *item) for item in inputs.items()),
    )
    return reduce(
        DataFrame.unionByName,
        (_count_failures(store, *item) for item in inputs.items()),
    )


def read_quarantined_rows(store: Store, table: str) -> DataFrame:
    """Read a table's quarantined rows, with their original values and a `failed_checks` array."""
    return store.read(
        f"quarantine/{table}", f"{schema_ddl(table)}, failed_checks array<string>"
    )


def _find_invalid_ids(inputs: dict[str, DataFrame], check: Check) -> DataFrame:
    ids_df = inputs[check.table].select(check.column).dropna()
    if check.rule == "repeated":
        invalid_ids_df = ids_df.groupBy(check.column).count().filter("count > 1")
    else:
        reference_df = (
            inputs[_FOREIGN_KEYS[check.table, check.column]]
            .select(check.column)
            .distinct()
        )
        invalid_ids_df = ids_df.distinct().join(reference_df, check.column, "left_anti")
    return invalid_ids_df.selectExpr(
        f"{check.column} AS id", f"'{check.table}.{check.label}' AS check"
    )


def _quarantine_failed_rows(store: Store, table: str, rows: DataFrame) -> None:
    checks = _get_table_checks(table)
    for check in checks:
        if check.needs_other_rows:
            invalid_ids_df = store.read(
                f"offending_ids/check={table}.{check.label}", "id bigint"
            )
            flags_df = invalid_ids_df.selectExpr(
                f"id AS {check.column}", f"TRUE AS {check.label}"
            )
            rows = join_lookup(rows, flags_df, check.column)
    label_exprs = ", ".join(
        f"if({_build_failure_condition(check)}, '{check.label}', NULL)"
        for check in checks
    )
    failed_df = rows.filter(
        " OR ".join(map(_build_failure_condition, checks))
    ).selectExpr(
        *SCHEMAS[table], f"array_compact(array({label_exprs})) AS failed_checks"
    )
    store.replace(f"quarantine/{table}", failed_df)


def _build_failure_condition(check: Check) -> str:
    """Build the SQL predicate that matches rows failing the check."""
    if check.needs_other_rows:
        return check.label
    if check.rule == "range":
        return _OUT_OF_RANGE[check.table, check.column]
    if SCHEMAS[check.table][check.column] == "double":
        return f"{check.column} IS NULL OR isnan({check.column})"
    return f"{check.column} IS NULL"


def _count_failures(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Count source rows (null `failed_checks`) and failures per check in a single aggregation."""
    count_exprs = ", ".join(
        f"('{check.column}' AS column_name, '{check.rule}' AS rule,"
        f" count_if(failed_checks IS NULL) AS checked_rows,"
        f" count_if(array_contains(failed_checks, '{check.label}')) AS failed_rows)"
        for check in _get_table_checks(table)
    )
    return (
        read_quarantined_rows(store, table)
        .select("failed_checks")
        .unionByName(rows.select(), allowMissingColumns=True)
        .agg(expr(f"array({count_exprs}) AS checks"))
        .select(lit(table).alias("table_name"), inline("checks"))
    )


def _get_table_checks(table: str) -> list[Check]:
    return [check for check in CHECKS if check.table == table]
