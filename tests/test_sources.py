"""Tests for schema checks, file and database sources, extracts and data validation."""

import math
from datetime import date
from decimal import Decimal

import pytest

from reeltally import (
    DatabaseSource,
    FileSource,
    FrameSource,
    SchemaError,
    Store,
    Tables,
)
from reeltally.jobs import extract, report, validation
from reeltally.jobs.queries import source_extract
from reeltally.operators.report import queries
from reeltally.registry import QUERIES
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.schemas import SCHEMAS
from tests.datasets import NAN, at, write_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    record_writes,
    run_sql,
)

# Derby is bundled with Spark and runs inside its JVM. These are dummy test credentials.
JDBC_URL = "jdbc:derby:memory:reeltally;create=true"
JDBC_CREDENTIALS = {"user": "reporter", "password": "made-up-password"}


@pytest.fixture(scope="module")
def database(spark, example) -> DatabaseSource:
    """Load the example data into Derby with boolean flags, decimal amounts and renamed tables."""
    tables = Tables(spark, example)
    source_dfs = {
        "users": tables.users,
        "payments": tables.payments.selectExpr(
            "* EXCEPT (is_trial)", "boolean(is_trial) AS is_trial"
        ),
        "commissions": tables.commissions.selectExpr(
            "* EXCEPT (commission)", "CAST(commission AS decimal(9, 2)) AS commission"
        ),
        "activity": tables.activity,
        "titles": tables.titles,
    }
    table_names = {table: f"app_{table}" for table in source_dfs}
    for table, df in source_dfs.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            JDBC_URL, table_names[table], properties=JDBC_CREDENTIALS
        )
    return DatabaseSource(
        JDBC_URL, names=table_names, connections=3, **JDBC_CREDENTIALS
    )


def test_database_source_matches_file_source(spark, example, database):
    assert_matches_definition(
        queries.kpi_report(spark, database), "kpi_report", example
    )
    assert_matches_definition(
        source_extract(spark, database), "source_extract", example
    )


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, example, database):
    activity = Tables(spark, database).activity

    assert "numPartitions=3" in get_physical_plan(activity)
    assert_same_rows(activity.collect(), run_sql(example, "SELECT * FROM activity"))
    assert "*GreaterThanOrEqual(PAYMENT_DATE" in get_physical_plan(
        queries.daily_trials(spark, database)
    )


def test_outlier_date_does_not_skew_jdbc_partitions(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-11-08' + make_dt_interval(0, 0, int(id) * 10)"
    users = spark.range(288).selectExpr(
        "id AS USER_ID", f"{timestamp_expr} AS CREATED_AT"
    )
    users = users.union(spark.sql("SELECT 0, TIMESTAMP_NTZ '1970-01-01'"))
    users.coalesce(1).write.jdbc(JDBC_URL, "users", properties=JDBC_CREDENTIALS)

    jdbc_df = Tables(
        spark, DatabaseSource(JDBC_URL, connections=4, **JDBC_CREDENTIALS)
    ).users
    partition_sizes = (
        jdbc_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )

    assert [row["count"] for row in partition_sizes] == pytest.approx([72] * 4, abs=1)


def test_recent_rows_are_balanced_across_jdbc_partitions(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-08-01' + make_dt_interval(0, int(id))"
    users = spark.range(100 * 24).selectExpr(
        "id AS USER_ID", f"{timestamp_expr} AS CREATED_AT"
    )
    users = users.union(
        spark.sql("VALUES (-1, TIMESTAMP_NTZ '2099-01-01'), (-2, NULL)")
    )
    users.coalesce(1).write.jdbc(JDBC_URL, "hourly_users", properties=JDBC_CREDENTIALS)
    source = DatabaseSource(
        JDBC_URL, names={"users": "hourly_users"}, connections=4, **JDBC_CREDENTIALS
    )

    jdbc_df = Tables(spark, source).users

    assert_same_rows(jdbc_df.collect(), users.collect())
    for since in ("2024-11-08", "2024-11-06", "2024-10-27", "2024-09-16"):
        recent_df = jdbc_df.filter(f"created_at >= '{since}'").selectExpr(
            "spark_partition_id() AS task"
        )
        row_counts = [
            row["count"] for row in recent_df.groupBy("task").count().collect()
        ]
        assert len(row_counts) == 4 and max(row_counts) <= 2 * sum(row_counts) / 4


def test_daily_report_reads_each_jdbc_table_once(
    spark, example, database, store, monkeypatch
):
    plans = record_writes(monkeypatch)

    report.run_daily_report(Tables(spark, database), store, PINNED_SETTINGS)

    assert [
        "".join(plans).count(f"JDBCRelation(app_{table})") for table in SCHEMAS
    ] == [1] * 5
    assert_matches_definition(
        report.read_report_metrics(store, PINNED_SETTINGS), "daily_report_run", example
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("source_extract", "recorded_at"),
        ("source_validation", "device"),
        ("late_row_impact", "recorded_at"),
        ("late_row_nowcast", "recorded_at"),
        ("payments_merge", "recorded_at"),
        ("report_rerun", "recorded_at"),
        ("engagement_cube", "genre"),
        ("kpi_change_drivers", "device"),
    ],
)
def test_job_raises_when_needed_optional_column_is_missing(
    spark, example, name, column
):
    source_dfs = {
        table: getattr(Tables(spark, example), table).drop(column) for table in SCHEMAS
    }

    with pytest.raises(SchemaError, match=f"{column} is missing"):
        QUERIES[name](spark, FrameSource(**source_dfs))


def test_playback_cutoff_is_disabled_by_default(spark, sample):
    viewers = queries.kpi_unique_viewers(spark, sample, Settings(date(2024, 10, 10)))

    assert viewers.first().previous_value == 123


def test_database_source_repr_omits_password(database):
    assert JDBC_CREDENTIALS["password"] not in repr(database)


def test_schema_error_lists_all_mismatches(spark):
    payments = spark.createDataFrame(
        [], "user_payment_id double, payment_date string, is_trial int, partner_id int"
    )

    with pytest.raises(SchemaError) as exc_info:
        Tables(spark, FrameSource(payments=payments)).as_stored("payments")

    assert str(exc_info.value).split("; ") == [
        "payments.user_payment_id is double, expected bigint",
        "payments.user_id is missing",
        "payments.payment_date is string, expected timestamp_ntz",
    ]


def test_casts_compatible_types_and_fills_optional_columns_with_null(spark):
    payments = spark.createDataFrame(
        [(Decimal(5 * 10**9), 1, date(2024, 1, 2), True, None, "ignored")],
        "USER_PAYMENT_ID decimal(18,0), user_id short, payment_date date, is_trial boolean,"
        " partner_id int, note string",
    )

    conformed_df = Tables(spark, FrameSource(payments=payments)).payments

    assert dict(conformed_df.dtypes) == SCHEMAS["payments"]
    assert conformed_df.collect() == [(5 * 10**9, 1, at("2024-01-02"), 1, None, None)]


def test_file_source_supports_custom_format_and_table_names(spark, example, tmp_path):
    Tables(spark, example).payments.write.orc(str(tmp_path / "charges"))
    source = FileSource(str(tmp_path), "orc", {"payments": "charges"})

    assert_matches_definition(
        queries.daily_trials(spark, source), "daily_trials", example
    )


def test_extracts_preserve_values_and_are_readable_as_source(
    spark, example, messy, store
):
    for source_dir in (example, messy):
        extract.extract_sources(
            Tables(spark, source_dir), store, PINNED_SETTINGS.playback_cutoff
        )

    for table, predicate in (
        ("payments", "TRUE"),
        ("activity", "play_start > '2024-09-16'"),
    ):
        expected = run_sql(messy, f"SELECT * FROM {table} WHERE {predicate}")
        assert_same_rows(extract.read_extract(store, table).collect(), expected)
    assert_matches_definition(
        queries.kpi_report(spark, store.root), "kpi_report", messy
    )
    assert "GreaterThanOrEqual(payment_day" in get_physical_plan(
        queries.daily_trials(spark, store.root)
    )


def test_extract_rejects_overwriting_its_source(spark, tmp_path):
    source_dir = write_tables(tmp_path)

    with pytest.raises(ValueError, match="is the source"):
        extract.extract_sources(
            Tables(spark, source_dir),
            Store(spark, source_dir.as_uri()),
            PINNED_SETTINGS.playback_cutoff,
        )

    assert not list_data_files(source_dir)


def test_quarantined_rows_list_failed_checks(spark, tmp_path, store):
    source_dir = write_tables(
        tmp_path / "source",
        titles=[(1, 60.0, "", ""), (2, NAN, "a", "b"), (2, -1.0, None, "b")],
        users=[(1, "2024-01-01")],
        activity=[(9, 1, "2024-01-02", "2024-01-01", "tv", "2024-01-02")] * 2,
    )

    validation.validate_sources(Tables(spark, source_dir), store)

    titles = (
        validation.read_quarantined_rows(store, "titles").orderBy("duration").collect()
    )
    assert [row.failed_checks for row in titles] == [
        ["title_name_missing", "title_id_repeated", "duration_range"],
        ["duration_missing", "title_id_repeated"],
    ]
    assert math.isnan(titles[1].duration)
    playbacks = validation.read_quarantined_rows(store, "activity").collect()
    assert [row.failed_checks for row in playbacks] == [
        ["user_id_unknown", "play_end_range"]
    ] * 2
    assert validation.read_quarantined_rows(store, "users").collect() == []
