"""Every query that has a SQL definition returns the same rows as that definition."""

from datetime import date, datetime

import pytest

from reeltally import Settings
from reeltally.definitions import has_sql_definition
from reeltally.registry import QUERIES, run_query
from tests.support import assert_matches_definition, assert_same_rows

SQL_DEFINED_QUERIES = sorted(filter(has_sql_definition, QUERIES))

# Queries that choose an execution strategy based on table size or key skew.
SIZE_ROUTED_QUERIES = [
    "cohort_payback",
    "engagement_cube",
    "kpi_report",
    "next_title_suggestions",
    "payment_facts",
    "playback_facts",
    "source_validation",
    "stream_daily_engagement",
    "stream_kpi_report",
    "stream_new_payer_share",
    "stream_trial_activation",
    "title_audience_overlap",
    "title_drop_off",
    "title_performance",
    "viewing_sessions",
]


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_query_matches_its_definition(spark, request, name, data):
    folder = request.getfixturevalue(data)
    assert_matches_definition(run_query(name, spark, folder), name, folder)


@pytest.mark.parametrize("name", SIZE_ROUTED_QUERIES)
def test_large_table_strategy_matches_definition(spark, messy, as_if_large, name):
    assert_matches_definition(run_query(name, spark, messy), name, messy)


@pytest.mark.parametrize("name", ["adjusted_title_completion", "kpi_change_drivers"])
def test_strategies_agree_for_queries_without_definition(spark, example, request, name):
    small_strategy_rows = run_query(name, spark, example).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(run_query(name, spark, example).collect(), small_strategy_rows)


@pytest.mark.parametrize(
    "name", ["daily_report_run", "daily_conversion", "subscriber_survival"]
)
@pytest.mark.parametrize("as_of", [date(2024, 3, 31), date(2024, 5, 1)])
def test_matches_definition_with_custom_settings_at_month_boundaries(
    spark, messy, name, as_of
):
    cutoff = datetime(2024, 1, 1)
    settings = Settings(as_of, price=450, cohorts=4, horizon=3, playback_cutoff=cutoff)
    assert_matches_definition(
        run_query(name, spark, messy, settings), name, messy, settings
    )
