"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import queries as jobs
from reeltally.models import queries as models
from reeltally.operators.billing import queries as billing
from reeltally.operators.cohorts import queries as cohorts
from reeltally.operators.monitoring import queries as monitoring
from reeltally.operators.report import queries as report
from reeltally.operators.subscribers import queries as subscribers
from reeltally.operators.viewing import queries as viewing
from reeltally.settings import PINNED_SETTINGS, Settings
from reeltally.sources.tables import Location
from reeltally.streaming import queries as streaming

_MODULES = (
    report,
    cohorts,
    billing,
    subscribers,
    viewing,
    monitoring,
    models,
    jobs,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    name: str,
    spark: SparkSession,
    source: Location,
    settings: Settings = PINNED_SETTINGS,
) -> DataFrame:
    """Run a named query, passing `settings` if the query accepts that parameter."""
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, source, settings)
    return query(spark, source)
