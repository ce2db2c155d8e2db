"""Reference SQL definitions of the named queries.

Each package has one DuckDB statement per query in its `sql` directory. The statements favor clarity
over scalability, and the tests validate the Spark implementations against them. A `$name`
placeholder expands to a setting or to the text of another statement.
"""

from dataclasses import asdict
from pathlib import Path
from string import Template

from reeltally.settings import PINNED_SETTINGS, Settings

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models do not."""
    return name in _SQL_FILES


def load_sql_definition(name: str, settings: Settings = PINNED_SETTINGS) -> str:
    """Render a query's SQL, which runs against views named after the five input tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    params = asdict(settings) | {
        "playback_cutoff": settings.playback_cutoff or "-infinity"
    }
    for dependency in set(template.get_identifiers()) - set(params):
        params[dependency] = load_sql_definition(dependency, settings)
    return template.substitute(params)
