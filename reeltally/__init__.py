"""Daily KPIs, cohort economics and viewing analytics for a subscription video service."""

from reeltally.errors import InputError, SchemaError
from reeltally.settings import Settings
from reeltally.sinks.store import Store
from reeltally.sources.database import DatabaseSource
from reeltally.sources.files import FileSource
from reeltally.sources.tables import FrameSource, Tables

__all__ = [
    "DatabaseSource",
    "FileSource",
    "FrameSource",
    "InputError",
    "SchemaError",
    "Settings",
    "Store",
    "Tables",
]
