"""Lazy access to the five input tables of a source."""

from __future__ import annotations

import os
from collections.abc import Collection
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.files import FileSource
from reeltally.sources.schemas import conform_to_schema, nan_to_null


class Source(Protocol):
    """Interface for reading raw input tables."""

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


# A source, or the path to a directory of Parquet tables.
Location = Source | str | os.PathLike


class FrameSource:
    """A source backed by existing DataFrames, such as catalog tables, keyed by table name."""

    def __init__(self, **frames: DataFrame) -> None:
        self._frames = frames

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self._frames[table]


def as_source(location: Location) -> Source:
    """Wrap a path in a `FileSource`, or return an existing source unchanged."""
    if isinstance(location, str | os.PathLike):
        return FileSource(os.fspath(location))
    return location


class Tables:
    """Input tables for operators: validated, cast to their declared types, with NaN set to null.

    Tables are loaded lazily, so a table that a job never accesses does not need to exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Location,
        required_columns: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.source = as_source(source)
        self._needed = required_columns

    def needing(self, *columns: str) -> Tables:
        """Return a copy that requires these optional columns. Reads fail if one is missing."""
        return Tables(self.spark, self.source, {*self._needed, *columns})

    def as_stored(self, table: str) -> DataFrame:
        """Read a table conformed to its schema, without replacing NaN values."""
        return conform_to_schema(
            self.source.read(self.spark, table), table, self._needed
        )

    @cached_property
    def users(self) -> DataFrame:
        return self._open("users")

    @cached_property
    def payments(self) -> DataFrame:
        return self._open("payments")

    @cached_property
    def commissions(self) -> DataFrame:
        return self._open("commissions")

    @cached_property
    def activity(self) -> DataFrame:
        return self._open("activity")

    @cached_property
    def titles(self) -> DataFrame:
        return self._open("titles")

    def _open(self, table: str) -> DataFrame:
        return nan_to_null(self.as_stored(table), table)
