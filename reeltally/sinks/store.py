"""An output directory of Parquet tables."""

from __future__ import annotations

import copy
import os
import threading
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reeltally.errors import InputError
from reeltally.filesystem import FileSystem
from reeltally.plans.workspace import make_unique_path

_INTERNAL_TABLES = "tables"
_USER_BUCKETS = "user_buckets"

DEFAULT_USER_BUCKETS = 32


class Store:
    """Tables under one root directory, written with Spark's built-in overwrite modes.

    A `table` may include a partition path, as in `kpis/as_of=2024-11-10`, to address only that
    partition. The store tracks the tables it has created and rejects writes to any other existing
    directory, so a misconfigured target cannot overwrite unrelated data. Each table supports only
    one writer at a time.

    Args:
        user_buckets: Number of buckets for tables that are looked up by user. The count is
            persisted on first use, and a different value is rejected afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike,
        user_buckets: int | None = None,
    ) -> None:
        if user_buckets is not None and user_buckets < 1:
            raise InputError(
                f"a store needs at least one user bucket, got {user_buckets}"
            )
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._claiming = threading.Lock()
        self._wanted_buckets = user_buckets

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the session's shared directory, for runs with no output path."""
        return cls(spark, make_unique_path(spark, label))

    def within(self, folder: str) -> Store:
        """Return a separate store rooted at a subdirectory of this one."""
        substore = copy.copy(self)
        substore.root = self.path(folder)
        return substore

    @property
    def user_buckets(self) -> int:
        with self._claiming:
            if not self.marks(_USER_BUCKETS):
                self.mark(
                    _USER_BUCKETS, str(self._wanted_buckets or DEFAULT_USER_BUCKETS)
                )
            stored_count = int(self.marks(_USER_BUCKETS)[0])
        if self._wanted_buckets not in (None, stored_count):
            raise InputError(
                f"{self.root} has {stored_count} user buckets, not {self._wanted_buckets}"
            )
        return stored_count

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self._files.exists(self.path(table))

    def folders(self, table: str, pattern: str) -> list[str]:
        """List a table's partition directories that match a glob pattern, such as `month=*`."""
        return self._files.matches(self.path(table), pattern)

    def read(
        self,
        table: str,
        schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. Missing tables and partitions read as empty."""
        subpaths = (
            [table]
            if partitions is None
            else [f"{table}/{partition}" for partition in partitions]
        )
        paths = [self.path(subpath) for subpath in subpaths if self.exists(subpath)]
        reader = self.spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path(table)).parquet(*paths)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table with `df`."""
        writer = self._writer(table, df, partition_by)
        writer.save(self.path(table), format="parquet", partitionOverwriteMode="static")

    def replace_and_read(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df` and read it back."""
        self.replace(table, df)
        return self.read(table, df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        """Dynamically overwrite the partitions in `df`, replacing them once all are written."""
        writer = self._writer(table, df, partition_by)
        writer.save(
            self.path(table), format=file_format, partitionOverwriteMode="dynamic"
        )

    def rebuild_partitions(
        self, table: str, df: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Overwrite the given partitions, such as `month=2024-11-01`, with `df`.

        Dynamic partition overwrite skips partitions that receive no rows. These still hold stale
        files after the write, so they are truncated in a second step.
        """
        if not partitions:
            return
        partition_column = partitions[0].partition("=")[0]
        subpaths = [f"{table}/{partition}" for partition in partitions]
        old_files = {
            subpath: self._files.first_entry(self.path(subpath)) for subpath in subpaths
        }
        self.replace_partitions(table, df, [partition_column])
        for subpath, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self.replace(subpath, df.drop(partition_column).limit(0))

    def mark(self, namespace: str, name: str) -> None:
        """Create a marker file, for example to record that a batch has completed."""
        self._files.touch(self.path(f"_marks/{namespace}/{name}"))

    def marks(self, namespace: str) -> list[str]:
        """Return the sorted marker names in a namespace."""
        return self.folders(f"_marks/{namespace}", "*")

    def claim(self, table: str) -> None:
        """Register ownership of a table before writing. Reject an existing, unregistered path."""
        with self._claiming:
            if table in self.marks(_INTERNAL_TABLES):
                return
            if self.exists(table):
                raise InputError(f"{self.path(table)} was not written by this library")
            self.mark(_INTERNAL_TABLES, table)

    def _writer(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrameWriter:
        self.claim(table.partition("/")[0])
        if not partition_by:
            return df.write.mode("overwrite")
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.hint("rebalance", *partition_by)
        return rebalanced_df.write.mode("overwrite").partitionBy(*partition_by)
