"""Batch and streaming reads of file-based input tables."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reeltally.errors import InputError
from reeltally.filesystem import FileSystem
from reeltally.sources.schemas import schema_ddl

# By default, Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileSource:
    """A directory with one file or subdirectory per table, named `<name>.<format>` or `<name>`.

    Attributes:
        folder: A path or URI on any file system that Spark can access.
        file_format: A self-describing file format, such as parquet or orc.
        names: Logical-to-physical table names, for tables stored under a different name.
        stream_options: Options for Spark's file stream source. By default, a backlog is processed
            in micro-batches of at most 64 GiB.
    """

    folder: str
    file_format: str = "parquet"
    names: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(
        default_factory=lambda: {"maxBytesPerTrigger": str(64 * 2**30)}
    )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the raw table using the schema stored in its files."""
        return spark.read.load(self._location(spark, table), format=self.file_format)

    def files(self, spark: SparkSession, table: str) -> DataFrame:
        """List the `path`, `bytes` and `modified` time of a table's files without opening them."""
        files_df = spark.read.load(
            self._location(spark, table), format="binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "path", "length AS bytes", "modificationTime AS modified"
        )

    def read_files(
        self, spark: SparkSession, table: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read a subset of a table's `files`, including its partition columns."""
        location = self._location(spark, table)
        table_df = self.read(spark, table)
        if not paths:
            return table_df.limit(0)
        if FileSystem(spark, location).is_file(location):
            return table_df
        escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
        return spark.read.load(
            escaped_paths, self.file_format, table_df.schema, basePath=location
        )

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read `table` as a stream that picks up files as they arrive.

        The schema is inferred from existing files, or is the declared schema if there are none.
        """
        location = self._location(spark, table)
        fs = FileSystem(spark, location)
        if fs.is_file(location) or fs.first_entry(location):
            schema = self.read(spark, table).schema
        else:
            schema = schema_ddl(table)
        options = {"maxFileAge": _MAX_FILE_AGE, **self.stream_options}
        reader = spark.readStream.schema(schema).options(**options)
        if fs.is_file(location):
            # File streams require a directory or glob pattern, so express a single file as a glob.
            parent, _, name = location.rpartition("/")
            location = f"{parent}/{{{name}}}"
        return reader.load(location, format=self.file_format)

    def _location(self, spark: SparkSession, table: str) -> str:
        base_path = f"{self.folder.rstrip('/')}/{self.names.get(table, table)}"
        fs = FileSystem(spark, self.folder)
        for location in (f"{base_path}.{self.file_format}", base_path):
            if fs.exists(location):
                return location
        raise InputError(
            f"the {table} table is neither at {base_path}.{self.file_format} nor at {base_path}"
        )
