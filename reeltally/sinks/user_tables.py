"""Tables bucketed by user to avoid shuffles in per-user joins, windows and aggregations.

Spark reads bucketing metadata only from the catalog. Opening one of these tables therefore
registers it in the session's current database as an external table over its store directory.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reeltally.errors import InputError
from reeltally.filesystem import FileSystem
from reeltally.sinks.store import Store


class UserTable:
    """A table partitioned by month, with one file per user bucket, sorted by `user_id`.

    Args:
        schema: The schema as a DDL string. The last column holds the first day of the month.
    """

    def __init__(self, store: Store, table: str, schema: str) -> None:
        self._store = store
        self._table = table
        self._schema = schema
        self._files = FileSystem(store.spark, store.root)
        self._columns = StructType.fromDDL(schema).names
        self._month = self._columns[-1]
        self._location = self._files.qualified(store.path(table))
        self._name = f"reeltally_{table}_{hashlib.sha256(self._location.encode()).hexdigest()[:16]}"

    def read(self) -> DataFrame:
        """Read the table's current contents, including writes from other sessions."""
        self._declare()
        return self._store.spark.table(self._name)

    def rebuild(self, df: DataFrame, start_date: date = date.min) -> None:
        """Overwrite all partitions from the month of `start_date` onward with `df`."""
        self._declare()
        first_partition = f"{self._month}={start_date.replace(day=1)}"
        old_files = {
            partition_dir.partition("=")[2]: self._files.first_entry(
                f"{self._location}/{partition_dir}"
            )
            for partition_dir in self._store.folders(self._table, f"{self._month}=*")
            if partition_dir >= first_partition
        }
        bucketed_df = df.select(*self._columns).repartition(
            self._store.user_buckets, "user_id"
        )
        bucketed_df.write.insertInto(self._name, overwrite=True)

        # Dynamic partition overwrite skips months that receive no rows, so clear their stale files.
        for month, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self._store.spark.sql(
                    f"INSERT OVERWRITE {self._name} PARTITION ({self._month} = DATE '{month}')"
                    " SELECT * FROM {nothing}",
                    nothing=bucketed_df.drop(self._month).limit(0),
                )

    def _declare(self) -> None:
        spark = self._store.spark
        self._store.claim(self._table)
        self._files.make_folder(self._location)
        escaped_location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({self._schema}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self._month})"
            f" CLUSTERED BY (user_id) SORTED BY (user_id) INTO {self._store.user_buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )
        spark.catalog.recoverPartitions(self._name)


class RefreshLog:
    """Tracks the refresh status of a group of user tables using marker files.

    A refresh writes a start marker with the first month to rewrite, then an end marker without one.
    """

    def __init__(self, store: Store, namespace: str, subject: str) -> None:
        self._store = store
        self._topic = namespace
        self._subject = subject

    @contextmanager
    def running(self, start_date: date) -> Iterator[date]:
        """Yield the first month to rewrite: that of `start_date`, or an earlier incomplete one."""
        marker_count = len(self._store.marks(self._topic))
        start_month = min(start_date, self._unfinished_since() or date.max).replace(
            day=1
        )
        self._store.mark(self._topic, f"{marker_count:09}_{start_month}")
        yield start_month
        self._store.mark(self._topic, f"{marker_count + 1:09}_")

    def require_finished(self) -> None:
        """Raise `InputError` if the tables were never written or the last refresh is incomplete."""
        if self._unfinished_since():
            raise InputError(
                f"the {self._subject} in {self._store.root} needs a finished refresh"
            )

    def _unfinished_since(self) -> date | None:
        markers = self._store.marks(self._topic)
        if not markers:
            return date.min
        month = markers[-1].partition("_")[2]
        return date.fromisoformat(month) if month else None
