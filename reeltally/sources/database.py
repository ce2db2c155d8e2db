"""Input tables in a relational database, read over JDBC."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from itertools import accumulate, groupby, pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from reeltally.plans.workspace import materialize
from reeltally.sources.schemas import conform_to_schema

# Reads of the large, growing tables are partitioned by time range. Unlike user ID ranges, these
# stay balanced when the data is skewed toward a single account.
_SPLIT_COLUMNS = {
    "users": "created_at",
    "payments": "payment_date",
    "activity": "play_start",
}


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC source. Spark pushes column selections and date filters down to the database.

    Attributes:
        url: The JDBC URL. The vendor's driver JAR must be on Spark's classpath.
        user: The database user, if authentication is required.
        password: The password for `user`.
        names: Logical-to-physical table names, such as `{"payments": "billing.charges"}`.
        connections: Number of parallel connections for partitioned reads.
        options: Additional options for Spark's JDBC source.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the raw table, splitting large tables across `connections` tasks.

        Lookup tables are eagerly materialized to the shared directory. JDBC provides no size
        estimate, and without one Spark would never broadcast them.
        """
        db_table = self.names.get(table, table)
        raw_df = self._reader(spark).load(dbtable=db_table)
        if table not in _SPLIT_COLUMNS:
            return materialize(raw_df, table)
        if self.connections <= 1:
            return raw_df
        # Validate first so a missing split column raises a clear schema error, not a database error.
        conform_to_schema(raw_df, table)
        split_column = _SPLIT_COLUMNS[table]
        day_expr = f"CAST({split_column} AS DATE)"
        query = f"SELECT {day_expr} AS row_day, COUNT(*) AS row_count FROM {db_table} GROUP BY {day_expr}"
        daily_counts = sorted(self._reader(spark).load(query=query).dropna().collect())
        if not daily_counts:
            return raw_df
        predicates = _build_partition_predicates(
            split_column, daily_counts, self.connections
        )
        return self._reader(spark).jdbc(self.url, db_table, predicates=predicates)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        non_null_options = {
            option: value for option, value in options.items() if value is not None
        }
        return spark.read.format("jdbc").options(**non_null_options)


def compute_split_points(
    daily_counts: Sequence[tuple[date, int]], num_partitions: int
) -> list[datetime]:
    """Compute timestamp boundaries for equal-sized partitions from row counts sorted by day.

    Outlier dates do not skew the boundaries. Rows are assumed to be evenly distributed within a day.
    """
    cumulative_counts = list(
        accumulate(int(row_count) for _, row_count in daily_counts)
    )
    split_points = []
    for partition_index in range(1, num_partitions):
        target_count = cumulative_counts[-1] * partition_index / num_partitions
        day_index = bisect_left(cumulative_counts, target_count)
        day, row_count = daily_counts[day_index]
        day_fraction = 1 - (cumulative_counts[day_index] - target_count) / int(
            row_count
        )
        split_points.append(
            datetime.combine(day, time())
            + timedelta(seconds=int(day_fraction * 86_399))
        )
    return split_points


def _build_partition_predicates(
    column: str, daily_counts: Sequence[tuple[date, int]], num_partitions: int
) -> list[str]:
    """Build one predicate per connection, balancing the load even when only recent rows are read.

    Days are grouped into tiers from newest to oldest, with a new tier each time the cumulative row
    count doubles. Each connection gets an equal share of every tier, so for any start date, none
    reads more than twice the average number of rows.
    """
    remaining_counts = [
        *accumulate(int(row_count) for _, row_count in reversed(daily_counts))
    ][::-1]
    split_points = []
    for _, group in groupby(
        zip(daily_counts, remaining_counts), lambda pair: pair[1].bit_length()
    ):
        tier = [day_count for day_count, _ in group]
        split_points += [
            datetime.combine(tier[0][0], time()),
            *compute_split_points(tier, num_partitions),
        ]
    range_predicates = [
        f"({predicate})"
        for predicate in _build_range_predicates(column, split_points[1:])
    ]
    return [
        " OR ".join(range_predicates[i::num_partitions]) for i in range(num_partitions)
    ]


def _build_range_predicates(column: str, split_points: list[datetime]) -> list[str]:
    """Build non-overlapping range predicates that cover all rows, including any inserted later.

    Spark's built-in `partitionColumn` option does not support timestamps without a time zone.
    """
    return [
        f"{column} < '{split_points[0]}' OR {column} IS NULL",
        *(
            f"{column} >= '{start}' AND {column} < '{end}'"
            for start, end in pairwise(split_points)
        ),
        f"{column} >= '{split_points[-1]}'",
    ]
