"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reeltally.errors import InputError
from reeltally.settings import Settings
from reeltally.sinks.store import Store
from reeltally.sources.files import FileSource
from reeltally.sources.schemas import conform_to_schema
from reeltally.sources.tables import Tables


class StreamJob(ABC):
    """Streams one input table and incrementally updates one output table in a store.

    The checkpoint is also kept in the store, so a job restarted on the same store resumes where
    it stopped. Spark then replays the unfinished micro-batch, which is safe because `apply` is
    idempotent.

    Attributes:
        follows: The input table to read as a stream. All other inputs are treated as static.
        table: The name of the output table.
        schema: The output schema, excluding columns used only for partitioning.
    """

    follows: ClassVar[str]
    table: ClassVar[str]
    schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, tables: Tables, store: Store, settings: Settings | None = None
    ) -> None:
        self.tables = tables
        self.store = store
        self.settings = settings or Settings()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the store. Must be idempotent."""

    def start(
        self, stream_df: DataFrame | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the job.

        Args:
            stream_df: Any stream with the input table's columns. Defaults to the table's files.
            every: The trigger interval, such as '10 minutes'. If omitted, the job processes all
                available data and stops.
        """
        return self.follow(
            self.prepare(self.open_stream(self.follows, stream_df)), every
        )

    def open_stream(self, table: str, stream_df: DataFrame | None) -> DataFrame:
        """Conform a stream to the table's declared schema, reading the table's files by default."""
        if stream_df is None:
            if not isinstance(self.tables.source, FileSource):
                raise InputError(
                    "only table files can be followed; pass any other stream in"
                )
            stream_df = self.tables.source.read_stream(self.tables.spark, table)
        return conform_to_schema(stream_df, table)

    def follow(self, prepared_df: DataFrame, every: str | None) -> StreamingQuery:
        """Start a streaming query that passes each prepared micro-batch to `apply`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            prepared_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.path(f"_checkpoints/{self.table}"))
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, then return the output table."""
        self.start().awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        schema = StructType.fromDDL(self.schema)
        return self.store.read(self.table, schema).select(*schema.names)
