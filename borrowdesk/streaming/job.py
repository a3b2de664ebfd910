"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from borrowdesk.functions.numeric import ColumnOrName
from borrowdesk.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``. Reuse the same path to resume.

    Batch ``n`` reads its tables as of version ``n - 1`` and writes version ``n``. A batch that Spark replays
    after a restart therefore rewrites the same version, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. If they aggregate, ``absorb`` receives only the updated groups."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.absorb)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        table_schema: StructType,
        keys: Sequence[str],
        day: ColumnOrName | None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", table_schema, keys, day)
