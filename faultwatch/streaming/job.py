"""Base class and input reader for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one ``path``.

    On restart, Spark replays the unfinished batch with the same batch ID. To stay idempotent,
    `apply` reads its tables as they were before that ID and writes under that ID, so a retry
    neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if set, else stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream.

    Options such as ``maxBytesPerTrigger`` limit the batch size.
    """
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)
