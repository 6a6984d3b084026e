"""Replay historical data through a streaming job to backfill its state or validate it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull

from faultwatch import schemas
from faultwatch.streaming.job import StreamJob, read_parquet_stream

NUM_BATCHES = 3


class Feed(NamedTuple):
    """A stored table and the timestamp or integer column that records when each row arrived."""

    rows: DataFrame
    arrival: str

    def instalments(self, num_batches: int = NUM_BATCHES) -> list[DataFrame]:
        """Split all rows into batches covering equal-width ranges of the arrival column."""
        arrival = col(self.arrival)
        is_timestamp = self.rows.schema[self.arrival].dataType == schemas.TIMESTAMP
        numeric_arrival = unix_micros(arrival) if is_timestamp else arrival
        low, high = self.rows.agg(
            zeroifnull(F.min(numeric_arrival)), zeroifnull(F.max(numeric_arrival))
        ).first()

        def lower_bound(index: int) -> Column:
            value = lit(low + (high + 1 - low) * index // num_batches)
            return timestamp_micros(value) if is_timestamp else value

        predicates = [
            (arrival >= lower_bound(i)) & (arrival < lower_bound(i + 1))
            for i in range(num_batches - 1)
        ]
        last_predicate = (arrival >= lower_bound(num_batches - 1)) | arrival.isNull()
        return [
            self.rows.where(predicate) for predicate in (*predicates, last_predicate)
        ]


def replay(job: StreamJob, *feeds: Feed, num_batches: int = NUM_BATCHES) -> DataFrame:
    """Run a new job with one stream per feed and return its result once all rows are processed.

    After each batch is written, the query starts, processes the available data and stops, as it
    would when run periodically by a scheduler.
    """
    input_dirs = [f"{job.path}/arrivals/{index}" for index in range(len(feeds))]
    for feed_batches in zip(*(feed.instalments(num_batches) for feed in feeds)):
        streams = []
        for batch, input_dir in zip(feed_batches, input_dirs):
            batch.write.mode("append").parquet(input_dir)
            streams.append(read_parquet_stream(job.spark, input_dir, batch.schema))
        job.start(*streams).awaitTermination()
    return job.read()
