"""Gap-based sessionization of events, updated incrementally with each batch.

Spark's session windows need a watermark, which would drop a late event that merges two sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from faultwatch import schemas
from faultwatch.functions.instants import period_index, shift_timestamp, to_micros
from faultwatch.primitives.spans import sessionize_intervals
from faultwatch.session import checkpoint
from faultwatch.storage.merged import MergeTable, by_hash


class SessionTable:
    """Stores sessions of events at most ``gap`` apart per ``key``, with totals of ``sum_cols``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        gap: timedelta,
        sum_cols: Sequence[str] = (),
    ):
        schema = schemas.struct(
            **{key: schemas.STRING},
            started_at=schemas.TIMESTAMP,
            ended_at=schemas.TIMESTAMP,
            **dict.fromkeys(sum_cols, schemas.LONG),
        )
        self._table = MergeTable(
            spark, path, schema, [key, "started_at"], cell=by_hash(key)
        )
        self._key = key
        self._gap = gap
        self._amounts = sum_cols

    def add(self, events_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of events (key, ``instant`` and the columns to sum) into the sessions."""
        key = self._key
        session_aggs = [
            F.max("ended_at").alias("ended_at"),
            *(F.sum(c).alias(c) for c in self._amounts),
        ]
        flag_aggs = [
            bool_or("is_new").alias("is_new"),
            bool_or("is_stored").alias("is_stored"),
        ]
        # Events in the same gap-sized time bucket always share a session, so pre-aggregate them.
        # This limits a skewed key to one row per bucket.
        time_bucket = period_index("ended_at", to_micros(self._gap))
        new_df = checkpoint(
            events_df.withColumnRenamed("instant", "ended_at")
            .groupBy(key, time_bucket.alias("period"))
            .agg(
                F.min("ended_at").alias("started_at"),
                *session_aggs,
                lit(True).alias("is_new"),
            )
        )
        combined_df = self._within_reach(new_df, batch_id).unionByName(
            new_df, allowMissingColumns=True
        )
        intervals_df = combined_df.groupBy(key, "started_at").agg(
            *session_aggs, *flag_aggs
        )
        sessionized_df = sessionize_intervals(intervals_df, [key], self._gap)
        session_start = col("chain_start")
        sessions_df = sessionized_df.groupBy(
            key, session_start.alias("started_at")
        ).agg(*session_aggs, *flag_aggs)
        superseded_df = sessionized_df.where(
            col("is_stored") & (col("started_at") != session_start)
        )
        self._table.merge(sessions_df.where("is_new"), batch_id, removed=superseded_df)

    def read(self) -> DataFrame:
        """Read all sessions, each spanning ``started_at`` to ``ended_at``."""
        return self._table.read()

    def _within_reach(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        stored_df = self._table.read(only=new_df.select(self._key), before=batch_id)
        earliest_start = new_df.agg(F.min("started_at")).scalar()
        candidates_df = stored_df.where(
            shift_timestamp("ended_at", self._gap) >= earliest_start
        )
        return candidates_df.withColumn("is_stored", lit(True))
