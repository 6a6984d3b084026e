"""Sessionize time intervals that overlap or fall within a maximum gap of each other."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from faultwatch.functions.instants import shift_timestamp
from faultwatch.primitives.ordered import checkpoint_ordered, latest_value, previous_max

_UNBOUNDED_END = 2**63 - 1


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta = timedelta(0)
) -> DataFrame:
    """Add ``chain_start``, the start time of the session that each interval belongs to.

    Intervals run from ``started_at`` to ``ended_at`` (null if open-ended), and start times must be
    unique per key. An interval extends a session if it starts at most ``gap`` after an earlier
    interval ends.
    """
    end = coalesce(unix_micros("ended_at"), lit(_UNBOUNDED_END))
    prev_max_end = col("_reach")
    is_session_start = prev_max_end.isNull() | (
        unix_micros(shift_timestamp("started_at", -gap)) > prev_max_end
    )
    return (
        checkpoint_ordered(intervals, keys, ["started_at"])
        .scan(_reach=previous_max(end))
        .scan(chain_start=latest_value(when(is_session_start, col("started_at"))))
        .rows()
        .drop("_reach")
    )
