"""Shared input readers and defaults for the built-in queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from faultwatch.operators.calendar import RunCalendar
from faultwatch.operators.criticality import critical_names
from faultwatch.operators.occurrences import (
    filter_active_occurrences,
    get_critical_occurrences,
    deduplicate_occurrences,
)
from faultwatch.sources.tables import read_table

# Default timestamps for the queries' `since` and `as_of` parameters.
PREVIOUS_RUN = datetime(2024, 1, 15, tzinfo=timezone.utc)
CURRENT_RUN = datetime(2024, 1, 16, tzinfo=timezone.utc)
ARCHIVE_CUTOFF = datetime(2024, 1, 17, tzinfo=timezone.utc)
TRAINING_END = datetime(2024, 1, 22, tzinfo=timezone.utc)
FORECAST_START = datetime(2024, 1, 25, tzinfo=timezone.utc)
HISTORY_END = datetime(2024, 2, 1, tzinfo=timezone.utc)

LIFETIME_COLUMNS = ("opened_at", "closed_at")


def read_critical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names of the critical asset groups."""
    return critical_names(read_table(spark, data_dir, "criticality"))


def read_clean_occurrences(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read normalized, deduplicated occurrences with their ID and `columns`."""
    return deduplicate_occurrences(_read_raw_occurrences(spark, data_dir, *columns))


def read_critical_occurrences(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read normalized, deduplicated critical occurrences with their ID, group and `columns`."""
    raw_df = _read_raw_occurrences(spark, data_dir, "asset_group", *columns)
    return get_critical_occurrences(raw_df, read_critical_groups(spark, data_dir))


def read_active_occurrences(
    spark: SparkSession, data_dir: str, as_of: datetime, *columns: str
) -> DataFrame:
    """Read critical occurrences open at `as_of`, including `regional` and the lifetime columns."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", *LIFETIME_COLUMNS, *columns
    )
    return filter_active_occurrences(critical_df, as_of)


def read_calendar(spark: SparkSession, data_dir: str) -> RunCalendar:
    """Read the calendar of monitoring runs."""
    return RunCalendar(read_table(spark, data_dir, "monitor_runs"))


def _read_raw_occurrences(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "occurrences", "occurrence_id", *columns)
