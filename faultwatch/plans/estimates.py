"""Sketch and ML model queries. These have no SQL equivalent, so tests check error bounds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faultwatch.models import forecast, openings, risk_profiles
from faultwatch.operators import sketches
from faultwatch.operators.occurrences import normalize_keys
from faultwatch.plans.inputs import (
    FORECAST_START,
    LIFETIME_COLUMNS,
    TRAINING_END,
    read_clean_occurrences,
)
from faultwatch.sources.tables import read_table

_AT_OPENING = ("asset_group", "regional", "scope", "impact", "note", "opened_at")


def approx_service_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate service-time percentiles per regional and scope over the full history."""
    occurrences = read_clean_occurrences(
        spark, data_dir, "regional", "scope", *LIFETIME_COLUMNS
    )
    return sketches.approx_service_percentiles(occurrences)


def approx_affected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of affected groups per regional, by day and trailing week."""
    raw_df = read_table(
        spark, data_dir, "occurrences", "regional", "asset_group", "opened_at"
    )
    return sketches.approx_affected_groups(normalize_keys(raw_df))


def approx_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that each account for approximately 1% or more of all occurrences."""
    return sketches.approx_frequent_groups(
        read_clean_occurrences(spark, data_dir, "asset_group")
    )


def sla_breach_model(
    spark: SparkSession, data_dir: str, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Train on data up to `as_of` and score SLA breach risk for occurrences opened later."""
    return openings.predict_breach_risks(
        read_clean_occurrences(spark, data_dir, *_AT_OPENING, "closed_at"), as_of
    )


def restoration_time_model(
    spark: SparkSession, data_dir: str, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Train on data up to `as_of` and predict restoration time for occurrences opened later."""
    return openings.predict_restoration_times(
        read_clean_occurrences(spark, data_dir, *_AT_OPENING, "closed_at"), as_of
    )


def impact_imputation(
    spark: SparkSession, data_dir: str, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Train on data up to `as_of` and impute missing impact values (customers interrupted)."""
    return openings.impute_impact(
        read_clean_occurrences(spark, data_dir, *_AT_OPENING), as_of
    )


def occurrence_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_START
) -> DataFrame:
    """Forecast hourly counts of new occurrences per regional for the week after `as_of`."""
    occurrences = read_clean_occurrences(spark, data_dir, "regional", "opened_at")
    return forecast.forecast_occurrences(occurrences, as_of)


def group_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups into five risk profiles by frequency, impact and service time."""
    occurrences = read_clean_occurrences(
        spark, data_dir, "asset_group", "impact", *LIFETIME_COLUMNS
    )
    return risk_profiles.group_risk_clusters(occurrences)
