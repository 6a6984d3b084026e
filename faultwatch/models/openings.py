"""Predict occurrence outcomes from the features available at opening time.

Each function trains on data before ``cutoff``, so later rows form a holdout set.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, when

from faultwatch.functions.lifecycle import SLA_MINUTES, minutes_to_close
from faultwatch.models.log_linear import (
    LogLinearModel,
    inverse_log1p,
    opening_feature_indices,
)
from faultwatch.session import materialize

# Minimum error standard deviation. Keeps probabilities defined when the training fit is exact.
_MIN_SPREAD = 0.05


def fit_service_time(occurrences: DataFrame, cutoff: datetime) -> LogLinearModel:
    """Fit a service time model on occurrences with a valid close time before ``cutoff``."""
    training_df = occurrences.where(col("closed_at") < cutoff)
    return LogLinearModel.fit(
        training_df, minutes_to_close(), opening_feature_indices(use_impact=True)
    )


def predict_restoration_times(occurrences: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict median and p90 minutes to close for occurrences opened at or after ``cutoff``."""
    model = fit_service_time(occurrences, cutoff)
    log_estimate = col("log_estimate")
    return model.score(occurrences.where(col("opened_at") >= cutoff)).select(
        "occurrence_id",
        minutes_to_close().alias("actual_minutes"),
        inverse_log1p(log_estimate).alias("predicted_minutes"),
        inverse_log1p(log_estimate + (model.error_p90 - model.error_median)).alias(
            "upper_minutes"
        ),
    )


def predict_breach_risks(
    occurrences: DataFrame, cutoff: datetime, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Predict the SLA breach probability for occurrences opened at or after ``cutoff``.

    This is the upper tail of a log-logistic service time distribution centred on the estimate.
    Durations are more informative than binary labels, and one model works for any SLA threshold.
    """
    model = fit_service_time(occurrences, cutoff)
    scale = max(model.error_spread, _MIN_SPREAD) * math.sqrt(3) / math.pi
    margin = (math.log1p(sla_minutes + 0.5) - col("log_estimate")) / scale
    return model.score(occurrences.where(col("opened_at") >= cutoff)).select(
        "occurrence_id",
        (minutes_to_close() > sla_minutes).alias("breached"),
        (1 / (1 + exp(margin))).alias("breach_probability"),
    )


def impute_impact(occurrences: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate every occurrence's impact and use the estimate to impute null or negative values."""
    valid_impact = when(col("impact") >= 0, col("impact"))
    # Training rows are also scored, so materialize the features to read and hash notes only once.
    columns = ("occurrence_id", "asset_group", "opened_at", "impact")
    feature_indices = opening_feature_indices(use_impact=False).alias("slots")
    features_df = materialize(occurrences.select(*columns, feature_indices))
    training_df = features_df.where(col("opened_at") < cutoff)
    model = LogLinearModel.fit(training_df, valid_impact, col("slots"))
    estimate = inverse_log1p(col("log_estimate"))
    return model.score(features_df).select(
        "occurrence_id",
        valid_impact.isNull().alias("imputed"),
        estimate.alias("estimated_impact"),
        coalesce(valid_impact.cast("double"), estimate).alias("filled_impact"),
    )
