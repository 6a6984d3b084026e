"""Summarize runs and errors from logs. Inputs come from `sources.logs.parse_log_headers`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    regexp_replace,
    when,
)

from faultwatch.functions.instants import elapsed_micros, integer_divide
from faultwatch.primitives.ordered import checkpoint_ordered, latest_value
from faultwatch.sources.logs import RUN_FINISHED, RUN_STARTED

ERROR_LEVELS = ("ERROR", "CRITICAL")


def log_run_summary(headers: DataFrame) -> DataFrame:
    """Return one row per run. A run spans from its start message to the source's next one."""
    message = col("message")
    flagged = headers.select(
        "source",
        "line_id",
        "logged_at",
        when(message == RUN_STARTED, col("line_id")).alias("start_id"),
        (message == RUN_FINISHED).alias("is_finish"),
        col("level").isin(*ERROR_LEVELS).alias("is_error"),
    )
    ordered = checkpoint_ordered(flagged, ["source"], ["line_id"])
    started_at = min_by("logged_at", "line_id")
    ended_at = max_by("logged_at", "line_id")
    outcome = when(bool_or("is_error"), "failed").when(bool_or("is_finish"), "ok")
    return (
        ordered.scan(execution=latest_value("start_id"))
        .rows()
        .dropna(subset="execution")
        .groupBy("source", "execution")
        .agg(
            started_at.alias("started_at"),
            count("*").alias("entries"),
            count_if("is_error").alias("errors"),
            integer_divide(elapsed_micros(started_at, ended_at), 1000).alias(
                "duration_ms"
            ),
            outcome.otherwise("unfinished").alias("outcome"),
        )
        .withColumnRenamed("execution", "line_id")
    )


def log_error_signatures(headers: DataFrame) -> DataFrame:
    """Count warnings and errors by message, with quoted strings and numbers masked."""
    return (
        headers.where(col("level").isin("WARNING", *ERROR_LEVELS))
        .groupBy("level", signature(col("message")).alias("signature"))
        .agg(
            count("*").alias("entries"),
            count_distinct("source").alias("sources"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def signature(message: Column) -> Column:
    """Mask a message's quoted strings as ``<s>`` and its numbers as ``<n>``."""
    return regexp_replace(regexp_replace(message, "'[^']*'", "<s>"), "[0-9]+", "<n>")
