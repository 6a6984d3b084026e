"""Ingest raw inputs into typed tables, quarantining invalid records with the failure reason.

Each job publishes a new version of ``path`` with the partitions ``verdict=accepted`` and
``verdict=quarantine``. A single write produces both, so the input is processed once and accepted
rows are never published without the corresponding quarantined rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline_outer, size, when

from faultwatch.operators.occurrences import validate_occurrences
from faultwatch.sources import extracts, logs, workbooks
from faultwatch.storage.parts import publish


class IngestResult(NamedTuple):
    """Accepted and quarantined rows, read back from a job's published output."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_occurrences(occurrences: DataFrame, path: str) -> IngestResult:
    """Ingest occurrences that pass validation and quarantine the rest with their ``problems``."""
    accepted, quarantine = _publish(
        validate_occurrences(occurrences), size("problems") == 0, path
    )
    return IngestResult(accepted.drop("problems"), quarantine)


def ingest_extracts(lines: DataFrame, path: str) -> IngestResult:
    """Ingest well-formed data lines as typed occurrences and quarantine the rest as raw text."""
    is_valid = col("problem").isNull()
    parsed = extracts.parse_extract_lines(lines)
    raw_if_malformed = parsed.withColumn("line", when(~is_valid, col("line")))
    accepted, quarantine = _publish(raw_if_malformed, is_valid, path)
    return IngestResult(
        extracts.get_valid_records(accepted), extracts.get_malformed_lines(quarantine)
    )


def ingest_workbooks(workbook_versions: DataFrame, path: str) -> IngestResult:
    """Ingest sheet rows from valid workbooks and quarantine an error report per invalid one."""
    is_valid = col("status") == workbooks.VALID
    key_cols = ["workbook_id", "source"]
    report_cols = ["status", "missing_headers", "error"]
    sheet_rows = (
        workbooks.parse_workbooks(workbook_versions)
        .where(~is_valid | (size("rows") > 0))
        .select(*key_cols, *report_cols, inline_outer("rows"))
    )
    accepted, quarantine = _publish(sheet_rows, is_valid, path)
    return IngestResult(
        accepted.drop(*report_cols), quarantine.select(*key_cols, *report_cols)
    )


def ingest_logs(lines: DataFrame, path: str) -> IngestResult:
    """Ingest complete log entries and quarantine orphan lines that belong to no entry."""
    accepted, quarantine = _publish(
        logs.parse_log_entries(lines), col("level").isNotNull(), path
    )
    orphan_lines = quarantine.select("line_id", "source", col("message").alias("line"))
    return IngestResult(accepted, orphan_lines)


def _publish(df: DataFrame, is_valid: Column, path: str) -> IngestResult:
    verdict = when(is_valid, "accepted").otherwise("quarantine")
    published = publish(
        df.withColumn("verdict", verdict), path, partition_by=["verdict"]
    )
    return IngestResult(
        published.where(col("verdict") == "accepted").drop("verdict"),
        published.where(col("verdict") == "quarantine").drop("verdict"),
    )
